"""Row-level validation: clean the values of a raw table and report rule violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN, Contract
from sluiceway.errors import DataRejected
from sluiceway.functions.encoding import encode_indicator
from sluiceway.functions.text import string_array_literal

FIRST_VIOLATION_COL = "_first_rule"
IS_VALID_COL = "_valid"


def cleaned_column_name(name: str) -> str:
    """Return the name of the :func:`validate_rows` column that holds a field's cleaned value."""
    return f"_cleaned_{name}"


def violation_column_name(name: str) -> str:
    """Return the name of the :func:`validate_rows` column that holds a field's violated rule."""
    return f"_broken_{name}"


def find_missing_columns(columns: Sequence[str], contract: Contract) -> list[str]:
    """Return the sorted names of missing required columns. Matching is case-sensitive."""
    return sorted(name for name in contract.raw_columns if name not in columns)


def validate_rows(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Add each field's cleaned value and violation, plus the row's first violation and validity flag.

    This is a projection: it drops no rows, needs no shuffle and works on streams.
    """
    if missing := find_missing_columns(raw_df.columns, contract):
        raise DataRejected(f"missing columns: {', '.join(missing)}")
    dtypes = dict(raw_df.dtypes)
    raw_values = {name: col(name) for name in contract.raw_columns}
    cleaned_values = {
        name: col(cleaned_column_name(name)) for name in contract.raw_columns
    }
    cleaning_exprs = {
        cleaned_column_name(field.name): field.clean(
            raw_values[field.name], dtypes[field.name] == "string"
        )
        for field in contract.fields
    }
    violation_exprs = {
        violation_column_name(field.name): field.broken_rule(
            raw_values[field.name], cleaned_values
        )
        for field in contract.fields
        if field.rules
    }
    first_violation = coalesce(*violation_exprs, lit(None).cast("string"))
    status_exprs = {
        FIRST_VIOLATION_COL: first_violation,
        IS_VALID_COL: first_violation.isNull(),
    }
    return (
        raw_df.withColumns(cleaning_exprs)
        .withColumns(violation_exprs)
        .withColumns(status_exprs)
    )


def violates_rule(rule: str, contract: Contract) -> Column:
    """Return whether any field of a validated row violates ``rule``."""
    violation_cols = [
        col(violation_column_name(field.name))
        for field in contract.fields
        if rule in field.rules
    ]
    return lit(rule).isin(*violation_cols)


def cleaned_columns(contract: Contract) -> dict[str, Column]:
    """Return the Silver columns of a validated row: typed values, with the label encoded as 0/1."""
    target = contract.target
    values = [col(cleaned_column_name(name)) for name in contract.raw_columns]
    silver_cols = dict(zip(contract.cleaned_columns, values))
    silver_cols[target.label] = encode_indicator(
        silver_cols[target.label], target.positive
    )
    return silver_cols


def content_fingerprint(contract: Contract) -> Column:
    """Return a struct of cleaned business values that duplicates must share; null for invalid rows.

    To reduce shuffle size, values with a short form are concatenated into one string. Nothing is
    hashed or truncated, so fingerprints are equal if and only if all their values are.
    """
    short_forms, other_values = [], []
    for field in contract.fields:
        value = col(cleaned_column_name(field.name))
        if field.name not in contract.business_columns:
            continue
        if (short_form := field.short_form(value)) is None:
            other_values.append(value)
        else:
            short_forms.append(short_form)
    concatenated = array_join(
        array(*short_forms).cast("array<string>"), ",", null_replacement="-"
    )
    return when(col(IS_VALID_COL), struct(concatenated, *other_values))


def find_violations(
    raw_df: DataFrame, contract: Contract, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per invalid value with ``passthrough_cols``, column_name, rule_name and raw_value."""
    violation_structs = [
        struct(
            lit(field.name).alias("column_name"),
            col(violation_column_name(field.name)).alias("rule_name"),
            col(field.name).cast("string").alias("raw_value"),
        )
        for field in contract.fields
        if field.rules
    ]
    # Valid rows explode to zero rows. A filter would be pushed below the parsing and evaluate it twice.
    exploded = inline(when(~col(IS_VALID_COL), array(*violation_structs)))
    return (
        validate_rows(raw_df, contract)
        .select(*passthrough_cols, exploded)
        .filter("rule_name IS NOT NULL")
    )


def unknown_values(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Return each distinct value outside its field's allowed values, with row and batch counts."""
    conditions = {
        field.name: field.is_unknown(col(field.name)) for field in contract.fields
    }
    unknown_values = {
        name: when(condition, col(name))
        for name, condition in conditions.items()
        if condition is not None
    }
    return (
        raw_df.filter(coalesce(*unknown_values.values()).isNotNull())
        .withColumns(unknown_values)
        .unpivot([BATCH_ID_COLUMN], list(unknown_values), "column_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct(BATCH_ID_COLUMN).alias("batch_count"),
        )
    )


def validate_headers(
    files: DataFrame, header_col: str, contract: Contract
) -> DataFrame:
    """Add sorted ``missing_columns`` and ``extra_columns``, and a ``passed`` flag, for each header."""
    header_names = split(header_col, ",")
    required = string_array_literal(contract.raw_columns)
    missing = array_except(required, header_names)
    return files.withColumns(
        {
            "missing_columns": array_join(sort_array(missing), ","),
            "extra_columns": array_join(
                sort_array(array_except(header_names, required)), ","
            ),
            "passed": size(missing) == 0,
        }
    )
