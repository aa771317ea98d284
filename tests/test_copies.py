"""Test duplicate-key comparison and its query plans. The corrupted values are synthetic."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import split

from sluiceway import CHURN
from sluiceway.contract import Field
from sluiceway.operators import entities
from sluiceway.operators.features import count_feature_nulls_from_raw
from sluiceway.operators.validation import validate_rows, content_fingerprint
from sluiceway.runtime import materialize
from tests.builders import make_bronze_df, values

DISTINCT_ROW_OVERRIDES = [
    {},
    *[
        {"tech_support": text}
        for text in (None, "", " ", "b", "62", "-", ",", "No ", "no", "Nö")
    ],
    {"tech_support": "a,b", "paperless_billing": "c"},
    {"tech_support": "a", "paperless_billing": "b,c"},
    {"tech_support": "Yes", "paperless_billing": None},
    {"monthly_charges": "80.00000000000001"},
    {"monthly_charges": "900", "total_charges": "80"},
    {"monthly_charges": "0"},
    {"monthly_charges": "5e-324"},
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_is_compact_and_distinguishes_values(spark):
    reformatted_row = {"tenure": "12.0", "monthly_charges": " 8e1", "churn": "NO "}
    validated_df = validate_rows(
        make_bronze_df(
            spark, reformatted_row, *DISTINCT_ROW_OVERRIDES, {"tenure": "oops"}
        ),
        CHURN,
    )
    *valid_fingerprints, invalid_fingerprint = [
        row[0] for row in validated_df.select(content_fingerprint(CHURN)).collect()
    ]
    assert (
        valid_fingerprints[0]
        == valid_fingerprints[1]
        == ("a,b,a,b,a,b", 0, 12, 80.0, 900.0)
    )
    assert (len(set(valid_fingerprints)), invalid_fingerprint) == (
        len(DISTINCT_ROW_OVERRIDES),
        None,
    )


def test_conflict_filter_does_not_reparse_rows(spark):
    counts_df = entities.count_rows_per_key(
        materialize(make_bronze_df(spark, {})), CHURN
    )
    plan_lines = get_executed_plan(counts_df.filter("conflicting")).splitlines()
    assert not any("Filter" in line and "RLIKE" in line for line in plan_lines)


def test_rescans_only_batches_with_conflicts(spark, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    bronze_df = make_bronze_df(
        spark, {}, {}, {"tech_support": None}, {"batch_id": "b2"}, {"batch_id": "b2"}
    )
    conflicts_df = entities.find_conflicting_columns(materialize(bronze_df), CHURN)
    assert "EqualTo(batch_id,b1)" in get_executed_plan(conflicts_df)
    assert conflicts_df.collect() == [("b1", "C1", "tech_support", 2, 3)]


def test_conflicts_exclude_rows_with_null_batch_id(spark):
    duplicates = [
        {"batch_id": batch_id, "tenure": tenure}
        for batch_id in ("a b", None)
        for tenure in "12"
    ]
    conflicts_df = entities.find_conflicting_columns(
        materialize(make_bronze_df(spark, *duplicates)), CHURN
    )
    assert conflicts_df.collect() == [("a b", "C1", "tenure", 2, 2)]


def test_null_key_and_invalid_rows_are_counted_but_never_conflict(spark):
    null_key_rows = [{"customer_id": None}, {"customer_id": None, "tenure": "3"}]
    invalid_rows = [{"tenure": "oops"}, {"tenure": "", "churn": "Yes"}]
    bronze_df = make_bronze_df(
        spark,
        *null_key_rows,
        *invalid_rows,
        {"tech_support": None},
        {"tech_support": None},
    )
    columns = ["customer_id", "row_count", "copies", "keys", "conflicting"]
    assert values(entities.count_rows_per_key(bronze_df, CHURN), *columns) == [
        ("C1", 2, 0, 0, False),
        ("C1", 2, 2, 1, False),
        (None, 2, 0, 0, False),
    ]
    assert entities.find_conflicting_columns(bronze_df, CHURN).isEmpty()
    assert entities.find_conflicting_columns(make_bronze_df(spark), CHURN).isEmpty()


def test_null_features_are_counted_once_per_key_in_valid_batches(spark):
    batches = {
        "repeated": [{"tech_support": None}] * 3
        + [{"customer_id": "C2", "tech_support": ""}] * 2,
        "null-or-blank": [{"tech_support": None}, {"tech_support": ""}],
        "misspelt": [{"payment_method": "Cheque"}, {"payment_method": "cheque"}],
        "nameless": [{}, {"customer_id": None}],
        None: [{}, {}],
    }
    bronze_df = make_bronze_df(
        spark,
        *[
            row | {"batch_id": batch_id}
            for batch_id in batches
            for row in batches[batch_id]
        ],
    )
    columns = ["batch_id", "row_count", "null_has_tech_support", "passed"]
    null_counts = values(count_feature_nulls_from_raw(bronze_df, CHURN), *columns)
    assert null_counts == [("repeated", 2, 1, False), (None, 1, 0, True)]
    assert count_feature_nulls_from_raw(make_bronze_df(spark), CHURN).isEmpty()


def test_field_without_compact_encoding_is_compared_by_value(spark):
    contract = replace(CHURN, fields=(*CHURN.fields, Field("tags")))
    notes = [
        ("C1", "a, b"),
        ("C1", "a|b"),
        ("C2", None),
        ("C2", None),
        ("C3", None),
        ("C3", ""),
    ]
    bronze_df = make_bronze_df(
        spark, *[{"customer_id": key, "agent_note": note} for key, note in notes]
    )
    counts_df = entities.count_rows_per_key(
        bronze_df.withColumn("tags", split("agent_note", r"\|")), contract
    )
    assert values(counts_df.filter("conflicting"), "customer_id") == ["C1", "C3"]
