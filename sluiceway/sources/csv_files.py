"""List, read and export CSV files with headers. All columns are read as strings.

A *listing* has one row per physical file, holding its identity and the location to read it from.
Locations can share an identity when one delivery is split into part files, each with a header.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_csv, isnotnull, lit

from sluiceway.contract import BATCH_ID_COLUMN, LINEAGE_COLUMNS
from sluiceway.functions.clock import to_utc_ntz
from sluiceway.runtime import collect_in_chunks, create_local_df, union_by_name
from sluiceway.sources import folders
from sluiceway.sources.batches import WRITE_ID, BatchTable, FileFormat
from sluiceway.sources.text_files import (
    FILES_PER_SCAN,
    LOCATION_COL,
    input_file_location,
    read_lines,
)

MALFORMED_COL = "_ragged"
LISTING_SCHEMA = f"""source_file string, source_modified_ts timestamp_ntz, source_size bigint,
    {LOCATION_COL} string"""

# Embedded quotes are escaped by doubling, so a backslash is a literal character.
CSV_DIALECT = {"quote": '"', "escape": '"'}
# Round-trips values unchanged, including surrounding whitespace and embedded newlines.
LOSSLESS_CSV = FileFormat(
    "csv",
    {
        **CSV_DIALECT,
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List all files under a path or glob without opening them."""
    if not folders.exists(spark, pattern):
        return create_local_df(spark, [], LISTING_SCHEMA)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return files_df.select(
        col("path").alias("source_file"),
        to_utc_ntz(col("modificationTime")).alias("source_modified_ts"),
        col("length").alias("source_size"),
        input_file_location(),
    )


def resolve_column_names(
    header: str, declared_cols: Sequence[str], renames: Mapping[str, str] | None = None
) -> list[str]:
    """Return the output column name for each field in a header line.

    Spark column names are case-insensitive, but headers must match exactly. A name that collides
    with another column or has an unsupported format becomes ``extra_<position>_<name>``.
    """
    used_names = {name.lower() for name in (*declared_cols, *LINEAGE_COLUMNS, WRITE_ID)}
    names = []
    for position, raw_name in enumerate(next(csv.reader([header])) or [""], start=1):
        name = (renames or {}).get(raw_name, raw_name)
        is_available = (
            re.fullmatch(r"[A-Za-z][A-Za-z0-9_ -]*", name)
            and name.lower() not in used_names
        )
        if name in names or not (name in declared_cols or is_available):
            name = f"extra_{position}_{re.sub('[^A-Za-z0-9]', '_', name)}"
        used_names.add(name.lower())
        names.append(name)
    return names


def header_matches_columns(
    header: Column,
    declared_cols: Sequence[str],
    renames: Mapping[str, str] | None = None,
) -> Column:
    """Check that a header line has exactly ``declared_cols``, in order, after ``renames``."""
    fields, renames = _parse_csv_line(header, declared_cols), renames or {}
    is_match = fields[MALFORMED_COL].isNull()
    for name in declared_cols:
        is_match &= fields[name].isin(
            [n for n in (name, *renames) if renames.get(n, n) == name]
        )
    return coalesce(is_match, lit(False))


def read_files(
    files_df: DataFrame,
    declared_cols: Sequence[str],
    lineage_cols: Sequence[str] = ("source_file",),
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read each listed file as strings using its own ``header``, adding ``lineage_cols`` to rows.

    Values are unquoted but never trimmed. Missing columns and missing or empty fields are null.
    Extra fields are dropped; ``_ragged`` flags lines whose field count differs from the header's.
    """
    spark = files_df.sparkSession
    metadata_df = files_df.select("header", LOCATION_COL, *lineage_cols)
    dfs = [
        create_local_df(
            spark,
            [],
            f"{build_string_schema([*declared_cols, *lineage_cols])}, {MALFORMED_COL} boolean",
        )
    ]
    for chunk in collect_in_chunks(metadata_df, FILES_PER_SCAN):
        files_by_header = defaultdict(list)
        for file in sorted(chunk):
            files_by_header[file.header].append(file.asDict())
        for header, files in files_by_header.items():
            fields = _parse_csv_line(
                col("line"), resolve_column_names(header, declared_cols, renames)
            )
            dfs.append(
                read_lines(spark, {file[LOCATION_COL] for file in files})
                .filter("NOT is_header")
                .join(create_local_df(spark, files, metadata_df.schema), LOCATION_COL)
                .select(fields.alias("fields"), *lineage_cols)
                .select("fields.*", *lineage_cols)
                .withColumn(MALFORMED_COL, isnotnull(MALFORMED_COL))
            )
    return union_by_name(dfs)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV files with headers."""
    df.write.options(**LOSSLESS_CSV.options).csv(path)


def csv_table(spark: SparkSession, path: str, columns: Sequence[str]) -> BatchTable:
    """Return a batch table backed by CSV files with headers. Empty strings read back as null."""
    return BatchTable(
        spark,
        path,
        build_string_schema([BATCH_ID_COLUMN, *columns]),
        file_format=LOSSLESS_CSV,
    )


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in names)


def _parse_csv_line(line: Column, names: Sequence[str]) -> Column:
    """Parse a CSV line into a struct. ``_ragged`` is null if the field count matches ``names``."""
    options = {"columnNameOfCorruptRecord": MALFORMED_COL, **CSV_DIALECT}
    return from_csv(line, build_string_schema([*names, MALFORMED_COL]), options)
