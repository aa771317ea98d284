"""Read text files that have a header line, either the header only or all lines."""

from __future__ import annotations

import io
import sys
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sluiceway.functions.text import is_blank
from sluiceway.runtime import collect_in_chunks, materialize, union_by_name
from sluiceway.sources import folders

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOCATION_COL = "_location"
# Scans are planned from explicit path lists. This is the maximum number of paths per scan.
FILES_PER_SCAN = 10_000
# Hadoop and Arrow use different formats for these compression codecs.
_HADOOP_ONLY_EXTENSIONS = (".deflate", ".snappy", ".lz4", ".zstd", ".gzip")


def input_file_location() -> Column:
    """Return a column with the location of each row's source file."""
    return col("_metadata.file_path").alias(LOCATION_COL)


def with_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's first line as ``header``, dropping files that have no data line.

    Tasks read each file only up to its first data line. Files whose filesystem or codec Arrow
    does not support fall back to a Spark scan.
    """
    template_df = files_df.withColumns(
        {"header": lit(""), "_has_data": lit(None).cast("boolean")}
    )
    headers_df = materialize(
        files_df.mapInArrow(_append_header_columns, template_df.schema.toNullable())
    )
    fallback_df = headers_df.filter("_has_data IS NULL").drop("header")
    result_dfs = [headers_df.filter("_has_data")]
    for files in collect_in_chunks(
        fallback_df.select(LOCATION_COL).distinct(), FILES_PER_SCAN
    ):
        lines_df = read_lines(
            files_df.sparkSession, (file[LOCATION_COL] for file in files)
        )
        line_types_df = lines_df.select(
            LOCATION_COL, expr("if(is_header, line, NULL) AS header")
        ).distinct()
        file_summary_df = line_types_df.groupBy(LOCATION_COL).agg(
            F.max("header").alias("header"), expr("count(*) n")
        )
        result_dfs.append(
            materialize(
                fallback_df.join(
                    file_summary_df.filter("n > 1").drop("n"), LOCATION_COL
                )
            )
        )
    return union_by_name(result_dfs).drop("_has_data")


def read_lines(spark: SparkSession, locations: Iterable[str]) -> DataFrame:
    """Read each file's first ``line``, flagged ``is_header``, and all later non-blank lines.

    Large files are split across tasks.
    """
    paths = [folders.literal(unquote(uri)) for uri in sorted(locations)]
    lines_df = spark.read.text(paths).select(
        input_file_location(),
        col("value").alias("line"),
        expr("_metadata.file_block_start = 0 AS early"),
    )
    flagged_df = lines_df.mapInArrow(
        _mark_headers, f"{LOCATION_COL} string, line string, is_header boolean"
    )
    return flagged_df.filter(col("is_header") | ~is_blank(col("line")))


def _mark_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first line of each file's first block as its header."""
    last_location = None
    for batch in filter(len, batches):
        first_block_locations = pc.if_else(batch["early"], batch[LOCATION_COL], None)
        previous_locations = pa.concat_arrays(
            [
                pa.array([last_location], first_block_locations.type),
                first_block_locations[:-1],
            ]
        )
        is_header = pc.and_(
            batch["early"],
            pc.not_equal(first_block_locations, previous_locations).fill_null(True),
        )
        yield batch.drop_columns("early").append_column("is_header", is_header)
        last_location = first_block_locations[-1].as_py()


def _append_header_columns(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        headers, has_data = zip(*map(_peek_header, batch[LOCATION_COL].to_pylist()))
        with_header = batch.append_column("header", pa.array(headers, pa.string()))
        yield with_header.append_column("_has_data", pa.array(has_data, pa.bool_()))


def _peek_header(uri: str) -> tuple[str | None, bool | None]:
    """Return a file's first line and whether a data line follows.

    Both values are ``None`` if Arrow cannot open the file.
    """
    if uri.endswith(_HADOOP_ONLY_EXTENSIONS):
        return None, None
    try:
        filesystem, path = FileSystem.from_uri(uri)
        stream = filesystem.open_input_stream(path)
    except (OSError, pa.ArrowException):
        return None, None
    with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as lines:
        return lines.readline().removesuffix("\n"), any(
            line.strip(" \n") for line in lines
        )
