"""Exact running totals over groups of any size.

A window partitioned by group sorts the whole group in one task. This module instead splits the sort
key into ranges of similar size and sums each independently, offset by the total of preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    collect_list,
    expr,
    from_json,
    lit,
    min_by,
    pmod,
    sort_array,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

PARTITION_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
RANGES_PER_PARTITION = 4
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class RangeBounds:
    """An ascending sort key (``order``) and a sorted array of ``size`` range boundaries (``cuts``).

    The boundaries only affect load balancing, not the resulting totals.
    """

    order: Column
    cuts: Column
    size: int


def compute_range_bounds(
    df: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> RangeBounds:
    """Split ``sort_key`` into ranges with roughly equal numbers of distinct (group, value) pairs.

    A single pass hashes the pairs into a fixed number of buckets and keeps one sample per bucket,
    so neither frequent ties nor tightly clustered values skew the ranges.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get(name) or 0) for name in PARTITION_CONFIG_KEYS
    )
    num_buckets = (
        min(num_partitions * RANGES_PER_PARTITION, MAX_RANGES) * SAMPLES_PER_RANGE
    )
    samples = (
        df.select(
            sort_key.alias("value"), xxhash64(*group_cols, sort_key).alias("draw")
        )
        .groupBy(pmod("draw", lit(num_buckets)))
        .agg(min_by("value", "draw").alias("value"))
    )
    sorted_samples = sort_array(collect_list("value"))
    bounds = F.filter(
        sorted_samples,
        lambda _, index: index % SAMPLES_PER_RANGE == SAMPLES_PER_RANGE - 1,
    )
    [(bounds_json, num_bounds)] = samples.agg(to_json(bounds), F.size(bounds)).collect()
    bounds_type = ArrayType(samples.schema["value"].dataType)
    return RangeBounds(sort_key, from_json(lit(bounds_json), bounds_type), num_bounds)


def with_range_index(
    df: DataFrame, value_col: str, bounds_col: str, max_bounds: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of boundaries less than or equal to ``value_col``.

    ``bounds_col`` must be a sorted array of at most ``max_bounds`` elements. The binary search is
    unrolled so that it stays within whole-stage codegen.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_bounds.bit_length())):
        next_index = f"{output_col} + {1 << bit}"
        search_expr = f"if(get({bounds_col}, {next_index} - 1) <= {value_col}, {next_index}, {output_col})"
        df = df.withColumn(output_col, expr(search_expr))
    return df


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bounds: RangeBounds,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add three per-group sums for each of ``count_cols``, ordered by ``bounds.order``.

    ``<count>_through`` includes the current row and its ties, ``<count>_before`` excludes them,
    and ``<count>_total`` covers the whole group. The sort key must not be null.
    """
    bucketed_df = df.withColumns({"_order": bounds.order, "_cuts": bounds.cuts})
    bucketed_df = with_range_index(
        bucketed_df, "_order", "_cuts", bounds.size, "_range"
    ).drop("_cuts")

    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_range")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select(
            *group_cols,
            "_range",
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ],
            *[F.sum(name).over(preceding_ranges).alias(name) for name in count_cols],
        )
    )

    # An offset row has a null sort key, so it sorts first and seeds every running sum in its range.
    running_window = Window.partitionBy("_range", *group_cols).orderBy(
        asc_nulls_first("_order")
    )
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    sums = {}
    for name in count_cols:
        running_sum = F.sum(name).over(running_window)
        sums[f"{name}_through"] = running_sum
        sums[f"{name}_before"] = running_sum - F.sum(name).over(ties_window)
        sums[f"{name}_total"] = F.max(f"{name}_total").over(running_window)
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(sums)
        .filter("_order IS NOT NULL")
        .drop("_order", "_range")
    )
