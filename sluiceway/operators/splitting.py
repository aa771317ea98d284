"""An exact, deterministic 60/20/20 stratified split that avoids shuffling the full dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from sluiceway.runtime import collect_summary, create_local_df
from sluiceway.settings import SEED

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
# Rows are counted in up to 2^16 uniform buckets, based on the top bits of their 64-bit hash.
MAX_BUCKET_BITS = 16


def compute_split_sizes(class_size: int) -> dict[str, int]:
    """Return a class's row count for each split, as close to 60/20/20 as rounding allows."""
    test_size = (class_size + 2) // 5
    validation_size = (class_size - test_size + 2) // 4
    return {
        TRAIN: class_size - test_size - validation_size,
        VALIDATION: validation_size,
        TEST: test_size,
    }


def stratified_split(
    df: DataFrame, keys: Sequence[str], label: str, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a ``split_name`` column. ``keys`` must uniquely identify a row.

    Split sizes per class match :func:`compute_split_sizes` exactly. Rows are ordered by a seeded
    hash of their keys, so the result is independent of input order and partitioning. Passes over
    just the label, hash and keys find the last row of each split, and rows are then assigned by
    comparison with those boundaries.
    """
    hashed_df = df.dropna(subset=[label]).withColumn(
        "_draw", xxhash64(lit(seed), *keys)
    )
    sort_schema = hashed_df.select("_draw", *keys).schema
    split_expr = lit(TRAIN)
    boundaries = collect_summary(
        _find_split_boundaries(
            hashed_df.select(label, *sort_schema.names), sort_schema.names, label
        )
    )
    for name in (VALIDATION, TEST):
        for boundary in (row for row in boundaries if row.split_name == name):
            upper_bound = struct(
                *[lit(boundary[column]) for column in sort_schema.names]
            ).cast(sort_schema)
            in_split = (col(label) == boundary[label]) & (
                struct(*sort_schema.names) <= upper_bound
            )
            split_expr = when(in_split, name).otherwise(split_expr)
    return hashed_df.withColumn("split_name", split_expr).drop("_draw")


def _find_split_boundaries(
    hashed_df: DataFrame, order_by: Sequence[str], label: str
) -> DataFrame:
    """Return the last row of the test split and of the validation split for each class.

    Per-bucket counts locate the hash buckets containing those rows; only these buckets are ranked.
    """
    spark = hashed_df.sparkSession
    class_counts = dict(collect_summary(hashed_df.groupBy(label).count()))
    boundary_ranks = []
    for label_value, count in class_counts.items():
        sizes = compute_split_sizes(count)
        boundary_ranks.append(
            {label: label_value, "split_name": TEST, "rank": sizes[TEST]}
        )
        boundary_ranks.append(
            {label: label_value, "split_name": VALIDATION, "rank": count - sizes[TRAIN]}
        )
    ranks_schema = (
        f"{hashed_df.select(label).schema.toDDL()}, split_name string, rank bigint"
    )

    # Using about sqrt(n) buckets keeps both the bucket counts and the ranking small.
    bucket_bits = min(sum(class_counts.values()).bit_length() // 2 + 1, MAX_BUCKET_BITS)
    bucketed_df = hashed_df.withColumn("slice", shiftright("_draw", 64 - bucket_bits))
    preceding_count = F.sum("count").over(
        Window.partitionBy(label).orderBy("slice")
    ) - col("count")
    boundary_buckets = (
        bucketed_df.groupBy(label, "slice")
        .count()
        .withColumn("earlier", preceding_count)
        .join(broadcast(create_local_df(spark, boundary_ranks, ranks_schema)), label)
        .filter("rank - earlier BETWEEN 1 AND count")
        .select(label, "slice", "split_name", expr("rank - earlier AS wanted"))
    )
    rank = row_number().over(Window.partitionBy(label, "split_name").orderBy(*order_by))
    local_buckets = create_local_df(
        spark,
        (row.asDict() for row in collect_summary(boundary_buckets)),
        boundary_buckets.schema,
    )
    candidates = bucketed_df.join(broadcast(local_buckets), [label, "slice"])
    return candidates.withColumn("rank", rank).filter("rank = wanted")
