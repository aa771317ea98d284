"""Deduplication, top-N and join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, struct, xxhash64

NUM_SALT_BUCKETS = 1024
MAX_FILTER_VALUES = 1000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, breaking ties on the other columns.

    Partial aggregation runs before the shuffle, so no task has to hold all the rows of a key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit in each task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def prefilter_by_join_key(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> DataFrame:
    """Filter ``df`` to the ``join_key`` values in ``keys_df``, for predicate pushdown before a join.

    Above ``MAX_FILTER_VALUES`` distinct values, ``df`` is returned as is and the join filters it.
    """
    values = [
        row[0]
        for row in keys_df.select(join_key).distinct().take(MAX_FILTER_VALUES + 1)
    ]
    return (
        df.filter(col(join_key).isin(values))
        if len(values) <= MAX_FILTER_VALUES
        else df
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
) -> DataFrame:
    """Inner-join a DataFrame with skewed keys to a lookup table with unique keys.

    Adaptive query execution does not optimize a skewed join followed by an aggregation on the same
    keys. The salt is a hash of ``salt_source_col``, and ``lookup_df`` is replicated only for the
    salts that occur.
    """
    salted_df = skewed_df.withColumn(
        "_salt", pmod(xxhash64(salt_source_col), lit(NUM_SALT_BUCKETS))
    )
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"]).drop("_salt")
