"""Column expressions for bucketing and binary encoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], overflow_bucket: str
) -> Column:
    """Return the first bucket whose upper bound is at least ``value``, else ``overflow_bucket``."""
    bucket = when(value.isNull(), None)
    for name, bound in upper_bounds.items():
        bucket = bucket.when(value <= bound, name)
    return bucket.otherwise(overflow_bucket)


def encode_indicator(value: Column, category: str) -> Column:
    """Return 1 if the value equals ``category``, 0 otherwise, and null for null input."""
    return (value == category).cast("int")


def decision(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is greater than or equal to the threshold, else 0."""
    return (probability >= threshold).cast("int")
