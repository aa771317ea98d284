"""Column expressions on arrays of spans: structs with a 0-based ``start`` and exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for every array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind_once(
        struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def map_span_gaps(
    spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each gap in ``[0, size)`` not covered by the merged ``spans``."""
    gap_starts = concat(array(lit(0)), spans["end"])
    gap_ends = concat(spans["start"], array(size))
    return zip_with(gap_starts, gap_ends, lambda start, end: func(start, end - start))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
