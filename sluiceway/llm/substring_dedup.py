"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A *window* is ``min_bytes`` consecutive bytes of a text. Its *anchor* (a minimizer) is the smallest
hash of its byte n-grams, so equal windows have equal anchors. Consecutive windows with the same
anchor form a *segment*. Segments are partitioned by anchor, and each task finds duplicates using a
Burrows-Wheeler transform (BWT). A segment whose anchor occurs once cannot contain a duplicate, so
most text skips the BWT. Anchors are only partition keys, so hash collisions do not affect results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
)

from sluiceway.llm.arrays import (
    to_list_array,
    chain_hashes,
    rebatch_by_size,
    to_flat_bytes,
    list_sums,
    counts_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from sluiceway.llm.bwt import find_repeat_starts
from sluiceway.llm.frames import (
    content_digest,
    select_texts_with_digest,
    materialize_for_hash_join,
    materialize_to_scratch,
)
from sluiceway.llm.spans import map_span_gaps, merge_spans, bind_once
from sluiceway.runtime import union_by_name

MIN_BYTES = 200
# Target BWT block size. A block is larger if a single anchor's segments exceed it.
BLOCK_BYTES = 65_000
# Skew threshold: an anchor's segments are repartitioned if their total size exceeds it.
HOT_ANCHOR_BYTES = 1 << 20
MAX_WINDOW_BYTES = 10_000

_HASHING_BYTES = 1 << 16
_SEGMENTS_TYPE = "array<struct<anchor: long, start: int, length: int, recurs: boolean>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every duplicated substring of at least ``min_bytes`` UTF-8 bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as
    ``start`` and exclusive ``end``) and ``kept`` (the remaining bytes; a span boundary may split a
    character). All occurrences are removed, including the first. Occurrences may overlap or be in
    the same document, never cross document boundaries, and are detected on the original input.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Ids are passed
    through, so they may be null or non-unique; a repeated row counts as a duplicate. Texts of any
    length are split into segments. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES:,}")
    contents = select_texts_with_digest(docs).select(
        "doc_id", "digest", col("text").cast("binary").alias("content")
    )
    ngram_length, *longer_ngram_lengths = _anchor_ngram_lengths(min_bytes)
    distinct_texts = materialize_to_scratch(
        _with_segments(contents, min_bytes, ngram_length, keep=["doc_id", "digest"])
        .filter(size("segments") > 0)
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.first("segments").alias("segments"),
        )
        .withColumn("text_no", monotonically_increasing_id())
    )
    substring_spans = _find_duplicate_spans(
        _find_shared_segments(contents, distinct_texts), min_bytes, longer_ngram_lengths
    )
    last_segment = element_at("segments", -1)
    full_text_spans = distinct_texts.filter(col("copies") > 1).select(
        "text_no",
        lit(0).alias("start"),
        (last_segment["start"] + last_segment["length"]).alias("end"),
    )
    spans_to_remove = materialize_for_hash_join(
        substring_spans.unionByName(full_text_spans)
        .groupBy("text_no")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .join(distinct_texts.select("text_no", "digest"), "text_no")
        .select("digest", merge_spans(col("spans")).alias("spans"))
    )
    return _remove_spans(contents.join(spans_to_remove, "digest", "left"))


def _anchor_ngram_lengths(window: int) -> list[int]:
    """Return increasing n-gram lengths for computing anchors, ending with the window size."""
    return sorted({max(1, window * percent // 100) for percent in (32, 64, 88, 100)})


def _find_shared_segments(contents: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Return the segments, with content, whose anchor occurs more than once in distinct texts."""
    segment_metadata = distinct_texts.select("text_no", inline("segments"))
    # Materialize the aggregate so Spark can split skewed join partitions for hot anchors.
    shared_anchors = materialize_to_scratch(
        segment_metadata.groupBy("anchor")
        .agg(F.sum(col("recurs").cast("int") + 1).alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    candidates = materialize_for_hash_join(
        segment_metadata.join(shared_anchors, "anchor", "left_semi")
        .groupBy("text_no")
        .agg(collect_list(struct("anchor", "start", "length")).alias("segments"))
        .join(distinct_texts.select("text_no", "digest", "first_id"), "text_no")
    )
    is_first_copy = (contents["digest"] == candidates["digest"]) & contents[
        "doc_id"
    ].eqNullSafe(col("first_id"))
    return materialize_to_scratch(
        _explode_segments(
            contents.join(candidates, is_first_copy).withColumn("offset", lit(0))
        )
    )


def _find_duplicate_spans(
    segments: DataFrame, window: int, longer_ngram_lengths: list[int]
) -> DataFrame:
    """Return the spans (``text_no``, ``start``, ``end``) covered by duplicate windows.

    To handle skew, identical segments of a hot anchor are marked as full duplicates and
    deduplicated. The distinct segments are then repartitioned using anchors from longer n-grams,
    down to individual windows if necessary.
    """
    unskewed_dfs, span_dfs = [], []
    for ngram_length in [*longer_ngram_lengths, None]:
        anchor_sizes = segments.groupBy("anchor").agg(F.sum("length").alias("bytes"))
        hot_anchors = materialize_to_scratch(
            anchor_sizes.filter(col("bytes") > HOT_ANCHOR_BYTES)
        )
        if hot_anchors.isEmpty():
            break
        unskewed_dfs.append(segments.join(hot_anchors, "anchor", "left_anti"))
        hot_segments = segments.join(hot_anchors, "anchor", "left_semi")
        hot_segments = hot_segments.withColumn("digest", content_digest(col("content")))
        distinct_segments = materialize_to_scratch(
            hot_segments.groupBy("digest")
            .agg(
                count("*").alias("copies"),
                F.first(struct(*segments.columns)).alias("one"),
            )
            .select("digest", "copies", "one.*")
        )
        end = (col("offset") + col("length")).alias("end")
        duplicates = hot_segments.join(
            distinct_segments.filter(col("copies") > 1), "digest", "left_semi"
        )
        span_dfs.append(duplicates.select("text_no", col("offset").alias("start"), end))
        segments = distinct_segments.drop("digest", "copies")
        if ngram_length:
            keep = ["text_no", "offset", "content"]
            segments = materialize_to_scratch(
                _explode_segments(_with_segments(segments, window, ngram_length, keep))
            )
    partitioned = (
        union_by_name([*unskewed_dfs, segments])
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    search = partial(_search_blocks, window=window)
    return union_by_name(
        [partitioned.mapInArrow(search, "text_no long, start int, end int"), *span_dfs]
    )


def _with_segments(
    df: DataFrame, window: int, ngram_length: int, keep: list[str]
) -> DataFrame:
    """Select the ``keep`` columns and add a ``segments`` column computed from ``content``."""

    def add_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = rebatch_by_size([batch], "content", limit=_HASHING_BYTES)
            segments = [
                _compute_segments(chunk["content"], window, ngram_length)
                for chunk in chunks
            ]
            yield batch.select(keep).append_column(
                "segments", pa.concat_arrays(segments)
            )

    schema = df.select(*keep, lit(None).cast(_SEGMENTS_TYPE).alias("segments")).schema
    return df.mapInArrow(add_segments, schema)


def _explode_segments(segmented_df: DataFrame) -> DataFrame:
    """Return one row per segment, with its content and its ``offset`` in the full text."""

    def extract_segment(content: Column, segment: Column) -> Column:
        return struct(
            segment["anchor"].alias("anchor"),
            (col("offset") + segment["start"]).alias("offset"),
            segment["length"].alias("length"),
            content.substr(segment["start"] + 1, segment["length"]).alias("content"),
        )

    def extract_all_segments(content: Column) -> Column:
        return transform("segments", lambda segment: extract_segment(content, segment))

    return segmented_df.select(
        "text_no", inline(bind_once(col("content"), extract_all_segments))
    )


def _compute_segments(contents: pa.Array, window: int, ngram_length: int) -> pa.Array:
    """Compute the segments of each string, hashing long strings in chunks."""
    data, offsets = to_flat_bytes(contents)
    chunk_segments = [
        _segment_chunk(chunk_start, data, offsets, window, ngram_length)
        for chunk_start in range(0, len(data) + 1, _HASHING_BYTES)
    ]
    text_indices, *fields = map(np.concatenate, zip(*chunk_segments))
    segments = pa.StructArray.from_arrays(
        fields, ["anchor", "start", "length", "recurs"]
    )
    return to_list_array(
        segments, counts_to_offsets(np.bincount(text_indices, minlength=len(contents)))
    )


def _segment_chunk(
    first: int, data: np.ndarray, offsets: np.ndarray, window: int, ngram_length: int
) -> tuple[np.ndarray, ...]:
    """Group the windows starting in the chunk at offset ``first`` into runs with the same anchor.

    Returns each segment's string index and struct fields. ``recurs`` is true if the anchor n-gram
    slides out of a window and the next window still has the same anchor. This is always the case
    when a segment contains two equal windows.
    """
    chunk_size = min(_HASHING_BYTES, len(data) - first)
    ngrams_per_window = window - ngram_length + 1
    ngram_hashes = _hash_byte_ngrams(
        np.pad(data[first : first + chunk_size + window], (0, window)), ngram_length
    )
    anchors = _sliding_window_reduce(np.minimum, ngram_hashes, 1, ngrams_per_window)[
        :chunk_size
    ]

    offsets = offsets - first
    window_start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    split_points = np.concatenate(
        [np.flatnonzero(run_start_mask(anchors)), offsets, window_start_limits]
    )
    split_points = np.sort(split_points.clip(0, chunk_size))
    bounds = split_points[run_start_mask(split_points)]
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    segment_counts = np.where(
        bounds[:-1] < window_start_limits[text_indices],
        -(-np.diff(bounds) // ngrams_per_window),
        0,
    )
    run_indices = parent_indices(segment_counts)
    starts = bounds[run_indices] + ngrams_per_window * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    last_window_starts = (
        np.minimum(starts + ngrams_per_window, bounds[run_indices + 1]) - 1
    )

    anchor_exits = np.flatnonzero(ngram_hashes[:chunk_size] == anchors)
    return (
        text_indices[run_indices],
        anchors[starts].view(np.int64),
        (starts - offsets[text_indices[run_indices]]).astype(np.int32),
        (last_window_starts - starts + window).astype(np.int32),
        np.searchsorted(anchor_exits, last_window_starts)
        > np.searchsorted(anchor_exits, starts),
    )


def _hash_byte_ngrams(data: np.ndarray, ngram_length: int) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_length`` bytes in ``data``."""
    word_size = 8 if ngram_length >= 8 else 1
    words = np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,))
    return _sliding_window_reduce(
        chain_hashes, words.astype(np.uint64), word_size, ngram_length
    )


def _sliding_window_reduce(
    combine, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` positions to ``target_width`` by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _search_blocks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Pack distinct segments into blocks, keeping anchors together, and yield duplicate spans.

    Identical segments are full duplicates, so an anchor with no unique segments is not searched.
    """
    for batch in rebatch_by_key(batches, "anchor"):
        codes = batch["content"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        duplicates = batch.filter(counts[codes] > 1)
        yield _build_span_batch(
            duplicates["text_no"], duplicates["offset"], duplicates["length"]
        )

        anchors = batch["anchor"].to_numpy()[first_indices]
        candidates = batch.take(first_indices[np.isin(anchors, anchors[counts == 1])])
        bounds = np.flatnonzero(
            np.append(run_start_mask(candidates["anchor"].to_numpy()), True)
        )
        for anchor_slice in slice_by_weight(
            list_sums(candidates["length"].to_numpy(), bounds), BLOCK_BYTES
        ):
            yield _find_block_duplicates(
                candidates[bounds[anchor_slice.start] : bounds[anchor_slice.stop]],
                window,
            )


def _find_block_duplicates(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return a span for each run of duplicate windows in a block of segments."""
    data, offsets = to_flat_bytes(block["content"])
    repeat_starts = np.flatnonzero(find_repeat_starts(data, offsets, window))
    segment_indices = np.searchsorted(offsets, repeat_starts, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(repeat_starts - np.arange(len(repeat_starts)) + segment_indices)
    )
    segment_indices = segment_indices[run_starts]
    starts = (
        repeat_starts[run_starts]
        - offsets[segment_indices]
        + block["offset"].to_numpy()[segment_indices]
    )
    lengths = np.diff(run_starts, append=len(repeat_starts)) + window - 1
    return _build_span_batch(
        block["text_no"].take(segment_indices),
        starts.astype(np.int32),
        lengths.astype(np.int32),
    )


def _build_span_batch(text_ids, starts, lengths) -> pa.RecordBatch:
    ends = pc.add(starts, lengths)
    return pa.record_batch({"text_no": text_ids, "start": starts, "end": ends})


def _remove_spans(df: DataFrame) -> DataFrame:
    """Remove the byte ranges in ``spans`` from each row's ``content``."""
    content_length = F.length("content")
    spans = coalesce("spans", array())

    def concat_gaps(content: Column) -> Column:
        gaps = map_span_gaps(
            spans,
            content_length,
            lambda start, length: content.substr(start + 1, length).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    remaining_content = bind_once(col("content"), concat_gaps)
    return df.select(
        "doc_id",
        content_length.cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remaining_content.alias("kept"),
    )
