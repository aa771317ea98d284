"""Remove duplicate runs of lines from a corpus, using only built-in DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in every window of
``min_lines`` lines, so identical windows select the same line. Positions that share a fingerprint
are extended left and right to a full window. Each window is joined only to its first occurrence,
rather than to every duplicate, so a line that appears in a third of all documents costs no more
than any other. Overlapping matches are merged into the full duplicate run.

Runs shorter than a window are all fingerprinted, then filtered by word count and document
frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sluiceway.llm.frames import materialize_for_hash_join, materialize_to_scratch
from sluiceway.llm.spans import total_span_length, map_span_gaps, merge_spans, bind_once
from sluiceway.runtime import union_by_name

MIN_LINES = 3
MIN_WORDS = 50
MIN_DOCUMENTS = 10


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove all but the first occurrence of each long or frequent run of lines.

    A run is long if it has at least ``min_lines`` lines or ``min_words`` whitespace-separated
    words. It is frequent if it appears in at least ``min_documents`` documents.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``
    and the removed ``runs`` (0-based ``start`` line and exclusive ``end``). Lines are split on
    ``\\n`` and compared by 64-bit hash. Blank lines are ignored during matching and are removed
    only when they fall inside a run. Occurrences are ordered by id and then by line number, so the
    first one is kept, including within a single document.

    Null text stays null and has no lines; empty text has one blank line. Null ids sort last. Rows
    with the same id are ordered by text hash, and rows with the same id and text are treated as one
    document and get the same result. Runtime is linear in text length. Other columns are ignored,
    and empty input returns no rows.
    """
    text, runs = col("row.text"), col("runs")
    return _with_duplicate_runs(
        docs.select("doc_id", "text"), min_lines, min_words, min_documents
    ).select(
        "row.doc_id",
        _remove_line_runs(text, runs).alias("text"),
        when(text.isNull(), 0)
        .otherwise(size(_split_lines(text)))
        .cast("long")
        .alias("n_lines"),
        total_span_length(runs).alias("n_removed"),
        runs,
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all other columns.

    A document is dropped if removing its duplicate lines leaves only whitespace.
    """
    text = _remove_line_runs(col("row.text"), col("runs"))
    rows = _with_duplicate_runs(docs, min_lines, min_words, min_documents)
    deduped = rows.withColumn("row", col("row").withField("text", text))
    return deduped.filter((size("runs") == 0) | _has_content(col("row.text"))).select(
        "row.*"
    )


def _with_duplicate_runs(
    docs: DataFrame, min_lines: int, min_words: int, min_documents: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with the ``runs`` to remove from it."""
    if min(min_lines, min_words, min_documents) < 1:
        raise ValueError("min_lines, min_words and min_documents must be positive")
    doc_key = struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ).alias("document")
    keyed_docs = docs.select(doc_key, "text")
    duplicates = _find_duplicate_windows(
        materialize_to_scratch(_winnow_fingerprints(keyed_docs, min_lines)), min_lines
    )
    if min_lines > 1:
        short_runs = materialize_to_scratch(
            _enumerate_short_runs(keyed_docs, min_lines - 1)
        )
        duplicates = union_by_name(
            [
                duplicates,
                _find_duplicate_short_runs(short_runs, min_words, min_documents),
            ]
        )
    runs = materialize_for_hash_join(
        duplicates.groupBy("document")
        .agg(collect_set(struct("start", "end")).alias("runs"))
        .withColumn("runs", merge_spans(col("runs")))
    )
    rows = docs.select(doc_key, struct("*").alias("row")).join(runs, "document", "left")
    return rows.select("row", coalesce("runs", array()).alias("runs"))


def _winnow_fingerprints(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return each selected line's ``fingerprint``, ``context`` and offset in it (``at``)."""
    hashed_lines = transform(
        _split_lines(col("text")),
        lambda line, line_number: when(
            _has_content(line),
            struct(xxhash64(line).alias("hash"), line_number.alias("number")),
        ),
    )

    def select_fingerprints(lines: Column) -> Column:
        def min_hash_position(window_start: Column) -> Column:
            hashes = F.slice(lines, window_start, window)["hash"]
            return (window_start + array_position(hashes, array_min(hashes)) - 1).cast(
                "int"
            )

        def build_fingerprint(position: Column) -> Column:
            n_preceding = least(position - 1, lit(window - 1))
            return struct(
                element_at(lines, position)["hash"].alias("fingerprint"),
                n_preceding.alias("at"),
                F.slice(lines, position - n_preceding, n_preceding + window).alias(
                    "context"
                ),
            )

        min_positions = transform(
            sequence(lit(1), size(lines) - window + 1), min_hash_position
        )
        return when(
            size(lines) >= window,
            transform(array_distinct(min_positions), build_fingerprint),
        )

    return keyed_docs.select(
        "document", inline(bind_once(array_compact(hashed_lines), select_fingerprints))
    )


def _find_duplicate_windows(fingerprints: DataFrame, window: int) -> DataFrame:
    """Return the windows (``document``, ``start``, ``end``) that duplicate an earlier one.

    Both aggregates are materialized before their joins so that Spark can split skewed keys.
    """
    shared_fingerprints = materialize_to_scratch(
        fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
    )

    def build_window(window_start: Column) -> Column:
        lines = F.slice("context", window_start, window)
        return struct(
            lines["hash"].alias("hashes"),
            lines[0]["number"].alias("start"),
            (lines[window - 1]["number"] + 1).alias("end"),
            (col("at") - window_start + 2).alias("place"),
        )

    candidate_windows = transform(
        sequence(lit(1), size("context") - window + 1), build_window
    )
    is_window_minimum = array_position("hashes", array_min("hashes")) == col("place")
    matches = materialize_to_scratch(
        fingerprints.join(shared_fingerprints, "fingerprint", "left_semi")
        .select("document", inline(candidate_windows))
        .filter(is_window_minimum)
    )
    position = struct("document", "start")
    first_occurrences = materialize_to_scratch(
        matches.groupBy("hashes").agg(F.min(position).alias("earliest"))
    )
    return matches.join(first_occurrences, "hashes").filter(position > col("earliest"))


def _enumerate_short_runs(keyed_docs: DataFrame, max_lines: int) -> DataFrame:
    """List all runs of up to ``max_lines`` lines (``fingerprint``, ``words``, ``start``, ``end``)."""

    def summarize_line(line: Column, line_number: Column) -> Column:
        word_count = regexp_count(line, lit(r"\S+")).alias("words")
        return struct(
            xxhash64(line).alias("hash"), line_number.alias("number"), word_count
        )

    def summarize_run(run: Column) -> Column:
        return struct(
            xxhash64(run["hash"]).alias("fingerprint"),
            aggregate(run["words"], lit(0), lambda acc, x: acc + x).alias("words"),
            run[0]["number"].alias("start"),
            (element_at(run, -1)["number"] + 1).alias("end"),
        )

    def build_runs(lines: Column) -> Column:
        def runs_starting_at(_: Column, start: Column) -> Column:
            lengths = sequence(lit(1), least(lit(max_lines), size(lines) - start))
            return transform(
                lengths, lambda length: summarize_run(F.slice(lines, start + 1, length))
            )

        return flatten(transform(lines, runs_starting_at))

    non_blank_lines = F.filter(
        transform(_split_lines(col("text")), summarize_line),
        lambda line: line["words"] > 0,
    )
    return keyed_docs.select("document", inline(bind_once(non_blank_lines, build_runs)))


def _find_duplicate_short_runs(
    runs: DataFrame, min_words: int, min_documents: int
) -> DataFrame:
    """Return long or frequent runs (``document``, ``start``, ``end``) that duplicate an earlier one.

    The join's inputs and output are materialized so that Spark can split skewed keys.
    """
    join_keys = ["fingerprint", "words"]
    position = struct("document", "start")
    is_long_or_frequent = (col("words") >= min_words) | (
        col("documents") >= min_documents
    )
    first_occurrences = materialize_to_scratch(
        runs.groupBy(*join_keys, "document")
        .agg(F.min("start").alias("start"), count("*").alias("copies"))
        .groupBy(*join_keys)
        .agg(
            F.min(position).alias("earliest"),
            count("*").alias("documents"),
            F.sum("copies").alias("copies"),
        )
        .filter((col("copies") > 1) & is_long_or_frequent)
        .select(*join_keys, "earliest")
    )
    duplicates = runs.join(first_occurrences.hint("shuffle_hash"), join_keys).filter(
        position > col("earliest")
    )
    return materialize_to_scratch(duplicates.select("document", "start", "end"))


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def remaining_lines(lines: Column) -> Column:
        return flatten(
            map_span_gaps(
                runs,
                size(lines),
                lambda start, length: F.slice(lines, start + 1, length),
            )
        )

    deduped_text = array_join(bind_once(_split_lines(text), remaining_lines), "\n")
    return when(size(runs) > 0, deduped_text).otherwise(text)


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")
