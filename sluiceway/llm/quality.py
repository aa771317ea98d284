"""Filter low-quality documents using two heuristic rules and anomaly detection on text statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, xxhash64

from sluiceway.llm.arrays import rebatch_by_size
from sluiceway.llm.frames import (
    select_texts_with_digest,
    materialize_to_scratch,
    exclude_documents,
)
from sluiceway.llm.isolation import IsolationForest
from sluiceway.llm.text_statistics import STATISTIC_COLUMNS, compute_text_statistics

# Isolation forest features: (numerator, denominator, spread below which differences are negligible).
# Document length is excluded so that long documents are not flagged as anomalies.
RATIO_FEATURES = (
    ("word_chars", "n_words", 1.0),
    ("n_symbols", "n_words", 0.1),
    ("n_symbols", "word_chars", 0.02),
    ("n_punctuation", "word_chars", 0.05),
    ("n_capitals", "word_chars", 0.1),
    ("n_digits", "word_chars", 0.2),
    ("n_letterless_words", "n_words", 0.1),
    ("n_repeat_words", "n_words", 0.3),
    ("n_dup_lines", "n_lines", 0.5),
)
# Anomaly scores are quantized to multiples of 1 / SCORE_STEPS to keep their histogram small and exact.
SCORE_STEPS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Heuristic rule thresholds and settings for training and calibrating the isolation forest.

    The forest is trained on at most ``max_training_rows`` rows labelled good, sampled by hash. Its
    threshold minimizes misclassifications on all labelled rows, with each false rejection of a good
    document weighted by ``false_reject_cost``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 256
    max_training_rows: int = 8192
    false_reject_cost: float = 3.0
    seed: int = 42


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate document quality. ``labels`` maps some ``doc_id`` to a ``quality`` of 1 (good) or 0.

    Returns one row per input row: ``doc_id``, the text's ``digest``, its statistics,
    ``base_failed`` (too few words or too many repeated words), ``anomaly_score`` and ``kept``.

    Null text is treated as empty and fails; long texts are not truncated. Rows with the same ID
    share a label but are evaluated on their own text. Null, invalid and conflicting labels are
    ignored. Unless at least two good rows and one bad row pass the heuristic rules, only those
    rules determine ``kept``. Other columns are ignored, and empty input returns no rows.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    stats_df = materialize_to_scratch(
        _compute_document_stats(docs).withColumn("base_failed", base_failed)
    )
    labelled_df = materialize_to_scratch(
        stats_df.filter(~col("base_failed")).join(
            _get_unanimous_labels(labels), "doc_id"
        )
    )
    forest = _fit_isolation_forest(labelled_df.filter("good"), rules)
    if forest is None:
        scored_df = stats_df.withColumn("anomaly_score", lit(None).cast("double"))
        return scored_df.withColumn("kept", ~col("base_failed"))
    is_inlier = col("anomaly_score") <= _calibrate_threshold(
        _with_anomaly_score(labelled_df, forest), rules
    )
    return _with_anomaly_score(stats_df, forest).withColumn(
        "kept", ~col("base_failed") & is_inlier
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, rules).filter(~col("kept"))
    )


def _compute_document_stats(docs: DataFrame) -> DataFrame:
    def compute_batch_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            key_columns = {name: batch[name] for name in ("doc_id", "digest")}
            yield pa.record_batch(key_columns | compute_text_statistics(batch["text"]))

    stats_schema = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    return select_texts_with_digest(docs).mapInArrow(
        compute_batch_stats, f"doc_id long, digest binary, {stats_schema}"
    )


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return a ``good`` flag for each ``doc_id`` whose valid labels all agree."""
    votes_df = (
        labels.select("doc_id", col("quality").try_cast("int").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("share"))
    )
    return votes_df.filter(col("share").isin(0, 1)).select(
        "doc_id", (votes_df.share == 1).alias("good")
    )


def _compute_ratio_features(stats: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack(
        [
            stats[num].to_numpy() / np.maximum(stats[denom].to_numpy(), 1)
            for num, denom, _ in RATIO_FEATURES
        ]
    )


def _fit_isolation_forest(
    good_df: DataFrame, rules: QualityRules
) -> IsolationForest | None:
    sample_key = xxhash64(lit(rules.seed), "digest")
    distinct_df = good_df.select("digest", *STATISTIC_COLUMNS).distinct()
    sample = (
        distinct_df.orderBy(sample_key, "digest")
        .limit(rules.max_training_rows)
        .toArrow()
    )
    if len(sample) < 2:
        return None
    min_spread = np.array([spread for _, _, spread in RATIO_FEATURES])
    return IsolationForest(
        _compute_ratio_features(sample),
        min_spread,
        rules.trees,
        rules.rows_per_tree,
        rules.seed,
    )


def _with_anomaly_score(stats_df: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                np.rint(forest.scores(_compute_ratio_features(batch)) * SCORE_STEPS)
                / SCORE_STEPS
            )
            yield batch.append_column("anomaly_score", pa.array(scores))

    return stats_df.mapInArrow(
        score_batches, stats_df.withColumn("anomaly_score", lit(0.0)).schema
    )


def _calibrate_threshold(labelled_df: DataFrame, rules: QualityRules) -> float:
    """Return the maximum score to accept: the median of the thresholds that minimize weighted error."""
    score_bin = F.round(col("anomaly_score") * SCORE_STEPS).cast("int").alias("step")
    bad_counts, good_counts = histogram = np.zeros((2, SCORE_STEPS + 1))
    for row in labelled_df.groupBy("good", score_bin).count().collect():
        histogram[int(row["good"]), row["step"]] = row["count"]
    errors = np.cumsum(bad_counts) + rules.false_reject_cost * (
        good_counts.sum() - np.cumsum(good_counts)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    filtering_reduces_error = best_bins[-1] < SCORE_STEPS
    return (
        float(best_bins[len(best_bins) // 2] / SCORE_STEPS)
        if filtering_reduces_error
        else 1.0
    )
