"""Audits that verify the lineage recorded on stored predictions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lead,
    lit,
    when,
)

from sluiceway.contract import BATCH_ID_COLUMN, Contract
from sluiceway.functions.encoding import decision
from sluiceway.functions.numbers import sigmoid
from sluiceway.model import Model, ModelVersion
from sluiceway.operators.aliases import ALIAS_KEYS
from sluiceway.operators.profiles import MODEL_VERSION_KEYS
from sluiceway.operators.scoring import tree_log_odds, with_probabilities
from sluiceway.runtime import create_local_df, materialize, union_by_name

SCORE_TOLERANCE = 1e-9
LINEAR_MODEL_SCHEMA = """model_name string, model_version string, _model int, _intercept double,
    _weights array<double>"""


def reproduce_scores(
    predictions: DataFrame,
    gold: DataFrame,
    version_chunks: Iterable[Sequence[ModelVersion]],
    contract: Contract,
) -> DataFrame:
    """Rescore every prediction with its recorded model version, and count the findings per batch.

    The versions in a chunk are applied in one pass, each to the rows it originally scored.
    """
    spark = predictions.sparkSession
    target = contract.target
    features = contract.feature_names
    join_keys = target.row_keys
    first_key_col = f"first_{target.key}"
    stored_score = col(target.probability)
    expected_decision = decision(stored_score, col("decision_threshold"))
    finding = (
        when(isnull("_in_gold"), "no_features")
        .when(F.abs(col("_score") - stored_score) > SCORE_TOLERANCE, "score_differs")
        .when(col(target.decision) != expected_decision, "decision_differs")
        .otherwise("reproduced")
    )

    def aggregate_findings(findings: DataFrame) -> DataFrame:
        agg_exprs = F.sum("row_count").alias("row_count"), F.min(first_key_col).alias(
            first_key_col
        )
        return findings.groupBy(BATCH_ID_COLUMN, "finding").agg(*agg_exprs)

    base_df = predictions.withColumns(
        {"row_count": lit(1), first_key_col: col(target.key)}
    )
    features_df = base_df.join(
        gold.select(*join_keys, *features, lit(True).alias("_in_gold")),
        join_keys,
        "left",
    )
    chunk_counts, known_versions = [], []
    for chunk in version_chunks:
        rescored_df = union_by_name(_rescore_versions(features_df, chunk, features))
        chunk_counts.append(
            materialize(aggregate_findings(rescored_df.withColumn("finding", finding)))
        )
        known_versions += [
            {"model_name": version.name, "model_version": version.version}
            for version in chunk
        ]
    unmatched_df = base_df.join(
        create_local_df(spark, known_versions, LINEAR_MODEL_SCHEMA),
        MODEL_VERSION_KEYS,
        "left_anti",
    )
    return aggregate_findings(
        union_by_name(
            [*chunk_counts, unmatched_df.withColumn("finding", lit("no_model"))]
        )
    )


def _rescore_versions(
    df: DataFrame, versions: Sequence[ModelVersion], features: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield DataFrames of the rows scored by ``versions``, with a recomputed ``_score`` column."""
    yield _rescore_in_single_pass(
        df, [v for v in versions if isinstance(v.model, Model)], features
    )
    for version in versions:
        if not isinstance(version.model, Model):
            matches_version = (col("model_name") == version.name) & (
                col("model_version") == version.version
            )
            yield with_probabilities(
                df.filter(matches_version), {"_score": version.model}
            )


def _rescore_in_single_pass(
    df: DataFrame, versions: Sequence[ModelVersion], features: Sequence[str]
) -> DataFrame:
    models = [version.model for version in versions]
    coefficient_rows = [
        {
            "model_name": version.name,
            "model_version": version.version,
            "_model": index,
            "_intercept": model.intercept,
            "_weights": [
                dict(zip(model.features, model.weights)).get(name, 0.0)
                for name in features
            ],
        }
        for index, (version, model) in enumerate(zip(versions, models))
    ]
    coefficients_df = create_local_df(
        df.sparkSession, coefficient_rows, LINEAR_MODEL_SCHEMA
    )
    terms = [f"_weights[{index}] * `{name}`" for index, name in enumerate(features)]
    log_odds = expr(" + ".join(["_intercept", *terms]))
    if any(model.tree_nodes for model in models):
        log_odds = log_odds + tree_log_odds(models, col("_model"), features)
    return df.join(broadcast(coefficients_df), MODEL_VERSION_KEYS).withColumn(
        "_score", sigmoid(log_odds)
    )


def check_alias_lineage(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each prediction's version with the one its alias pointed to at scoring time.

    An event is valid from its own timestamp until the earliest timestamp of any event with a higher
    sequence number.
    """
    latest_first_window = Window.partitionBy(*ALIAS_KEYS).orderBy(desc("event_seq"))
    periods = events.select(
        *ALIAS_KEYS,
        col("model_version").alias("state"),
        col("event_ts").alias("since"),
        F.min("event_ts")
        .over(latest_first_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("ended"),
    )
    counts = _count_by_state(
        predictions,
        [BATCH_ID_COLUMN, *ALIAS_KEYS, "model_version"],
        periods,
        ALIAS_KEYS,
        "none",
    )
    alias_counts = counts.withColumnRenamed("state", "alias_version")
    return alias_counts.withColumn("consistent", expr("model_version = alias_version"))


def check_release_evidence(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count predictions by their model version's ``gate_state`` at scoring time.

    The state comes from the latest release check as of that time: passed, failed, or unchecked if
    there was none.
    """
    checks = metrics.groupBy(
        *MODEL_VERSION_KEYS, col("registered_ts").alias("since")
    ).agg(expr("if(bool_and(gate_passed), 'passed', 'failed') AS state"))
    version_window = Window.partitionBy(*MODEL_VERSION_KEYS).orderBy("since")
    periods = checks.withColumn("ended", lead("since").over(version_window))
    counts = _count_by_state(
        predictions,
        [BATCH_ID_COLUMN, *MODEL_VERSION_KEYS],
        periods,
        MODEL_VERSION_KEYS,
        "unchecked",
    )
    return counts.withColumnRenamed("state", "gate_state")


def _count_by_state(
    predictions: DataFrame,
    by: Sequence[str],
    periods: DataFrame,
    join_keys: Sequence[str],
    default_state: str,
) -> DataFrame:
    """Count predictions by the ``state`` valid at scoring time, using a point-in-time join.

    Periods for the same key never overlap, so the join cannot fan out.
    """
    counts_by_ts = predictions.groupBy(*by, "scored_ts").count()
    key_condition = " AND ".join(f"score.{key} = period.{key}" for key in join_keys)
    join_condition = expr(
        f"{key_condition} AND since <= scored_ts AND (ended IS NULL OR scored_ts < ended)"
    )
    return (
        counts_by_ts.alias("score")
        .join(periods.alias("period"), join_condition, "left")
        .select("score.*", coalesce("state", lit(default_state)).alias("state"))
        .groupBy(*by, "state")
        .agg(F.sum("count").alias("row_count"))
    )
