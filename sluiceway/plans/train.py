"""Train candidate models on a feature batch, select the best on validation data and register it."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from sluiceway.contract import Target
from sluiceway.errors import DataRejected
from sluiceway.model import AnyModel
from sluiceway.operators import release
from sluiceway.operators.features import compute_label_rates
from sluiceway.operators.logistic import INVALID_FEATURE_MESSAGE
from sluiceway.operators.profiles import compute_training_statistics
from sluiceway.operators.scoring import with_probabilities
from sluiceway.operators.splitting import TEST, TRAIN, VALIDATION, stratified_split
from sluiceway.plans.register import (
    DEFAULT_CANDIDATES,
    TrainingArtifacts,
    Learner,
    log_runs,
    register_runs,
)
from sluiceway.plans.report import RunReport
from sluiceway.runtime import (
    collect_summary,
    create_local_df,
    materialize,
    run_concurrently,
    union_by_name,
)
from sluiceway.settings import ReleaseFloors, Run, validate_model_name
from sluiceway.sources.lake import Lake
from sluiceway.sources.models import to_record

CANDIDATE_METRICS_SCHEMA = """model_name string, training_batch_id string, candidate_no int, split_name string,
    row_count bigint, roc_auc double, average_precision double, f1 double"""
INPUT_EXAMPLE_ROWS = 5
REPORTED_COLUMNS = [
    "model_version",
    "winner_no",
    "test_roc_auc",
    "test_average_precision",
    "test_f1",
    "champion_roc_auc",
    "gate_passed",
]


@dataclass(frozen=True)
class _TrainingResult:
    artifacts: TrainingArtifacts
    measures: list[Row]
    facts: dict


def train_batches(
    lake: Lake,
    runs: Sequence[Run],
    model_name: str,
    floors: ReleaseFloors = ReleaseFloors(),
    candidates: Sequence[Learner] = DEFAULT_CANDIDATES,
) -> RunReport:
    """Run :func:`train` on the stored Gold batch of each run.

    Rows are identified by the entity key alone, so the same files produce the same model under
    any batch id.
    """
    dfs_by_run = {run: lake.gold.read([run.batch_id]) for run in runs}
    return train(lake, dfs_by_run, [lake.contract.key], model_name, floors, candidates)


def train(
    lake: Lake,
    dfs_by_run: Mapping[Run, DataFrame],
    key_columns: Sequence[str],
    model_name: str,
    floors: ReleaseFloors = ReleaseFloors(),
    candidates: Sequence[Learner] = DEFAULT_CANDIDATES,
) -> RunReport:
    """Train on each run's feature rows concurrently and register the best models in batch order.

    ``key_columns`` identify a row. Candidates are fitted on the train split only and compared on
    the validation split. Only the best candidate is evaluated on the test split, which is used for
    the release gates. Every candidate is saved under its name and can be reloaded with
    ``ModelRegistry.load_candidates``.
    """
    validate_model_name(model_name)
    if not candidates or len({learner.name for learner in candidates}) < len(
        candidates
    ):
        raise ValueError("Training needs candidates, each with a name of its own")

    def try_train_run(run: Run) -> _TrainingResult | DataRejected:
        try:
            return _train_single_run(
                lake, dfs_by_run[run], key_columns, candidates, model_name, run
            )
        except DataRejected as error:
            return error

    results = run_concurrently(lake.spark, try_train_run, dfs_by_run)
    report, trained_runs = RunReport(), {}
    for run, result in zip(dfs_by_run, results):
        if isinstance(result, DataRejected):
            report.reject(run.batch_id, "untrainable", str(result))
        else:
            trained_runs[model_name, run.batch_id] = result
    if not trained_runs:
        return report

    metric_records = [
        row.asDict() for result in trained_runs.values() for row in result.measures
    ]
    holdout_report_df = release.build_holdout_report(
        create_local_df(lake.spark, metric_records, CANDIDATE_METRICS_SCHEMA)
    )
    log_runs(
        lake.registry,
        holdout_report_df,
        lake.contract.feature_names,
        candidates,
        lake.environment,
    )
    artifacts = {key: result.artifacts for key, result in trained_runs.items()}
    for record in register_runs(
        lake.registry, holdout_report_df, floors, artifacts, lake.environment
    ):
        batch_id = record["training_batch_id"]
        run_metrics = trained_runs[model_name, batch_id].facts | {
            name: record[name] for name in REPORTED_COLUMNS
        }
        if record["gate_passed"]:
            report.succeed(batch_id, "registered", **run_metrics)
        else:
            report.fail_gates(
                batch_id, "registered", record["failed_gates"], **run_metrics
            )
    return report


def score_candidates(
    split_df: DataFrame, models: Mapping[str, AnyModel], winner_no: int, target: Target
) -> DataFrame:
    """Return each row once per candidate, with its score. Only the winner scores test rows."""
    dfs = []
    for candidate_no, (name, model) in enumerate(models.items(), start=1):
        candidate_metadata = dict(
            candidate_no=candidate_no,
            candidate_name=name,
            is_winner=candidate_no == winner_no,
        )
        candidate_df = split_df.withColumns(
            {column: lit(value) for column, value in candidate_metadata.items()}
        )
        should_score = col("is_winner") | (col("split_name") != TEST)
        dfs.append(
            with_probabilities(
                candidate_df.filter(should_score), {target.probability: model}
            )
        )
        dfs.append(candidate_df.filter(~should_score))
    return union_by_name(dfs)


def _train_single_run(
    lake: Lake,
    df: DataFrame,
    key_columns: Sequence[str],
    candidates: Sequence[Learner],
    model_name: str,
    run: Run,
) -> _TrainingResult:
    spark = lake.spark
    target = lake.contract.target
    features = lake.contract.feature_names
    run_keys = {"model_name": model_name, "training_batch_id": run.batch_id}
    assigned_df = stratified_split(
        df.select(*key_columns, *features, target.label), key_columns, target.label
    )
    split_df = materialize(assigned_df, "split_name").withColumns(
        {n: lit(v) for n, v in run_keys.items()}
    )
    splits = {
        name: split_df.filter(col("split_name") == name)
        for name in (TRAIN, VALIDATION, TEST)
    }
    split_counts = collect_summary(
        compute_label_rates(split_df, ["split_name"], target.label)
    )
    if sum(0 < counts.positives < counts.row_count for counts in split_counts) < len(
        splits
    ):
        raise DataRejected("a split lacks one of the two classes")
    feature_stats = compute_training_statistics(splits[TRAIN], features, target.label)
    training_profile = [feature_stats[name] for name in features]
    if not all(math.isfinite(stats.training_stddev or 0) for stats in training_profile):
        raise DataRejected(INVALID_FEATURE_MESSAGE)

    fitted_models = run_concurrently(
        spark,
        lambda learner: learner.fit(
            splits[TRAIN], features, target.label, feature_stats
        ),
        candidates,
    )
    models = dict(enumerate(fitted_models, start=1))
    validation_metrics = _evaluate_split(splits[VALIDATION], models, target)
    validation_metrics_df = create_local_df(
        spark, (row.asDict() for row in validation_metrics), CANDIDATE_METRICS_SCHEMA
    )
    winner_no = release.select_best_candidates(validation_metrics_df).first().winner_no
    test_metrics = _evaluate_split(splits[TEST], {winner_no: models[winner_no]}, target)

    model_records = {
        candidate_no: to_record(model, lake.registry.pipelines)
        for candidate_no, model in models.items()
    }
    lake.registry.candidates.append_records(
        run_keys
        | model_records[candidate_no]
        | {"candidate_no": candidate_no, "candidate_name": learner.name}
        for candidate_no, learner in enumerate(candidates, start=1)
    )
    examples = (
        splits[TRAIN].orderBy(*key_columns).select(*features).take(INPUT_EXAMPLE_ROWS)
    )
    run_metrics = {
        f"{counts.split_name}_rows": counts.row_count for counts in split_counts
    }
    run_metrics |= {
        f"validation_roc_auc_{row.candidate_no}": row.roc_auc
        for row in validation_metrics
    }
    artifacts = TrainingArtifacts(
        model_records[winner_no], examples, training_profile, run.job_run_id
    )
    return _TrainingResult(artifacts, validation_metrics + test_metrics, run_metrics)


def _evaluate_split(
    df: DataFrame, models: Mapping[int, AnyModel], target: Target
) -> list[Row]:
    """Score one split with each model, keyed by candidate number, and return their metrics."""
    id_columns = [*release.RUN_KEYS, "split_name", target.label]
    models_by_column = {
        str(candidate_no): model for candidate_no, model in models.items()
    }
    scored_df = materialize(
        with_probabilities(df, models_by_column).select(*id_columns, *models_by_column)
    )
    unpivoted_df = scored_df.unpivot(
        id_columns, None, "candidate_no", target.probability
    )
    candidate_scores_df = unpivoted_df.withColumn(
        "candidate_no", col("candidate_no").cast("int")
    )
    return collect_summary(
        release.compute_candidate_metrics(candidate_scores_df, target)
    )
