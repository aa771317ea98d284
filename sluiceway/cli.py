"""Command-line interface for the jobs and stages of the churn pipeline.

Each command prints one JSON line per run, and exits with 1 if a run was rejected or failed a gate.
"""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from sluiceway.plans import jobs, refine
from sluiceway.plans.ingest import ingest, landed_files
from sluiceway.plans.monitor import monitor_batches
from sluiceway.plans.promote import promote
from sluiceway.plans.report import RunReport
from sluiceway.plans.score import score_batches
from sluiceway.plans.train import train_batches
from sluiceway.plans.upkeep import backfill_labels
from sluiceway.presets.churn import CHURN, TELCO_HEADERS, main_model_name
from sluiceway.queries.catalog import QUERIES
from sluiceway.runtime import build_session, collect_per_batch
from sluiceway.settings import (
    DECISION_THRESHOLD,
    ENVIRONMENTS,
    INPUT_ROLES,
    PRODUCTION,
    SCORING_ALIAS,
    MonitorLimits,
    ReleaseFloors,
    Run,
    generate_manual_batch_id,
)
from sluiceway.sources.lake import Lake
from sluiceway.streaming.ingest import StreamingIngest
from sluiceway.streaming.running import MAX_MICRO_BATCH_BYTES, stream_reader
from sluiceway.streaming.scoring import ScoringDeployment

# Argument groups shared across subcommands.
LAKE_ARGS = {
    "--root": {"required": True, "help": "the folder that holds the lake"},
    "--environment": {"choices": ENVIRONMENTS, "default": "dev"},
}
EXISTING_RUN_ARGS = {"--batch-id": {"required": True}, "--job-run-id": {"default": ""}}
HEADER_ARGS = {
    "--telco-headers": {
        "action": "store_true",
        "help": "accept headers such as customerID",
    }
}
NEW_RUN_ARGS = (
    EXISTING_RUN_ARGS
    | HEADER_ARGS
    | {
        "--batch-id": {"help": "reuse an id to retry; default: manual-<UTC time>"},
        "--input": {"required": True, "help": "a CSV file, folder or glob"},
    }
)
MODEL_ARGS = {"--model-name": {"help": "default: lake.<environment>.churn_main"}}
SCORING_ARGS = MODEL_ARGS | {
    "--alias": {"help": "default: production in prod, staging in dev"},
    "--threshold": {"type": float, "default": DECISION_THRESHOLD},
}
UNLABELLED_ARGS = {
    "--allow-unlabelled": {"action": "store_true", "help": "accept missing labels"}
}
RELEASE_THRESHOLD_ARGS = {
    f"--floor-{field.name.replace('_', '-')}": {"type": float, "default": field.default}
    for field in fields(ReleaseFloors)
}
MONITOR_LIMIT_ARGS = {
    f"--limit-{field.name.replace('_', '-')}": {"type": float, "default": field.default}
    for field in fields(MonitorLimits)
}
APPROVAL_ARGS = MODEL_ARGS | {
    "--approved-by": {"required": True},
    "--confirm": {"required": True, "help": "must be PROMOTE"},
    "--version": {"default": "", "help": "must be the staging version, if given"},
}
STREAM_ARGS = {
    "--watch": {"required": True, "help": "the folder in which files arrive"},
    "--state": {"required": True, "help": "the folder for the stream's progress"},
    "--increment-bytes": {
        "type": int,
        "default": MAX_MICRO_BATCH_BYTES,
        "help": "input per commit",
    },
}
SERVING_ARGS = MODEL_ARGS | {
    "--version": {
        "default": PRODUCTION,
        "help": "a number or an alias; used at the first start",
    },
    "--threshold": {"type": float, "default": DECISION_THRESHOLD},
}
QUERY_ARGS = {
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "as listed by `queries`",
    },
    "--snapshot": {"required": True, "help": "a folder of Parquet tables"},
    "--output": {
        "help": "a new folder for the whole result; without it the first rows are shown"
    },
}


def _retrain(options: Namespace) -> RunReport:
    """Ingest new training files, then train, gate and register a model."""
    runs, landed_df = _load_input_batch(options, "training")
    kwargs = {
        "floors": _build_release_thresholds(options),
        "renames": _get_header_mapping(options),
    }
    return jobs.retrain(
        _build_lake(options), runs, landed_df, _resolve_model_name(options), **kwargs
    )


def _score_and_monitor(options: Namespace) -> RunReport:
    """Ingest and score new files, write the predictions and run monitoring checks."""
    runs, landed_df = _load_input_batch(options, "scoring")
    return jobs.score_and_monitor(
        _build_lake(options),
        runs,
        landed_df,
        _resolve_model_name(options),
        options.alias,
        options.threshold,
        _build_monitor_limits(options),
        options.allow_unlabelled,
        _get_header_mapping(options),
    )


def _promote(options: Namespace) -> None:
    """Promote the staging model version to production."""
    approval = (options.approved_by, options.confirm, options.version)
    print(
        json.dumps(
            promote(
                _build_lake(options), _resolve_model_name(options), *approval
            ).asDict()
        )
    )


def _ingest(options: Namespace) -> RunReport:
    """Ingest new files as a Bronze batch."""
    return ingest(
        _build_lake(options),
        *_load_input_batch(options, options.role),
        _get_header_mapping(options),
    )


def _build_silver(options: Namespace) -> RunReport:
    """Validate a Bronze batch and write it to Silver."""
    return refine.build_silver(
        _build_lake(options), [options.batch_id], options.allow_unlabelled
    )


def _build_gold(options: Namespace) -> RunReport:
    """Build Gold features from a Silver batch."""
    return refine.build_gold(_build_lake(options), [options.batch_id])


def _train(options: Namespace) -> RunReport:
    """Train on a Gold batch and register the best model."""
    runs = [Run(options.batch_id, "training", options.job_run_id)]
    return train_batches(
        _build_lake(options),
        runs,
        _resolve_model_name(options),
        _build_release_thresholds(options),
    )


def _score(options: Namespace) -> RunReport:
    """Score a Gold batch."""
    runs = [Run(options.batch_id, "scoring", options.job_run_id)]
    alias = options.alias or SCORING_ALIAS[options.environment]
    return score_batches(
        _build_lake(options),
        runs,
        _resolve_model_name(options),
        alias,
        options.threshold,
    )


def _monitor(options: Namespace) -> RunReport:
    """Run quality and drift checks on a scored batch."""
    return monitor_batches(
        _build_lake(options), [options.batch_id], _build_monitor_limits(options)
    )


def _backfill(options: Namespace) -> None:
    """Backfill late-arriving labels into existing Gold batches."""
    lake = _build_lake(options)
    changes_df = backfill_labels(lake, lake.spark.read.parquet(options.outcomes))
    for row in sorted(
        collect_per_batch(changes_df.groupBy("batch_id", "label_change").count())
    ):
        print(json.dumps(row.asDict()))


def _stream_ingest(options: Namespace) -> None:
    """Append new CSV files to Bronze, using each file's directory name as its batch ID."""
    job = StreamingIngest(
        _build_lake(options), options.state, renames=_get_header_mapping(options)
    )
    job.catch_up(options.watch, options.increment_bytes)


def _stream_score(options: Namespace) -> None:
    """Score new Parquet feature files in a directory with a pinned model version."""
    lake = _build_lake(options)
    model_name = _resolve_model_name(options)
    deployment = ScoringDeployment(lake, options.state)
    if deployment.pin(model_name, options.version) is None:
        raise ValueError(f"{model_name} has no version {options.version}")
    reader = stream_reader(lake.spark, lake.gold.schema, options.increment_bytes)
    deployment.catch_up(reader.parquet(options.watch), options.threshold)


def _list_queries(options: Namespace) -> None:
    """List the built-in jobs and reports."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    """Run a built-in job or report on a snapshot."""
    result_df = QUERIES[options.name](build_session(), options.snapshot)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


COMMANDS = {
    "retrain": (
        _retrain,
        LAKE_ARGS | NEW_RUN_ARGS | MODEL_ARGS | RELEASE_THRESHOLD_ARGS,
    ),
    "score-and-monitor": (
        _score_and_monitor,
        LAKE_ARGS | NEW_RUN_ARGS | SCORING_ARGS | MONITOR_LIMIT_ARGS | UNLABELLED_ARGS,
    ),
    "promote": (_promote, LAKE_ARGS | APPROVAL_ARGS),
    "ingest": (
        _ingest,
        LAKE_ARGS
        | NEW_RUN_ARGS
        | {"--role": {"choices": INPUT_ROLES, "required": True}},
    ),
    "silver": (_build_silver, LAKE_ARGS | EXISTING_RUN_ARGS | UNLABELLED_ARGS),
    "gold": (_build_gold, LAKE_ARGS | EXISTING_RUN_ARGS),
    "train": (
        _train,
        LAKE_ARGS | EXISTING_RUN_ARGS | MODEL_ARGS | RELEASE_THRESHOLD_ARGS,
    ),
    "score": (_score, LAKE_ARGS | EXISTING_RUN_ARGS | SCORING_ARGS),
    "monitor": (_monitor, LAKE_ARGS | EXISTING_RUN_ARGS | MONITOR_LIMIT_ARGS),
    "backfill": (
        _backfill,
        LAKE_ARGS | {"--outcomes": {"required": True, "help": "a Parquet feed"}},
    ),
    "stream-ingest": (_stream_ingest, LAKE_ARGS | STREAM_ARGS | HEADER_ARGS),
    "stream-score": (_stream_score, LAKE_ARGS | STREAM_ARGS | SERVING_ARGS),
    "queries": (_list_queries, {}),
    "query": (_run_query, QUERY_ARGS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(prog="sluiceway", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, arg_specs) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for flag, kwargs in arg_specs.items():
            subparser.add_argument(flag, **kwargs)
    options = parser.parse_args(argv)
    try:
        results = list(options.action(options) or ())
    except ValueError as exc:
        print(exc, file=sys.stderr)
        return 1
    for result in results:
        print(json.dumps(result.as_record()))
    return 1 if any(result.error for result in results) else 0


def _build_lake(options: Namespace) -> Lake:
    return Lake(build_session(), options.root, options.environment, CHURN)


def _load_input_batch(
    options: Namespace, input_role: str
) -> tuple[list[Run], DataFrame]:
    run = Run(
        options.batch_id or generate_manual_batch_id(), input_role, options.job_run_id
    )
    return [run], landed_files(build_session(), {run.batch_id: options.input})


def _resolve_model_name(options: Namespace) -> str:
    return options.model_name or main_model_name(options.environment)


def _get_header_mapping(options: Namespace) -> dict[str, str] | None:
    return TELCO_HEADERS if options.telco_headers else None


def _build_release_thresholds(options: Namespace) -> ReleaseFloors:
    return ReleaseFloors(
        *[getattr(options, f"floor_{f.name}") for f in fields(ReleaseFloors)]
    )


def _build_monitor_limits(options: Namespace) -> MonitorLimits:
    return MonitorLimits(
        *[getattr(options, f"limit_{f.name}") for f in fields(MonitorLimits)]
    )
