"""Builders for small test inputs. All customers, files and models here are synthetic."""

from __future__ import annotations

from datetime import datetime

from sluiceway.model import Model
from sluiceway.presets.churn import CHURN, FEATURES
from sluiceway.runtime import create_local_df
from sluiceway.sources.snapshot import TABLE_SCHEMAS

MODEL_NAME = "lake.prod.churn_main"
NOON = datetime(2025, 3, 3, 12)
CSV_HEADER = ",".join(CHURN.raw_columns)

DEFAULTS = {
    "bronze_customers": {
        "customer_id": "C1",
        "senior_citizen": "0",
        "tenure": "12",
        "contract": "Month-to-month",
        "internet_service": "Fiber optic",
        "payment_method": "Electronic check",
        "tech_support": "No",
        "paperless_billing": "Yes",
        "monthly_charges": "80.0",
        "total_charges": "900",
        "churn": "No",
        "batch_id": "b1",
        "job_run_id": "j1",
        "source_file": "a.csv",
        "ingest_ts": NOON,
    },
    "gold_features": {
        **dict.fromkeys(FEATURES, 0),
        "customer_id": "C1",
        "tenure_bucket": "0-6m",
        "churn_label": 0,
        "batch_id": "b1",
        "input_role": "scoring",
        "job_run_id": "j1",
        "source_file": "a.csv",
        "ingest_ts": NOON,
    },
    "predictions": {
        "customer_id": "C1",
        "churn_probability": 0.25,
        "churn_prediction": 0,
        "churn_label": 0,
        "batch_id": "b1",
        "job_run_id": "j1",
        "environment": "prod",
        "model_name": MODEL_NAME,
        "model_alias": "production",
        "model_version": "1",
        "model_run_id": "run-1",
        "gold_version": 0,
        "decision_threshold": 0.5,
        "scored_ts": NOON,
    },
    "churn_outcomes": {
        "outcome_id": 1,
        "batch_id": "b1",
        "customer_id": "C1",
        "churn": "Yes",
        "observed_ts": NOON,
        "sent_ts": NOON,
    },
}


def table(spark, name, *overrides):
    """Build the named table with one row per dictionary of overrides to its default row."""
    return create_local_df(
        spark,
        [DEFAULTS.get(name, {}) | override for override in overrides],
        TABLE_SCHEMAS[name],
    )


def make_bronze_df(spark, *overrides):
    return table(spark, "bronze_customers", *overrides)


def scores(spark, probabilities, labels, **overrides):
    rows = [
        {
            "customer_id": f"C{i:05}",
            "churn_probability": p,
            "churn_label": label,
            **overrides,
        }
        for i, (p, label) in enumerate(zip(probabilities, labels))
    ]
    return table(spark, "predictions", *rows)


def make_csv_line(customer_id, **overrides):
    record = DEFAULTS["bronze_customers"] | {"customer_id": customer_id} | overrides
    return ",".join(record[name] for name in CHURN.raw_columns)


def write_file(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def make_tenure_model(weight, intercept=0.0):
    weights = tuple(weight if name == "tenure" else 0.0 for name in FEATURES)
    return Model(tuple(FEATURES), intercept, weights)


def publish_model(registry, version, model, alias="production"):
    """Register a model with the same baseline for every feature and point an alias at it."""
    version_fields = {
        "model_name": MODEL_NAME,
        "model_version": version,
        "model_run_id": f"run-{version}",
    }
    baseline = {"training_mean": 0.0, "training_stddev": 100.0}
    registry.versions.append_records([version_fields | model.to_record()])
    registry.profiles.append_records(
        version_fields | baseline | {"feature": name} for name in FEATURES
    )
    registry.move_aliases([(MODEL_NAME, alias, version)])


def values(df, *columns):
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    return sorted(rows, key=repr)


def get_statuses(report):
    return {outcome.batch_id: outcome.status for outcome in report}
