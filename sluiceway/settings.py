"""Job parameters, validated before any data is read or written."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from sluiceway.functions.clock import utc_now

ENVIRONMENTS = ("dev", "prod")
INPUT_ROLES = ("training", "scoring")
CANDIDATE = "candidate"
STAGING = "staging"
PRODUCTION = "production"
SCORING_ALIAS = {"dev": STAGING, "prod": PRODUCTION}
CONFIRM_TOKEN = "PROMOTE"
DECISION_THRESHOLD = 0.5
SEED = 42
BATCH_ID_PATTERN = r"[A-Za-z0-9_.-]+"


def validate_choice(name: str, value: str, allowed: Sequence[str]) -> str:
    """Return ``value`` if it is one of ``allowed``."""
    if value not in allowed:
        raise ValueError(f"{name} is {value!r}; expected one of {', '.join(allowed)}")
    return value


def check_batch_id(batch_id: str) -> str:
    """Return ``batch_id`` if it is safe to use in a directory name."""
    if not isinstance(batch_id, str) or not re.fullmatch(BATCH_ID_PATTERN, batch_id):
        raise ValueError(
            f"Batch id {batch_id!r} must be ASCII letters, digits, '.', '_' or '-'"
        )
    return batch_id


def validate_model_name(model_name: str) -> str:
    """Return ``model_name`` if it has three dotted parts, such as ``lake.prod.churn_main``."""
    if len(model_name.split(".")) != 3:
        raise ValueError(
            f"Model name {model_name!r} must have three parts separated by dots"
        )
    return model_name


def validate_scoring_alias(alias: str) -> str:
    """Return ``alias`` if it is staging or production. Candidates have not passed release gates."""
    return validate_choice("Model alias", alias, (STAGING, PRODUCTION))


def validate_threshold(threshold: float) -> float:
    """Return ``threshold`` if it lies strictly between 0 and 1."""
    if not 0 < threshold < 1:
        raise ValueError(
            f"Decision threshold {threshold} must lie strictly between 0 and 1"
        )
    return threshold


def _validate_fractions(values: dict[str, float]) -> None:
    for name, value in values.items():
        if not 0 <= value <= 1:
            raise ValueError(f"{name} is {value}; expected a value from 0 to 1")


@dataclass(frozen=True)
class Run:
    """A single job run for one batch. Reusing a batch id retries that batch."""

    batch_id: str
    input_role: str = "scoring"
    job_run_id: str = ""

    def __post_init__(self) -> None:
        check_batch_id(self.batch_id)
        validate_choice("Input role", self.input_role, INPUT_ROLES)
        object.__setattr__(self, "job_run_id", self.job_run_id or self.batch_id)


def generate_manual_batch_id() -> str:
    """Generate a batch id for a manually triggered run from the current UTC time."""
    return f"manual-{utc_now():%Y%m%dT%H%M%SZ}"


@dataclass(frozen=True)
class ReleaseFloors:
    """Test-set metric thresholds that a trained model must meet to be promoted to staging."""

    roc_auc: float = 0.75
    average_precision: float = 0.55
    f1: float = 0.55
    auc_regression: float = 0.01

    def __post_init__(self) -> None:
        _validate_fractions(asdict(self))


@dataclass(frozen=True)
class MonitorLimits:
    """Inclusive thresholds for a scored batch: four metric minimums and a maximum feature shift."""

    accuracy: float = 0.70
    f1: float = 0.55
    roc_auc: float = 0.70
    average_precision: float = 0.50
    feature_shift: float = 1.0

    def __post_init__(self) -> None:
        minimums = asdict(self)
        if not minimums.pop("feature_shift") >= 0:
            raise ValueError(
                f"feature_shift is {self.feature_shift}; expected 0 or more"
            )
        _validate_fractions(minimums)
