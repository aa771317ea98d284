"""Sluiceway: a pipeline from raw files to monitored predictions, with gates between stages."""

from sluiceway.contract import Contract
from sluiceway.errors import DataRejected, GateFailed
from sluiceway.plans.ingest import landed_files
from sluiceway.plans.jobs import retrain, score_and_monitor
from sluiceway.plans.promote import promote
from sluiceway.plans.refine import featured, validated
from sluiceway.presets.churn import CHURN
from sluiceway.runtime import build_session
from sluiceway.settings import MonitorLimits, ReleaseFloors, Run
from sluiceway.sources.lake import Lake

__all__ = [
    "CHURN",
    "Contract",
    "DataRejected",
    "GateFailed",
    "Lake",
    "MonitorLimits",
    "ReleaseFloors",
    "Run",
    "build_session",
    "featured",
    "landed_files",
    "promote",
    "retrain",
    "score_and_monitor",
    "validated",
]
