"""Catalog of all built-in queries, keyed by function name."""

from __future__ import annotations

import inspect

from sluiceway.queries import (
    evaluation,
    features,
    ingestion,
    lifecycle,
    monitoring,
    quality,
    registry,
    scoring,
    streams,
    training,
)

TOPICS = (
    lifecycle,
    ingestion,
    quality,
    features,
    training,
    registry,
    scoring,
    evaluation,
    monitoring,
    streams,
)

QUERIES = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function) and inspect.getmodule(function) is module
    if not name.startswith("_")
}
