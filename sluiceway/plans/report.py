"""Per-run status reporting for stages and jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sluiceway.errors import DataRejected, GateFailed
from sluiceway.runtime import create_local_df
from sluiceway.settings import Run

log = logging.getLogger(__name__)


@dataclass
class RunOutcome:
    """A run's status, its failure reason if any, and the metrics recorded by its stages."""

    batch_id: str
    status: str
    reason: str = ""
    error: type[Exception] | None = None
    facts: dict[str, Any] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"{self.batch_id} {self.status}" + (
            f": {self.reason}" if self.reason else ""
        )

    def as_record(self) -> dict[str, Any]:
        """Return the outcome as a flat dictionary."""
        return dict(
            batch_id=self.batch_id, status=self.status, reason=self.reason, **self.facts
        )


class RunReport:
    """Outcomes by batch id. Failures are recorded rather than raised, so other runs continue."""

    def __init__(self) -> None:
        self._outcomes: dict[str, RunOutcome] = {}

    def __getitem__(self, batch_id: str) -> RunOutcome:
        return self._outcomes[batch_id]

    def __iter__(self) -> Iterator[RunOutcome]:
        return (self._outcomes[batch_id] for batch_id in self.batch_ids)

    def __iadd__(self, other: RunReport) -> RunReport:
        """Merge a later stage's report, overwriting statuses and combining ``facts``."""
        for outcome in other:
            self._record(outcome)
        return self

    def succeed(self, batch_id: str, status: str, **facts: Any) -> None:
        """Record that a run completed a stage."""
        self._record(RunOutcome(batch_id, status, facts=facts))

    def reject(self, batch_id: str, status: str, reason: str, **facts: Any) -> None:
        """Record that a stage rejected a run's input and wrote nothing for it."""
        self._fail(RunOutcome(batch_id, status, reason, DataRejected, facts))

    def reject_missing(
        self, batch_ids: Iterable[str], status: str, reason: str
    ) -> None:
        """Reject any batch in ``batch_ids`` that has no outcome yet."""
        for batch_id in sorted(set(batch_ids) - set(self._outcomes)):
            self.reject(batch_id, status, reason)

    def fail_gates(
        self, batch_id: str, status: str, gates: Iterable[str], **facts: Any
    ) -> None:
        """Record the model gates that a run failed, after its history was written."""
        self._fail(
            RunOutcome(
                batch_id, status, f"failed {', '.join(gates)}", GateFailed, facts
            )
        )

    @property
    def batch_ids(self) -> list[str]:
        """All batch ids, sorted."""
        return sorted(self._outcomes)

    @property
    def succeeded(self) -> list[str]:
        """The batch ids that have not failed."""
        return [outcome.batch_id for outcome in self if not outcome.error]

    def survivors(self, runs: Iterable[Run]) -> list[Run]:
        """Return the ``runs`` that have not failed."""
        return [run for run in runs if not self[run.batch_id].error]

    def to_frame(
        self, spark: SparkSession, schema: str, **shared_values: Any
    ) -> DataFrame:
        """Return one row per run with the given schema. Metrics that were not recorded are null."""
        return create_local_df(
            spark, (outcome.as_record() | shared_values for outcome in self), schema
        )

    def raise_for_failures(self) -> RunReport:
        """Raise :class:`DataRejected` or :class:`GateFailed` listing the failed runs, if any."""
        if failures := [outcome for outcome in self if outcome.error]:
            raise failures[0].error("\n".join(map(str, failures)))
        return self

    def _fail(self, outcome: RunOutcome) -> None:
        log.warning("%s", outcome)
        self._record(outcome)

    def _record(self, outcome: RunOutcome) -> None:
        if previous := self._outcomes.get(outcome.batch_id):
            outcome.facts = previous.facts | outcome.facts
        self._outcomes[outcome.batch_id] = outcome
