"""The model registry: versions, alias changes and their audit trail, stored as append-only logs."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sluiceway.model import AnyModel, ModelVersion
from sluiceway.operators.aliases import ALIAS_KEYS, get_current_aliases
from sluiceway.operators.profiles import MODEL_VERSION_KEYS
from sluiceway.runtime import collect_summary, collect_in_chunks
from sluiceway.sources import models, schemas
from sluiceway.sources.history import AppendOnlyLog

# Number of models that a job loads at a time. An ensemble of 200 trees takes about 100 kB.
MODELS_PER_CHUNK = 500


class ModelRegistry:
    """Registry logs stored under ``root``, each extending the ``inherited`` table of the same name.

    All environments share one registry. Writes within a process are serialized by ``lock``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[str, DataFrame] | None = None,
    ) -> None:
        def open_log(name: str, schema: str) -> AppendOnlyLog:
            return AppendOnlyLog(
                spark, f"{root}/{name}", schema, (inherited or {}).get(name)
            )

        self.spark = spark
        self.lock = threading.RLock()
        self.pipelines = f"{root}/pipelines"
        self.candidates = open_log("candidates", schemas.CANDIDATES_SCHEMA)
        self.versions = open_log("model_versions", schemas.MODEL_VERSIONS_SCHEMA)
        self.events = open_log("alias_events", schemas.ALIAS_EVENTS_SCHEMA)
        self.metrics = open_log("model_metrics", schemas.MODEL_METRICS_SCHEMA)
        self.profiles = open_log("training_profiles", schemas.TRAINING_PROFILES_SCHEMA)
        self.run_log = open_log("run_log", schemas.RUN_LOG_SCHEMA)
        self.promotions = open_log("promotions", schemas.PROMOTIONS_SCHEMA)

    def version_named(self, model_name: str, alias: str) -> str | None:
        """Return the version that an alias points to, or ``None`` if it was never set."""
        condition = (col("model_name") == model_name) & (col("model_alias") == alias)
        records = collect_summary(
            get_current_aliases(self.events.read().filter(condition))
        )
        return records[0].model_version if records else None

    def resolve(
        self, model_name: str, alias: str, features: Sequence[str]
    ) -> ModelVersion | None:
        """Load the version that an alias points to, or return ``None`` if either is missing."""
        version = self.version_named(model_name, alias)
        return (
            None if version is None else self.load(model_name, version, features, alias)
        )

    def load(
        self,
        model_name: str,
        version: str,
        features: Sequence[str],
        alias: str | None = None,
    ) -> ModelVersion | None:
        """Load one version. ``features`` gives the feature order if the model does not store it."""
        condition = (col("model_name") == model_name) & (
            col("model_version") == version
        )
        records = collect_summary(self._scorable().filter(condition))
        return self._loaded(records[0], features, alias) if records else None

    def load_used(
        self, df: DataFrame, features: Sequence[str]
    ) -> Iterator[list[ModelVersion]]:
        """Load every registered version referenced in ``df``, one chunk at a time."""
        referenced_df = self._scorable().join(
            df.select(*MODEL_VERSION_KEYS).distinct(), MODEL_VERSION_KEYS, "left_semi"
        )
        for records in collect_in_chunks(referenced_df, MODELS_PER_CHUNK):
            yield [self._loaded(record, features) for record in records]

    def load_candidates(self, model_name: str, batch_id: str) -> dict[str, AnyModel]:
        """Load all candidates from a batch's latest training run, ordered by candidate number."""
        condition = (col("model_name") == model_name) & (
            col("training_batch_id") == batch_id
        )
        records = collect_summary(self.candidates.read().filter(condition))
        latest_ts = max((record.stored_ts for record in records), default=None)
        return {
            record.candidate_name: models.from_record(record, self.pipelines)
            for record in sorted(records, key=lambda record: record.candidate_no)
            if record.stored_ts == latest_ts
        }

    def move_aliases(self, updates: Iterable[tuple[str, str, str]]) -> None:
        """Apply alias updates in order. Each update is a (model name, alias, version) tuple."""
        with self.lock:
            [(last_seq,)] = self.events.read().agg(F.max("event_seq")).collect()
            self.events.append_records(
                dict(zip([*ALIAS_KEYS, "model_version"], update), event_seq=seq)
                for seq, update in enumerate(updates, start=(last_seq or 0) + 1)
            )

    def _scorable(self) -> DataFrame:
        """Return versions that have a stored model. Those registered from scores alone do not."""
        return self.versions.read().dropna("all", subset=["intercept", "pipeline_id"])

    def _loaded(
        self, row: Row, features: Sequence[str], alias: str | None = None
    ) -> ModelVersion:
        model = models.from_record(row, self.pipelines, features)
        return ModelVersion(
            row.model_name, row.model_version, row.model_run_id, model, alias
        )
