"""L2-regularized logistic regression, fitting one model or one model per group in shared passes.

Newton's method converges to the exact minimiser in about six passes, even with collinear features.
In each pass, every task sums gradients and Hessians over its own partition, so rows are never
shuffled by group and group skew does not matter. Large numbers of groups are fitted in chunks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exp,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
)

from sluiceway.errors import DataRejected
from sluiceway.functions.kernels import compute_newton_terms
from sluiceway.functions.text import string_array_literal
from sluiceway.model import Model
from sluiceway.operators.profiles import (
    FeatureStatistics,
    profile,
    compute_training_statistics,
)
from sluiceway.operators.summing import TrainingBlocks, packed
from sluiceway.runtime import (
    collect_summary,
    collect_in_chunks,
    create_local_df,
    materialize,
    union_by_name,
)

log = logging.getLogger(__name__)

# Convergence is quadratic, so a step this small leaves an error of about 1e-10.
STEP_TOLERANCE = 1e-5
# A relative increase in the objective below this is floating-point noise, not an overshoot.
NOISE_TOLERANCE = 1e-10
# Budget for the loss, gradient and Hessian entries summed in one pass, across all groups in a chunk.
CHUNK_ENTRIES = 1 << 21
# Multiplying by this is exact, and keeps the square of any finite number from overflowing.
OVERFLOW_SCALE_FACTOR = 2.0**-600

FIT_RESULT_SCHEMA = "intercept double, weights array<double>, scaled_weights array<double>, row_count bigint"
INVALID_FEATURE_MESSAGE = "a feature is null, infinite or too large to fit"


@dataclass(frozen=True)
class LogisticEstimator:
    """Minimises the summed log loss plus the squared weights over ``2c``; the intercept is not penalised.

    With ``scaled``, the penalty applies to z-scored features. The scaling is folded into the
    returned weights, so the model needs no separate scaler.
    """

    c: float = 1.0
    max_iterations: int = 1000
    scaled: bool = True
    name: str = "logreg_baseline"

    @property
    def parameters(self) -> dict[str, float]:
        """The hyperparameters, keyed by the names used in the run log."""
        return {"C": self.c, "max_iter": self.max_iterations, "scaled": self.scaled}

    def fit(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        precomputed_stats: FeatureStatistics | None = None,
    ) -> Model | None:
        """Fit a model on the labelled rows, or return ``None`` if either class is missing."""
        if not (
            stats := precomputed_stats
            or compute_training_statistics(df, features, label)
        ):
            return None
        indexed_df = df.dropna(subset=[label]).select(
            lit(0).alias("_group"), label, *features
        )
        [result] = self._fit_numbered(indexed_df, [stats])
        if result is None:
            raise DataRejected(INVALID_FEATURE_MESSAGE)
        return Model(tuple(features), result["intercept"], tuple(result["weights"]))

    def fit_groups(
        self, df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
    ) -> DataFrame:
        """Fit one model per group, returning ``intercept``, ``weights``, ``scaled_weights`` and ``row_count``.

        ``scaled_weights`` apply to the z-scored features. A group is omitted if its labelled rows
        lack a class, or have a null or infinite feature.
        """
        labelled_df = df.dropna(subset=[label])
        schema = f"{df.select(*by).schema.toDDL()}, {FIT_RESULT_SCHEMA}"
        stats_struct = struct("training_mean", "training_stddev", "training_rows")
        group_stats_df = (
            profile(labelled_df, [label, *features], by)
            .groupBy(*by)
            .agg(
                map_from_entries(collect_list(struct("feature", stats_struct))).alias(
                    "columns"
                )
            )
            .filter(col("columns")[label]["training_stddev"] > 0)
        )
        result_dfs = [create_local_df(df.sparkSession, [], schema)]
        for chunk in collect_in_chunks(
            group_stats_df, max(1, CHUNK_ENTRIES // (len(features) + 2) ** 2)
        ):
            group_keys = [dict(zip(by, group)) for group in chunk]
            indexed_df = _with_group_index(labelled_df, by, group_keys).select(
                "_group", label, *features
            )
            results = self._fit_numbered(indexed_df, [group.columns for group in chunk])
            if failed_keys := [
                key for key, result in zip(group_keys, results) if not result
            ]:
                log.warning(
                    "%d group(s) left out, first %s: %s",
                    len(failed_keys),
                    failed_keys[0],
                    INVALID_FEATURE_MESSAGE,
                )
            records = (
                key | result for key, result in zip(group_keys, results) if result
            )
            result_dfs.append(
                materialize(create_local_df(df.sparkSession, records, schema))
            )
        return union_by_name(result_dfs)

    def _fit_numbered(
        self, indexed_df: DataFrame, group_stats: list[FeatureStatistics]
    ) -> list[dict | None]:
        """Fit each group from its statistics and its rows of (group index, label, features)."""
        _, label, *features = indexed_df.columns
        states = [
            _SolverState(self, stats[label], [stats[name] for name in features])
            for stats in _recompute_overflowed_statistics(indexed_df, group_stats)
        ]
        _solve(indexed_df, states, self.max_iterations)
        return [state.result() for state in states]


def compute_odds_ratios(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
) -> DataFrame:
    """Fit a model per group and return each feature's ``odds_ratio`` per standard deviation."""
    odds_ratios = map_from_arrays(
        string_array_literal(features), transform("scaled_weights", exp)
    )
    models_df = LogisticEstimator().fit_groups(df, features, label, by)
    return models_df.select(
        *by,
        explode(odds_ratios).alias("feature", "odds_ratio"),
        models_df.row_count.alias("fitted_rows"),
    )


def _recompute_overflowed_statistics(
    indexed_df: DataFrame, group_stats: list[FeatureStatistics]
) -> list[FeatureStatistics]:
    """Recompute statistics on scaled-down values for features whose sum of squares overflowed."""
    overflowed = {
        (group_index, name)
        for group_index, stats in enumerate(group_stats)
        for name, column_stats in stats.items()
        if not np.isfinite(column_stats.training_stddev or 0.0)
    }
    if not overflowed:
        return group_stats
    overflowed_cols = sorted({name for _, name in overflowed})
    scaled_df = indexed_df.withColumns(
        {name: col(name) * OVERFLOW_SCALE_FACTOR for name in overflowed_cols}
    )
    corrected_stats = [dict(stats) for stats in group_stats]
    for row in collect_summary(
        profile(scaled_df, overflowed_cols, ["_group"]),
        len(group_stats) * len(overflowed_cols),
    ):
        if (row["_group"], row.feature) in overflowed:
            mean = row.training_mean / OVERFLOW_SCALE_FACTOR
            stddev = row.training_stddev / OVERFLOW_SCALE_FACTOR
            corrected_stats[row["_group"]][row.feature] = Row(
                training_mean=mean, training_stddev=stddev
            )
    return corrected_stats


class _SolverState:
    """Newton solver state for one group. The first coefficient is the intercept."""

    def __init__(
        self, estimator: LogisticEstimator, label_stats: Row, features: Sequence[Row]
    ) -> None:
        self.row_count = label_stats.training_rows
        self.centre = np.array([stats.training_mean for stats in features], float)
        stddevs = np.array([stats.training_stddev or 1.0 for stats in features])
        self.scale = stddevs if estimator.scaled else np.ones(len(features))
        self.penalty = np.array([0.0] + [1 / estimator.c] * len(features))
        self.coefficients = np.zeros(len(features) + 1)
        self.coefficients[0] = np.log(
            label_stats.training_mean / (1 - label_stats.training_mean)
        )
        self.best = self.coefficients
        self.best_objective = np.inf
        self.done = self.failed = False

    def advance(self, terms: np.ndarray) -> None:
        """Take a Newton step, or backtrack halfway if the previous step overshot."""
        current = self.coefficients
        size = len(self.coefficients)
        objective = terms[0] + self.penalty @ current**2 / 2
        if not np.isfinite([*terms, *self.scale]).all():
            self.done = self.failed = True
            return
        if objective > self.best_objective * (1 + NOISE_TOLERANCE):
            self.coefficients = (self.best + current) / 2
            return
        gradient = terms[1 : size + 1] + self.penalty * current
        hessian = terms[size + 1 :].reshape(size, size) + np.diag(self.penalty)
        step = np.linalg.solve(hessian, gradient)
        self.best, self.best_objective = current, objective
        self.coefficients = current - step
        self.done = np.abs(step).max() < STEP_TOLERANCE

    def result(self) -> dict | None:
        """Return the fit result with weights for unscaled features, or ``None`` if the fit failed."""
        if self.failed:
            return None
        weights = self.coefficients[1:] / self.scale
        return {
            "intercept": float(self.coefficients[0] - weights @ self.centre),
            "weights": weights.tolist(),
            "scaled_weights": self.coefficients[1:].tolist(),
            "row_count": self.row_count,
        }


def _with_group_index(
    df: DataFrame, by: Sequence[str], group_keys: Sequence[dict]
) -> DataFrame:
    """Filter to the given groups, and add each group's index in ``group_keys`` as ``_group``."""
    schema = f"{df.select(*by).schema.toDDL()}, _group int"
    records = [
        key | {"_group": group_index} for group_index, key in enumerate(group_keys)
    ]
    lookup_df = broadcast(create_local_df(df.sparkSession, records, schema))
    return df.join(lookup_df, [df[name].eqNullSafe(lookup_df[name]) for name in by])


def _solve(
    indexed_df: DataFrame, states: Sequence[_SolverState], max_passes: int
) -> None:
    """Run each solver until done or ``max_passes``, on rows of (group index, label, features)."""
    centres = np.array([state.centre for state in states])
    scales = np.array([state.scale for state in states])

    def build_design_matrix(
        groups: np.ndarray, labels: np.ndarray, *feature_arrays: np.ndarray
    ) -> tuple:
        scaled = (np.column_stack(feature_arrays) - centres[groups]) / scales[groups]
        order = np.argsort(groups, kind="stable")
        return groups[order], labels[order], np.insert(scaled[order], 0, 1.0, axis=1)

    with packed(
        indexed_df, sum(state.row_count for state in states), build_design_matrix
    ) as blocks:
        for _ in range(max_passes):
            active_coefficients = {
                index: state.coefficients
                for index, state in enumerate(states)
                if not state.done
            }
            if not active_coefficients:
                break
            for group, terms in zip(
                active_coefficients, _aggregate_loss_terms(blocks, active_coefficients)
            ):
                states[group].advance(terms)


def _aggregate_loss_terms(
    blocks: TrainingBlocks, coefficients: dict[int, np.ndarray]
) -> np.ndarray:
    """Compute each given group's loss, gradient and Hessian at its coefficients in a single pass."""
    position_by_group = {group: position for position, group in enumerate(coefficients)}
    size = len(next(iter(coefficients.values())))
    shape = (len(position_by_group), 1 + size + size * size)

    def compute_block_terms(
        groups: np.ndarray, labels: np.ndarray, design_matrix: np.ndarray
    ) -> np.ndarray:
        terms = np.zeros(shape)
        for group in position_by_group.keys() & set(np.unique(groups)):
            group_slice = slice(*np.searchsorted(groups, [group, group + 1]))
            terms[position_by_group[group]] = compute_newton_terms(
                design_matrix[group_slice], labels[group_slice], coefficients[group]
            )
        return terms

    return blocks.sum(compute_block_terms, shape)
