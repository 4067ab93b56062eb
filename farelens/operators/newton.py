"""Newton's method for fitting one model per group, with all groups sharing each pass over the data.

MLlib runs a separate series of jobs per model, and ``applyInPandas`` needs a whole group in one
task. Here each pass joins the rows to their group's candidate coefficients and sums the loss and
its derivatives with a regular aggregate, so a skewed group is spread across all tasks. Only those
sums are collected to the driver, and a bounded number of groups is fitted at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.values import quoted
from farelens.operators.models import Formula
from farelens.operators.reshape import union_by_name
from farelens.session import run_concurrently
from farelens.sources.workspace import materialize, materialize_to_parquet

GROUPS_SETTING = "spark.farelens.groupsPerFit"
DEFAULT_GROUPS_PER_FIT = 50_000
CELLS_PER_TASK = 50_000
# Fits typically take 5 to 30 passes. A fit still running at this limit is marked as failed.
MAX_PASSES = 400

# A pass costs far more than a candidate, so each pass tries several multiples of the Newton step.
# Longer steps help with extreme outliers, which stall the unit step for many passes.
STEP_LENGTHS = np.array([1.0, 0.1, 0.5, 1.5, 2.5, 8.0])
# On a loss plateau, these step lengths cover the rest of a double's range in a few passes.
_PLATEAU_LENGTHS = np.array([1.0, 2.0, 4.0, 8.0, 16.0, 32.0])

# Step size thresholds, relative to the coefficients being updated.
_NEAR = 1e-2
_NEARLY_CONVERGED = 1e-4
_CONVERGED = 1e-8
# Relative differences below this are floating-point noise.
_NOISE = 1e-13
# Conclude that no minimum exists if steps remain large for this many consecutive passes in which
# the expected improvement is within noise and no longer step reduces the loss further.
_IDLE_PASSES = 8
# Factor for extending the line search range when all step lengths were too long or too short.
_REACH = 1e5


class ConvergenceError(ArithmeticError):
    """Raised when the solver neither finds a minimum nor establishes that none exists."""


class Loss(NamedTuple):
    """A row's convex loss and its first and second derivatives w.r.t. each linear predictor.

    These expressions may reference the ``shared`` columns by name, which keeps them small.
    """

    value: Column
    slopes: Sequence[Column]
    curvatures: Sequence[Sequence[Column]]
    shared: Sequence[Column] = ()


@dataclass(frozen=True)
class Objective:
    """The objective function to minimise.

    Attributes:
        formula: The features that each linear predictor combines.
        loss: Builds a row's loss from its linear predictors.
        predictors: The number of linear predictors, each with its own coefficients.
        floor: A total loss below this proves that no minimum exists, and stops the solver.
            Without a floor, a minimum is known to exist and the solver doesn't stop on a plateau.
    """

    formula: Formula
    loss: Callable[..., Loss]
    predictors: int = 1
    floor: float = -math.inf

    @property
    def size(self) -> int:
        """The number of coefficients."""
        return self.predictors * len(self.formula.terms)

    def group_facts(self) -> list[Column]:
        """Return the per-group aggregate expressions required by ``minimize``."""
        feature_scales = [
            "1D",
            *(f"max(abs(double({quoted(x)})))" for x in self.formula.features),
        ]
        return [
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS _cells"),
            F.expr(f"array({', '.join(feature_scales * self.predictors)}) AS _extent"),
        ]


def minimize(
    cells: DataFrame, groups: DataFrame, by: Sequence[str], objective: Objective
) -> DataFrame:
    """Minimise each group's total loss by Newton's method.

    Args:
        cells: A materialized table of complete rows with a frequency weight ``n``.
        groups: One row per group, with ``objective.group_facts()`` and an array ``start`` of
            initial coefficients. A group whose ``start`` is null is skipped. An optional column
            ``fixed`` gives the index of a coefficient to hold at its initial value, and a group
            may be listed several times.
        by: The grouping columns.
        objective: The objective function to minimise.

    Returns:
        The groups with the ``best`` coefficients found, their total ``loss``, the ``rank`` of the
        Hessian at that point, the square roots of the inverse Hessian's diagonal as ``errors``,
        whether the fit ``converged``, and the number of passes as ``iterations``. A fit is marked
        ``failed`` if it overflowed or hit the pass limit, in which case a minimum may still exist.
    """
    if not by:
        cells, groups = (rows.withColumn("_all", F.lit(0)) for rows in (cells, groups))
        return minimize(cells, groups, ["_all"], objective).drop("_all")

    max_groups = int(
        cells.sparkSession.conf.get(GROUPS_SETTING, str(DEFAULT_GROUPS_PER_FIT))
    )
    head = groups.limit(max_groups + 1).toArrow()
    if head.num_rows <= max_groups:
        return _fit_block(cells, head, by, objective)

    n_blocks = math.ceil(2 * groups.count() / max_groups)
    cells, groups = (
        _materialize_hash_partitions(rows, by, n_blocks) for rows in (cells, groups)
    )

    def fit(block_id: int) -> DataFrame:
        in_block = F.col("block_") == block_id
        block_cells, block_groups = (
            rows.where(in_block).drop("block_") for rows in (cells, groups)
        )
        return materialize(
            _fit_block(block_cells, block_groups.toArrow(), by, objective)
        )

    return union_by_name(
        run_concurrently(cells.sparkSession, [partial(fit, i) for i in range(n_blocks)])
    )


def require_convergence(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the output of ``minimize``, or raise ``ConvergenceError`` if any fit failed."""
    if failures := fits.where("failed").select(*by, "iterations").take(1):
        raise ConvergenceError(f"No minimum was reached for {failures[0].asDict()}")
    return fits


def _materialize_hash_partitions(
    rows: DataFrame, by: Sequence[str], n_blocks: int
) -> DataFrame:
    """Write Parquet partitioned by group key hash, so each block reads only its own partition."""
    bucketed_df = rows.withColumn("block_", F.pmod(F.xxhash64(*by), n_blocks))
    return materialize_to_parquet(
        bucketed_df.hint("rebalance", "block_"), "blocks", ["block_"]
    )


def _fit_block(
    cells: DataFrame, block: pa.Table, by: Sequence[str], objective: Objective
) -> DataFrame:
    def to_matrix(name: str) -> np.ndarray:
        rows = [row or [math.nan] * objective.size for row in block[name].to_pylist()]
        return np.array(rows, dtype=float).reshape(-1, objective.size)

    n_partitions = 1 + sum(block["_cells"].to_pylist()) // CELLS_PER_TASK
    evaluate = _LossEvaluationPass(
        cells.coalesce(n_partitions), block.select(list(by)), objective
    )
    free_mask = np.ones((block.num_rows, objective.size), dtype=bool)
    if "fixed" in block.column_names:
        free_mask[np.arange(block.num_rows), block["fixed"].to_numpy()] = False
    state = _SearchState(
        to_matrix("start"), free_mask, to_matrix("_extent"), objective.floor
    )
    while state.active.any():
        active, candidates = state.propose()
        state.advance(active, candidates, evaluate(active, candidates))

    results = {
        "best": _row_vectors(state.point),
        "errors": _row_vectors(state.errors),
        "loss": state.loss,
        "rank": state.rank,
        "converged": state.converged,
        "failed": state.failed,
        "iterations": state.passes,
    }
    passthrough = block.drop_columns(["start", "_cells", "_extent"])
    passthrough_cols = dict(
        zip(passthrough.column_names, passthrough.columns, strict=True)
    )
    return cells.sparkSession.createDataFrame(pa.table(passthrough_cols | results))


def _row_vectors(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


class _LossAggregates(NamedTuple):
    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


class _LossEvaluationPass:
    """One Spark job that sums the loss, gradient and Hessian of every candidate."""

    def __init__(self, cells: DataFrame, keys: pa.Table, objective: Objective) -> None:
        formula = objective.formula
        n_terms = len(objective.formula.terms)
        aliases = {key: f"_key_{i}" for i, key in enumerate(keys.column_names)}
        self._cells = cells
        self._keys = keys.rename_columns(aliases)
        self._same_group = F.expr(
            " AND ".join(f"{quoted(a)} <=> {b}" for a, b in aliases.items())
        )
        self._upper = np.triu_indices(objective.size)

        offsets = range(0, objective.size, n_terms)
        predictors = [
            formula.predictor("_candidate", i).alias(f"_linear_{i}") for i in offsets
        ]
        loss = objective.loss(*[F.col(f"_linear_{i}") for i in offsets])
        derivatives = [loss.value.alias("_loss")]
        for k, slope in enumerate(loss.slopes):
            derivatives.append(slope.alias(f"_slope_{k}"))
            for m in range(k, objective.predictors):
                derivatives.append(loss.curvatures[k][m].alias(f"_curvature_{k}_{m}"))
        self._layers = [cols for cols in (predictors, loss.shared, derivatives) if cols]

        x = ["1D", *map(quoted, formula.features)] * objective.predictors
        terms = [
            "_loss",
            *(f"_slope_{i // n_terms} * {x[i]}" for i in range(objective.size)),
        ]
        for i, j in zip(*self._upper, strict=True):
            terms.append(f"_curvature_{i // n_terms}_{j // n_terms} * {x[i]} * {x[j]}")
        self._sums = F.expr(
            f"array({', '.join(f'sum({term} * n)' for term in terms)}) AS sums"
        )

    def __call__(self, groups: np.ndarray, candidates: np.ndarray) -> _LossAggregates:
        """Return the sums per group and candidate, skipping candidates that contain NaN."""
        n_groups, n_candidates, n_coefs = candidates.shape
        flat_candidates = candidates.reshape(-1, n_coefs)
        trial_ids = np.flatnonzero(~np.isnan(flat_candidates).any(axis=1))
        trials = (
            self._keys.take(groups[trial_ids // n_candidates])
            .append_column("_trial", pa.array(trial_ids))
            .append_column("_candidate", _row_vectors(flat_candidates[trial_ids]))
        )
        # Safe to broadcast: at most one row per group in the block and step length, a few MB.
        trials = F.broadcast(self._cells.sparkSession.createDataFrame(trials))
        scored_df = self._cells.join(trials, self._same_group)
        for cols in self._layers:
            scored_df = scored_df.select("*", *cols)
        result = scored_df.groupBy("_trial").agg(self._sums).toArrow()

        sums = np.full(
            (len(flat_candidates), 1 + n_coefs + len(self._upper[0])), np.nan
        )
        collected_sums = result["sums"].combine_chunks().flatten().to_numpy()
        sums[result["_trial"].to_numpy()] = collected_sums.reshape(-1, sums.shape[1])
        sums = sums.reshape(n_groups, n_candidates, -1)
        rows, columns = self._upper
        hessian = np.empty((n_groups, n_candidates, n_coefs, n_coefs))
        hessian[..., rows, columns] = hessian[..., columns, rows] = sums[
            ..., 1 + n_coefs :
        ]
        return _LossAggregates(sums[..., 0], sums[..., 1 : 1 + n_coefs], hessian)


class _SearchState:
    """Solver state for a block of groups. Every array has one entry per group."""

    def __init__(
        self,
        start: np.ndarray,
        free_mask: np.ndarray,
        feature_scales: np.ndarray,
        floor: float,
    ) -> None:
        n_groups = len(start)
        self.point = start
        self.errors = np.full_like(start, np.nan)
        self.loss = np.full(n_groups, np.inf)
        self.rank = np.zeros(n_groups, dtype=np.int32)
        self.passes = np.zeros(n_groups, dtype=np.int32)
        self.converged = np.zeros(n_groups, dtype=bool)
        self.failed = np.zeros(n_groups, dtype=bool)
        self.active = np.isfinite(start).all(axis=1)
        self._free = free_mask[:, :, None] & free_mask[:, None, :]
        self._extent = feature_scales
        self._floor = floor
        self._step = np.zeros_like(start)
        self._descent = np.zeros(n_groups)
        self._lengths = np.tile(STEP_LENGTHS, (n_groups, 1))
        self._bracket = np.tile([0, np.inf], (n_groups, 1))
        self._idle = np.zeros(n_groups, dtype=int)

    def propose(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the active groups and their candidate coefficients."""
        active = np.flatnonzero(self.active)
        lengths = (
            self._lengths[active] if self.passes.any() else self._lengths[active, :1]
        )
        return (
            active,
            self.point[active, None] + lengths[..., None] * self._step[active, None],
        )

    def advance(
        self, active: np.ndarray, candidates: np.ndarray, sums: _LossAggregates
    ) -> None:
        """Update each group to its best acceptable candidate, or choose new step lengths.

        A candidate is acceptable if the loss has decreased and the slope has flattened enough
        (the Wolfe conditions).
        """
        is_finite = np.isfinite(sums.loss) & np.isfinite(sums.hessian).all(axis=(2, 3))
        slope = np.where(
            is_finite,
            np.einsum("gci,gi->gc", sums.gradient, self._step[active]),
            np.inf,
        )
        wolfe_slope = np.where(self._idle[active, None] > 0, slope, abs(slope))
        curvature_ok = wolfe_slope <= 0.9 * self._descent[active, None]
        # By convexity, a non-positive slope implies a decrease, even if summation error hides it.
        current_loss = self.loss[active, None]
        decrease_ok = (sums.loss <= current_loss * (1 + _NOISE)) | (
            slope <= current_loss * _NOISE
        )
        loss = np.where(is_finite & decrease_ok & curvature_ok, sums.loss, np.inf)
        # Break near-ties in loss by smallest absolute slope, unless a long step still descends:
        # that indicates a plateau where an extreme outlier still dominates a coefficient.
        is_best = loss <= loss.min(axis=1, keepdims=True) * (1 + _NOISE)
        descent_lengths = np.where(
            is_best & (slope < 0), self._lengths[active, : slope.shape[1]], 0
        )
        is_crossing_plateau = descent_lengths.max(axis=1) >= 2
        flattest_idx = np.where(is_best, abs(slope), np.inf).argmin(axis=1)
        best_idx = np.where(
            is_crossing_plateau, descent_lengths.argmax(axis=1), flattest_idx
        )
        self._idle[active[is_crossing_plateau]] = 0

        accepted = np.isfinite(loss).any(axis=1)
        selected = np.flatnonzero(accepted), best_idx[accepted]
        self._narrow(active[~accepted], slope[~accepted])
        self._move(
            active[accepted],
            candidates[selected],
            _LossAggregates(*(agg[selected] for agg in sums)),
        )
        self.passes[active] += 1
        self.failed |= self.active & (np.isinf(self.loss) | (self.passes >= MAX_PASSES))
        self.active &= ~self.failed

    def _narrow(self, groups: np.ndarray, slope: np.ndarray) -> None:
        """Choose new step lengths between the longest descending and shortest non-descending."""
        lengths = self._lengths[groups]
        low = np.where(slope < 0, lengths, self._bracket[groups, :1]).max(axis=1)
        high = np.fmin.reduce(
            np.where(slope < 0, self._bracket[groups, 1:], lengths), axis=1
        )
        self._bracket[groups] = np.column_stack([low, high])
        bounds = np.where(low > 0, low, high / _REACH), np.where(
            high < np.inf, high, low * _REACH
        )
        self._lengths[groups] = np.geomspace(*bounds, len(STEP_LENGTHS) + 2, axis=1)[
            :, 1:-1
        ]

    def _move(
        self, groups: np.ndarray, point: np.ndarray, sums: _LossAggregates
    ) -> None:
        """Accept ``point``, compute the next Newton step and check the stopping criteria."""
        inv_hessian, self.rank[groups] = _pseudo_inverse(
            sums.hessian * self._free[groups]
        )
        step = -np.einsum("gij,gj->gi", inv_hessian, sums.gradient)
        feature_scales = self._extent[groups]
        relative_changes = (
            np.abs(step) * feature_scales / (1 + np.abs(point) * feature_scales)
        )
        max_change = relative_changes.max(axis=1)
        # Noise in converged coefficients would otherwise mask the small slope on a plateau.
        step[relative_changes < _NOISE] = 0
        descent = -np.einsum("gi,gi->g", sums.gradient, step)
        self._idle[groups] = np.where(
            descent <= _NOISE * sums.loss, self._idle[groups] + 1, 0
        )

        # The loss also plateaus when no minimum exists, but then the steps remain large.
        stalled = self._idle[groups] >= _IDLE_PASSES
        unbounded = sums.loss < self._floor
        converged = (
            max_change <= np.where(stalled, _NEARLY_CONVERGED, _CONVERGED)
        ) & ~unbounded
        self.point[groups] = np.where(converged[:, None], point + step, point)
        self.errors[groups] = np.sqrt(np.einsum("gii->gi", inv_hessian))
        self.loss[groups] = sums.loss
        self.converged[groups] = converged
        self.active[groups] = ~(
            converged | unbounded | (stalled & np.isfinite(self._floor))
        )
        self._step[groups], self._descent[groups] = step, descent
        # Evaluate only the unit step when it barely changes any prediction.
        on_plateau = self._idle[groups, None] > 0
        lengths = np.where(on_plateau, _PLATEAU_LENGTHS, STEP_LENGTHS)
        skip = (
            max_change[:, None] < np.where(on_plateau, _NEARLY_CONVERGED, _NEAR)
        ) & (lengths != 1)
        self._lengths[groups] = np.where(skip, np.nan, lengths)
        self._bracket[groups] = [0, np.inf]


def _pseudo_inverse(hessian: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pseudo-inverses and ranks of symmetric matrices, normalising for feature scale."""
    diagonal = np.einsum("gii->gi", hessian)
    scale = 1 / np.sqrt(np.where(diagonal > 1e-200, diagonal, np.inf))
    eigvals, eigvecs = np.linalg.eigh(hessian * scale[:, :, None] * scale[:, None, :])
    is_nonzero = eigvals > _NOISE
    eigvecs = eigvecs * scale[:, :, None]
    inv_eigvals = 1 / np.where(is_nonzero, eigvals, np.inf)
    return np.einsum("gik,gk,gjk->gij", eigvecs, inv_eigvals, eigvecs), is_nonzero.sum(
        axis=1
    )
