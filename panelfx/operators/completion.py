"""Completing a partly observed table of units by periods from its low-rank patterns.

The table is modelled as unit effect + period effect + L.  Effects and L minimise the
squared errors over the observed cells plus ``penalty`` times the sum of L's singular
values (Athey et al. 2021), which keeps few patterns in L.

With ``L = U V'`` the penalty is half the summed squares of U and V.  Given the
periods' patterns V and effects, each unit's own row of U and effect is a small ridge
regression, so tasks solve those and add up the exact gradient and curvature of what
is left: a problem sized by periods and patterns, which the Spark driver solves by
Newton steps, one pass over the units each.  Patterns are added while the residuals
hold one that is stronger than the penalty; when none is left, the solution is the
global minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from panelfx.operators.group_models import Sums, add_up, matrices

MAX_PASSES = 300
UNITS_AT_ONCE = 128


@dataclass(frozen=True)
class Completion:
    """Period patterns (periods x rank) and period effects, and the penalty they were fitted with."""

    first: int
    patterns: np.ndarray
    effects: np.ndarray
    penalty: float

    def units(self, seen: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per unit of a batch: weights of the patterns and its effect (last), residuals, and its normal matrix."""
        r = self.patterns.shape[1]
        design = np.column_stack([self.patterns, np.ones(len(self.effects))])
        masked = seen[:, :, None] * design[None]
        normal = masked.transpose(0, 2, 1) @ design + np.diag([self.penalty / 2] * r + [0.0])
        gap = (y - self.effects) * seen
        own = np.linalg.solve(normal, (gap @ design)[:, :, None])[:, :, 0]
        return own, (gap - own @ design.T) * seen, normal

    def completed(self, own: np.ndarray) -> np.ndarray:
        """All cells of the units with the given weights and effects."""
        return self.effects + own[:, :-1] @ self.patterns.T + own[:, -1:]


def _evaluate(series: DataFrame, at: Completion) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Value, gradient, half curvature, and the residuals' cross products per pair of periods."""
    n_periods, r = at.patterns.shape
    p = n_periods * (r + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Sums:
        value, gradient, curvature, residual = np.zeros(1), np.zeros((n_periods, r + 1)), np.zeros((p, p)), np.zeros((n_periods, n_periods))
        blocks = np.zeros((n_periods, r + 1, r + 1))
        design = np.column_stack([at.patterns, np.ones(n_periods)])
        for batch in batches:
            for start in range(0, batch.num_rows, UNITS_AT_ONCE):
                _, seen, _, y = matrices(batch.slice(start, UNITS_AT_ONCE), at.first, n_periods)
                own, e, normal = at.units(seen, y)
                loads = np.column_stack([own[:, :-1], np.ones(len(own))])
                value += (e * e).sum() + at.penalty / 2 * (own[:, :-1] ** 2).sum()
                gradient -= 2 * e.T @ loads
                residual += e.T @ e
                blocks += np.einsum("it,ia,ib->tab", seen, loads, loads, optimize=True)
                mixed = seen[:, :, None, None] * loads[:, None, :, None] * design[None, :, None, :]
                for a in range(r):
                    mixed[:, :, a, a] -= e
                root = np.linalg.inv(np.linalg.cholesky(normal)).transpose(0, 2, 1)
                through = (mixed.reshape(len(own), p, r + 1) @ root).transpose(1, 0, 2).reshape(p, -1)
                curvature -= through @ through.T
        for t in range(n_periods):
            own_block = slice(t * (r + 1), (t + 1) * (r + 1))
            curvature[own_block, own_block] += blocks[t]
        return {(0, 0, i): v.ravel() for i, v in enumerate((value, gradient, curvature, residual))}

    sums = add_up(series, partial)
    penalised = np.column_stack([at.patterns, np.zeros(n_periods)])
    value = float(sums[0, 0, 0][0]) + at.penalty / 2 * float((at.patterns ** 2).sum())
    ridge = np.tile([at.penalty / 2] * r + [0.0], n_periods)
    return (value, sums[0, 0, 1] + at.penalty * penalised.ravel(), sums[0, 0, 2].reshape(p, p) + np.diag(ridge),
            sums[0, 0, 3].reshape(n_periods, n_periods))


def _stepped(at: Completion, gradient: np.ndarray, curvature: np.ndarray, damping: float) -> tuple[Completion, float]:
    """The damped Newton step from ``at``, and the decrease that it promises.

    Directions of negative curvature are followed downhill; those without any (turns of
    the patterns, unobserved periods) have no gradient and stay.
    """
    w, q = np.linalg.eigh(curvature)
    along = q.T @ gradient
    steps = along / (2 * (np.abs(w) + damping * w.max() + 1e-13 * w.max()))
    moved = np.column_stack([at.patterns, at.effects]) - (q @ steps).reshape(len(at.effects), -1)
    return Completion(at.first, moved[:, :-1], moved[:, -1], at.penalty), float(along @ steps)


def complete(series: DataFrame, first: int, n_periods: int, penalty: float) -> Completion:
    """Fit the model to ``series`` (see ``unit_series``), whose periods lie in the ``n_periods`` from ``first`` on."""
    series = series.select("labels", "periods", "outcomes").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        at = Completion(first, np.zeros((n_periods, 0)), np.zeros(n_periods), penalty)
        value, gradient, curvature, residual = _evaluate(series, at)
        damping, settled = 0.0, False
        for _ in range(MAX_PASSES):
            if settled:
                strength, patterns = np.linalg.eigh(residual)
                strength = np.sqrt(np.maximum(strength, 0)) - penalty / 2
                new = strength > 1e-7 * penalty
                if not new.any():
                    return at
                at = Completion(first, np.column_stack([at.patterns, patterns[:, new] * np.sqrt(strength[new])]), at.effects, penalty)
                value, gradient, curvature, residual = _evaluate(series, at)
                damping, settled = 1e-3, False
            tried, promised = _stepped(at, gradient, curvature, damping)
            if promised <= 1e-15 * value:
                settled = True
                continue
            result = _evaluate(series, tried)
            if result[0] <= value * (1 + 1e-12):
                settled = promised <= 1e-13 * value and damping < 1e-9
                at, (value, gradient, curvature, residual) = tried, result
                damping = damping / 10 if damping > 1e-12 else 0.0
            else:
                damping = max(10 * damping, 1e-6)
        raise RuntimeError(f"the completion has not settled after {MAX_PASSES} passes")
    finally:
        series.unpersist()
