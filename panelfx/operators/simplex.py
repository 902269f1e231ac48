"""Weighted mixes of many series that follow a target: weights of at least 0 that add up to 1.

Minimises ``mean_t (a_t - c - sum_i w_i x_it)^2 + ridge * sum_i w_i^2`` over the
weights and the constant ``c``.  With as many weights as there are units, the problem
is solved through its dual, which has one unknown per period and one for the sum of
the weights: given these, every unit's weight follows from its own series.  The dual
is smooth and piecewise quadratic, so Newton steps reach it in a few passes over the
units, each of which adds up matrices sized by the periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelfx.operators.group_models import Sums, add_up

MAX_PASSES = 200
# Step lengths tried in one pass.
STEPS = 0.5 ** np.arange(10)


def centred(batch: pa.RecordBatch, column: int, n_periods: int) -> np.ndarray:
    """The first ``n_periods`` values of each unit's series less their mean."""
    x = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, :n_periods]
    return x - x.mean(axis=1, keepdims=True)


def dual_weights(x: np.ndarray, dual: np.ndarray, ridge: float) -> np.ndarray:
    return np.maximum(0.0, x @ dual[:-1] - dual[-1]) / (2 * ridge)


def mix_duals(series: DataFrame, n_units: int, targets: dict[int, np.ndarray], ridge: float) -> dict[int, np.ndarray]:
    """The dual solution for each of ``targets`` (a key and the periods' values).

    ``series`` has one column, an array per unit that starts with the targets' periods.
    ``dual_weights`` turns a solution and a unit's centred series into its weight.
    """
    t = len(next(iter(targets.values())))
    goal = {k: a - a.mean() for k, a in targets.items()}
    at = {k: np.append(np.zeros(t), -2 * ridge / n_units) for k in targets}
    step = {k: np.zeros(t + 1) for k in targets}
    best = dict.fromkeys(targets, -np.inf)
    for _ in range(MAX_PASSES):
        tried = {k: at[k] + (STEPS if best[k] > -np.inf else STEPS[:1])[:, None] * step[k] for k in step}

        def partial(batches: Iterator[pa.RecordBatch]) -> Sums:
            sums: Sums = {}
            for batch in batches:
                x = centred(batch, 0, t)
                z = np.column_stack([x, -np.ones(len(x))])
                for k, points in tried.items():
                    for i, point in enumerate(points):
                        w = dual_weights(x, point, ridge)
                        own = z[w > 0]
                        total = np.concatenate([[ridge * (w @ w)], w @ z, (own.T @ own).ravel()])
                        sums[k, i, 0] = sums.get((k, i, 0), 0) + total
            return sums

        sums = add_up(series, partial)
        for k, points in tried.items():
            values = [goal[k] @ p[:-1] - t * p[:-1] @ p[:-1] / 4 - p[-1] - sums[k, i, 0][0] for i, p in enumerate(points)]
            i = int(np.argmax(values))
            if values[i] <= best[k]:
                del step[k]
                continue
            at[k], best[k], total = points[i], values[i], sums[k, i, 0]
            gradient = np.append(goal[k] - t * at[k][:-1] / 2, -1.0) - total[1:t + 2]
            if np.abs(gradient).max() <= 1e-13:
                del step[k]
                continue
            curvature = total[t + 2:].reshape(t + 1, t + 1) / (2 * ridge) + np.diag(np.append(np.full(t, t / 2), 0.0))
            step[k] = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        if not step:
            return at
    raise RuntimeError(f"the weights have not settled after {MAX_PASSES} passes")
