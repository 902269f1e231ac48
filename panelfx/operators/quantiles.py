"""Quantile regression on group trends with one effect per period.

Minimises ``sum u (q - [u < 0])`` over the rows, ``u`` being the outcome less its
period's effect and less the slopes times the trends of the row's group.  All
predictors depend on period and group only, so each pass over the panel adds up a few
numbers per group and period, whatever the number of rows.

The loss has a corner at 0.  It is rounded off over a width that shrinks until the
remaining gap, which bounds the distance to the best possible loss, is negligible.
For each width the minimum is found by Newton steps, or where the curvature says too
little by steps on a parabola that lies above the loss.  All quantiles share the passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from panelfx.operators.group_models import GroupModel, Sums, add_up, matrices

MAX_PASSES = 400
# Largest share of the loss by which a result may exceed the best possible one.
MAX_EXCESS = 1e-5
# Shares of a Newton step, and multiples of a parabola's step, that one pass tries.
STEPS = ((1, 0.5, 0.2, 0.05), (1, 2, 5, 20))


@dataclass
class _Search:
    """State of one quantile: slopes then period effects, the width, and the last accepted value."""

    at: np.ndarray
    width: float
    steps: list[np.ndarray] | None = None
    value: float = np.inf
    done: bool = False
    loss: float = field(default=np.nan)


def _predicted(at: np.ndarray, trends: np.ndarray, model: GroupModel, group: int) -> np.ndarray:
    """Per period, what slopes and effects ``at`` predict for the units of ``group``."""
    out = at[len(model.terms):].copy()
    for slope, (j, g) in zip(at, model.terms.values()):
        if g == group:
            out += slope * trends[:, j]
    return out


def _cells(batches: Iterator[pa.RecordBatch], first: int, n_periods: int):
    """Units of one group at a time: group, observed cells and outcomes."""
    for batch in batches:
        labels, seen, _, y = matrices(batch, first, n_periods)
        for g in np.unique(labels[:, 0]):
            own = labels[:, 0] == g
            yield int(g), seen[own] > 0, y[own]


def fit_quantiles(series: DataFrame, first: int, trends: np.ndarray, model: GroupModel, quantiles: list[float],
                  spread: float) -> dict[float, tuple[np.ndarray, float]]:
    """Per quantile, the slopes of ``model`` and their loss with the best period effects.

    ``series`` is as in ``unit_series``; ``spread`` is the size of a usual deviation, from
    which the search starts.
    """
    n_periods, k = len(trends), len(model.terms)
    series = series.select("labels", "periods", "outcomes").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        searches = {q: _Search(np.zeros(k + n_periods), spread) for q in quantiles}
        for _ in range(MAX_PASSES):
            active = {i: s for i, s in enumerate(searches.values()) if not s.done}
            if not active:
                return {q: (s.at[:k], loss) for (q, s), loss in zip(searches.items(), _best_losses(series, first, trends, model, searches))}
            points = {i: [s.at + f * step for step, shares in zip(s.steps, STEPS) for f in shares] if s.steps else [s.at] for i, s in active.items()}
            sums = add_up(series, _smoothed(first, trends, model, quantiles, points, {i: s.width for i, s in active.items()}))
            for i, search in active.items():
                _advance(search, points[i], i, sums, trends, model)
        raise RuntimeError(f"the quantile fit has not settled after {MAX_PASSES} passes")
    finally:
        series.unpersist()


def _smoothed(first: int, trends: np.ndarray, model: GroupModel, quantiles: list[float], points: dict[int, list[np.ndarray]], widths: dict[int, float]):
    """Adds up, per point: smoothed loss, loss and gap (group -1), and slope and both curvatures per group and period."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Sums:
        sums: Sums = {}

        def add(key: tuple[int, int, int], v: np.ndarray) -> None:
            sums[key] = sums.get(key, 0) + v

        for g, seen, y in _cells(batches, first, len(trends)):
            for i, tried in points.items():
                q, h = quantiles[i], widths[i]
                for j, at in enumerate(tried):
                    u = y - _predicted(at, trends, model, g)
                    tail = np.exp(-np.abs(u) / h)
                    below = np.where(u < 0, 1.0, tail) / (1 + tail)
                    loss = (u * (q - (u < 0)))[seen].sum()
                    totals = [loss + h * np.log1p(tail)[seen].sum(), loss, loss - (u * (q - below))[seen].sum()]
                    add((i, j, -1), np.array(totals))
                    above = (1 - tail) / (1 + tail) / np.maximum(2 * np.abs(u), 1e-9 * h)
                    cells = ((q - below), below * (1 - below) / h, np.minimum(above, 1 / (4 * h)))
                    add((i, j, g), np.concatenate([(c * seen).sum(axis=0) for c in cells]))
        return sums

    return partial


def _advance(search: _Search, points: list[np.ndarray], i: int, sums: Sums, trends: np.ndarray, model: GroupModel) -> None:
    """Take the best of the points tried, then prepare the next step or a smaller width."""
    n_periods, k = len(trends), len(model.terms)
    values = [sums[i, j, -1][0] for j in range(len(points))]
    j = int(np.argmin(values))
    stuck = search.steps is not None and values[j] >= search.value - 1e-13 * abs(search.value)
    if not stuck:
        search.at, search.value = points[j], values[j]
        search.loss, gap = sums[i, j, -1][1:]
        slope, curvatures = np.zeros(k + n_periods), np.zeros((2, k + n_periods, k + n_periods))
        periods = np.arange(k, k + n_periods)
        for (a, b, g), v in sums.items():
            if (a, b) == (i, j) and g >= 0:
                x = np.array([trends[:, c] * (h == g) for c, h in model.terms.values()]).reshape(k, n_periods)
                pull, *weights = v.reshape(3, n_periods)
                slope += np.append(x @ pull, pull)
                for curvature, w in zip(curvatures, weights):
                    curvature[:k, :k] += x * w @ x.T
                    curvature[:k, k:] += x * w
                    curvature[k:, :k] += (x * w).T
                    curvature[periods, periods] += w
        search.steps = [_step(slope, c) for c in curvatures]
        promised = float(slope @ search.steps[1])
        if promised > 0.1 * max(gap, MAX_EXCESS * search.loss):
            return
        search.done = gap + 10 * promised <= MAX_EXCESS * search.loss or search.loss == 0
    # This width has given all it can: go on with a smaller one, from the same point.
    search.width, search.steps, search.value = search.width / 3, None, np.inf


def _step(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Step along ``slope`` for the given curvature; unknowns without any stay."""
    size = np.sqrt(np.diag(curvature))
    free = size > 1e-9 * size.max()
    scaled = curvature[np.ix_(free, free)] / size[free] / size[free][:, None] + 1e-10 * np.eye(free.sum())
    step = np.zeros(len(slope))
    step[free] = np.linalg.solve(scaled, slope[free] / size[free]) / size[free]
    return step


def _best_losses(series: DataFrame, first: int, trends: np.ndarray, model: GroupModel, searches: dict[float, _Search]) -> list[float]:
    """Losses of the slopes found, with each period's effect at the exact quantile of what they leave.

    The quantile's place is narrowed by counting rows below a ladder of values.
    """
    n_periods, k, rungs = len(trends), len(model.terms), 65
    centre = {i: s.at[k:].copy() for i, s in enumerate(searches.values())}
    reach = {i: np.full(n_periods, 64 * s.width) for i, s in enumerate(searches.values())}
    ladder = np.linspace(-1, 1, rungs)
    while True:
        levels = {i: centre[i] + ladder[:, None] * reach[i] for i in centre}

        def partial(batches: Iterator[pa.RecordBatch]) -> Sums:
            sums: Sums = {}
            for g, seen, y in _cells(batches, first, n_periods):
                for i, (q, search) in enumerate(searches.items()):
                    u = y - _predicted(np.append(search.at[:k], np.zeros(n_periods)), trends, model, g)
                    gap = u - centre[i]
                    below = np.array([((u <= level) & seen).sum(axis=0) for level in levels[i]], float)
                    own = np.append(below, [seen.sum(axis=0), (gap * (q - (gap < 0)) * seen).sum(axis=0)])
                    sums[i, 0, 0] = sums.get((i, 0, 0), 0) + own
            return sums

        sums = {i: v.reshape(rungs + 2, n_periods) for (i, _, _), v in add_up(series, partial).items()}
        if all(r.max() <= 1e-9 for r in reach.values()):
            return [float(sums[i][-1].sum()) for i in centre]
        for i, q in enumerate(searches):
            below, n = sums[i][:rungs], sums[i][rungs]
            reached = below >= q * n - 1e-9 * n
            rung = np.where(reached.any(axis=0), reached.argmax(axis=0), rungs)
            inside = (rung > 0) & (rung < rungs)
            centre[i] += np.where(inside, ladder[np.clip(rung, 1, rungs - 1)] - 1 / (rungs - 1), np.where(rung == 0, -1, 1)) * reach[i] * (n > 0)
            reach[i] = np.where(n == 0, 0.0, np.where(inside, reach[i] / (rungs - 1) * 1.001, reach[i] * 8))
