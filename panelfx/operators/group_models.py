"""Many fixed-effects models on one copy of a panel.

For scans over break months and for redrawn group labels: every regressor is a
trend (a function of the period) for the units of one group, and all models share
their rows and outcome.  The sums that such models need depend on periods and
groups only, so one pass over the units serves them all:

1. Each unit is one row with its periods and outcomes.  Tasks turn a batch of
   units into matrices (units x periods) and add up, per group, the observed
   periods, the unit-demeaned outcome and the trends' unit means.
2. From these vectors, all as long as the panel has periods, the Spark driver solves
   each model exactly, with unit and period effects removed.
3. A second pass over the same rows adds up every model's residuals and clustered
   scores.  It can be left out where only coefficients are needed.

The rows processed and shuffled do not grow with the number of models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.operators.fixed_effects import ModelFit, set_covariance, solve_terms

Sums = dict[tuple[int, int, int], np.ndarray]
_OVERLAP, _TOTALS = -1, -2


@dataclass(frozen=True)
class GroupModel:
    """``terms`` gives each regressor's trend (a column of the trends) and group; ``labels`` the set of group labels to use."""

    terms: dict[str, tuple[int, int]]
    labels: int = 0


def unit_series(panel: DataFrame, y: str, unit: str, time: str, group: str) -> DataFrame:
    """One row per unit with an outcome: ``unit``, ``labels`` (array with its group), ``periods`` and ``outcomes``."""
    rows = panel.where(F.col(y).isNotNull()).groupBy(unit).agg(
        F.max(group).alias("_g"), F.collect_list(F.struct(F.col(time).cast("int").alias("t"), F.col(y).cast("double").alias("y"))).alias("_s"))
    return rows.select(unit, F.array(F.col("_g").cast("int")).alias("labels"), F.col("_s.t").alias("periods"), F.col("_s.y").alias("outcomes"))


def add_up(frame: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], Sums]) -> Sums:
    """The vectors that ``partial`` gives for each task, added up over the tasks.

    ``partial`` sees the columns of ``frame`` in their order.  Only the totals reach
    the Spark driver.
    """

    def rows(sums: Sums) -> pa.RecordBatch:
        keys = [pa.array([k[i] for k in sums], pa.int32()) for i in range(3)]
        return pa.RecordBatch.from_arrays([*keys, pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["a", "b", "c", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield rows(partial(b for b in batches if b.num_rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Sums = {}
        for batch in batches:
            for a, b, c, v in zip(*[column.to_pylist() for column in batch.columns]):
                sums[a, b, c] = sums.get((a, b, c), 0) + np.frombuffer(v)
        yield rows(sums)

    schema = "a int, b int, c int, v binary"
    total = frame.mapInArrow(run, schema).repartition("a", "b", "c").mapInArrow(merge, schema)
    return {(r.a, r.b, r.c): np.frombuffer(r.v) for r in total.collect()}


def matrices(batch: pa.RecordBatch, first: int, n_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, observed periods (0/1), number of periods and outcomes of a batch of units.

    The first columns of ``batch`` are ``labels``, ``periods`` and ``outcomes``.
    """
    n = batch.num_rows
    labels = batch.column(0).flatten().fill_null(-1).to_numpy(zero_copy_only=False).reshape(n, -1)
    row = np.repeat(np.arange(n), pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False))
    at = batch.column(1).flatten().to_numpy(zero_copy_only=False) - first
    seen, y = np.zeros((n, n_periods)), np.zeros((n, n_periods))
    seen[row, at], y[row, at] = 1, batch.column(2).flatten().to_numpy(zero_copy_only=False)
    return labels, seen, seen.sum(axis=1, keepdims=True), y


def fit_group_models(series: DataFrame, first: int, trends: np.ndarray, models: dict[int, GroupModel], errors: bool = True) -> dict[int, ModelFit]:
    """Fit ``models`` with unit and period effects on the rows of ``series`` (see ``unit_series``).

    ``trends`` has one row per period from ``first`` on, which must cover the
    periods of ``series``, and one column per trend.  Without ``errors``, fits have
    no covariance.  Without any row the result is empty.
    """
    n_periods = len(trends)

    def sums_by_group(batches: Iterator[pa.RecordBatch]) -> Sums:
        sums: Sums = {}

        def add(a: int, b: int, vectors: np.ndarray) -> None:
            for c, v in enumerate(vectors):
                sums[a, b, c] = sums.get((a, b, c), 0) + v

        for batch in batches:
            labels, seen, n, y = matrices(batch, first, n_periods)
            y = (y - y.sum(axis=1, keepdims=True) / n) * seen
            means = seen @ trends / n
            add(_OVERLAP, 0, (seen / n).T @ seen)
            add(_TOTALS, 0, np.array([[len(n), (y * y).sum()]]))
            for a, column in enumerate(labels.T):
                for g in np.unique(column):
                    own = column == g
                    add(a, int(g), np.vstack([seen[own].sum(axis=0), y[own].sum(axis=0), means[own].T @ seen[own]]))
        return sums

    series = series.select("labels", "periods", "outcomes")
    if errors:
        series = series.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = add_up(series, sums_by_group)
        if not sums:
            return {}
        fits = _solve(sums, first, trends, models)
        if errors:
            _add_errors(series, first, trends, models, fits)
        return fits
    finally:
        if errors:
            series.unpersist()


def _solve(sums: Sums, first: int, trends: np.ndarray, models: dict[int, GroupModel]) -> dict[int, ModelFit]:
    """Coefficients of every model, with its period effects per column (outcome first)."""
    groups = sorted({b for a, b, _ in sums if a == 0})
    seen, y_sums = (sum(sums[0, g, c] for g in groups) for c in (0, 1))
    n_units, y_square = sums[_TOTALS, 0, 0]
    system = np.diag(seen) - np.array([sums[_OVERLAP, 0, t] for t in range(len(trends))])
    w, q = np.linalg.eigh(system)
    keep = w > max(w.max(), 1.0) * 1e-12
    inverse = (q[:, keep] / w[keep]) @ q[:, keep].T
    periods = tuple((np.flatnonzero(seen) + first).tolist())
    none = np.zeros(len(trends))
    fits = {}
    for m, model in models.items():
        terms, k = tuple(model.terms), len(model.terms)
        # Per column: its values for units of its group, and its unit-demeaned sum per period.
        values = np.array([trends[:, j] for j, _ in model.terms.values()])
        counts = np.array([sums.get((model.labels, g, 0), none) for _, g in model.terms.values()])
        demeaned = counts * values - np.array([sums.get((model.labels, g, 2 + j), none) for j, g in model.terms.values()])
        same = np.array([[g == h for _, h in model.terms.values()] for _, g in model.terms.values()])
        columns = np.vstack([y_sums, demeaned])
        gram = np.zeros((k + 1, k + 1))
        gram[0, 0] = y_square
        gram[1:, 1:] = values @ demeaned.T * same
        gram[0, 1:] = gram[1:, 0] = [v @ sums.get((model.labels, g, 1), none) for v, (_, g) in zip(values, model.terms.values())]
        gram -= columns @ inverse @ columns.T
        raw = (counts * values ** 2).sum(axis=1) - (counts * values).sum(axis=1) ** 2 / seen.sum()
        fit = ModelFit(model=m, terms=terms, n_obs=int(seen.sum()), n_clusters=int(n_units), n_periods=len(periods), periods=periods, tss=float(gram[0, 0]))
        beta = solve_terms(fit, gram, raw)
        fit.ssr = float(gram[0, 0] - beta @ gram[1:, 0])
        fit.effects, fit.period_inverse, fit.gram = inverse @ columns.T, inverse, gram[1:, 1:]
        fits[m] = fit
    return fits


def free_of_effects(trends: np.ndarray, model: GroupModel, fit: ModelFit, group: int) -> np.ndarray:
    """Regressors of the units of ``group``, per period, less the period effects (not less the unit's mean)."""
    return np.column_stack([trends[:, j] * (h == group) for j, h in model.terms.values()]) - fit.effects[:, 1:]


def residuals(column: np.ndarray, seen: np.ndarray, n: np.ndarray, y: np.ndarray, trends: np.ndarray, model: GroupModel,
              fit: ModelFit) -> np.ndarray:
    """Residuals (units x periods, 0 where not observed) of a batch of units with the group labels ``column``."""
    beta, e = np.array([fit.beta.get(t, 0.0) for t in fit.terms]), np.zeros_like(y)
    for g in np.unique(column):
        own = column == g
        e[own] = (y[own] - fit.effects[:, 0] - free_of_effects(trends, model, fit, g) @ beta) * seen[own]
    return e - e.sum(axis=1, keepdims=True) / n * seen


def scores(column: np.ndarray, e: np.ndarray, trends: np.ndarray, model: GroupModel, fit: ModelFit) -> np.ndarray:
    """Per unit, the sum over its periods of the effect-free regressors times ``e`` (which adds up to 0 per unit)."""
    out = np.zeros((len(e), len(model.terms)))
    for g in np.unique(column):
        own = column == g
        out[own] = e[own] @ free_of_effects(trends, model, fit, g)
    return out


def _add_errors(series: DataFrame, first: int, trends: np.ndarray, models: dict[int, GroupModel], fits: dict[int, ModelFit]) -> None:
    """Residual sums and clustered covariance of every model, from one more pass over the units."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Sums:
        sums: Sums = {}
        for batch in batches:
            labels, seen, n, y = matrices(batch, first, len(trends))
            for m, model in models.items():
                column = labels[:, model.labels]
                e = residuals(column, seen, n, y, trends, model, fits[m])
                s = scores(column, e, trends, model, fits[m])
                sums[m, 0, 0] = sums.get((m, 0, 0), 0) + np.append((e * e).sum(), s.T @ s)
        return sums

    for (m, _, _), total in add_up(series, totals).items():
        k = len(models[m].terms)
        fits[m].ssr = float(total[0])
        set_covariance(fits[m], fits[m].gram, total[1:].reshape(k, k), two_way=True)
