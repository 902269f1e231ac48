"""Wild cluster bootstrap of fixed-effects models, all draws in two passes over the panel.

With few clusters, tests based on clustered errors reject too often.  The wild
bootstrap refits the model without the tested terms and keeps or flips the sign of
all residuals of a unit at random; the statistics of the outcomes built this way
show how large the real one could be by chance (Cameron, Gelbach & Miller 2008).

No draw is fitted row by row.  An outcome made of fitted values plus sign-flipped
residuals ``s_i e_i`` moves the coefficients by ``B^-1 sum_i s_i X_i' e_i`` and the
period effects by a linear map of ``sum_i s_i e_i``, so one pass that adds up these
vectors for all draws gives every draw's coefficients.  A second pass adds up the
outer products of every draw's scores, from which its clustered errors follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfx.operators.fixed_effects import ModelFit
from panelfx.operators.group_models import GroupModel, Sums, add_up, free_of_effects, matrices, residuals, scores

# Units handled at once; each needs about terms x draws numbers.
UNITS_AT_ONCE = 128


def kept_signs(unit: str, draws: int, seed: int) -> Column:
    """Array with 1 for each draw in which the unit keeps its residuals and -1 where it flips them.

    Decided by the first hex digit of the MD5 digest of ``seed:draw:unit``.
    """
    def sign(d: Column) -> Column:
        digest = F.md5(F.concat_ws(":", F.lit(str(seed)), d.cast("string"), F.col(unit).cast("string")).cast("binary"))
        return F.when(digest < "8", 1).otherwise(-1).cast("tinyint")

    return F.transform(F.sequence(F.lit(1), F.lit(draws)), sign)


def without_terms(fit: ModelFit, tested: list[str]) -> ModelFit:
    """The same model refitted without ``tested``: their coefficients are 0, the others solve the smaller system."""
    kept = [fit.terms.index(t) for t in fit.kept]
    cross = fit.gram[:, kept] @ np.array([fit.beta[t] for t in fit.kept])
    rest = [j for j in kept if fit.terms[j] not in tested]
    beta = np.linalg.solve(fit.gram[np.ix_(rest, rest)], cross[rest]) if rest else []
    return replace(fit, beta={fit.terms[j]: float(b) for j, b in zip(rest, beta)})


def wald_statistics(beta: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """``b' V^-1 b / m`` per draw (first axis); NaN where ``V`` is singular."""
    m = beta.shape[1]
    out = np.full(len(beta), np.nan)
    fine = np.linalg.matrix_rank(cov, hermitian=True) == m
    out[fine] = np.einsum("da,da->d", beta[fine], np.linalg.solve(cov[fine], beta[fine][..., None])[..., 0]) / m
    return out


def wild_statistics(series: DataFrame, first: int, trends: np.ndarray, model: GroupModel, fit: ModelFit,
                    tests: dict[str, list[str]], draws: int) -> dict[str, np.ndarray]:
    """Statistic of every draw for each of ``tests``, a name and the kept terms that are zero under it.

    ``series`` is what ``fit`` was fitted on (see ``unit_series``) with a further column
    ``signs``.  Draws without a statistic are NaN.
    """
    names, n_periods = list(tests), len(trends)
    kept = [fit.terms.index(t) for t in fit.kept]
    k = len(kept)
    restricted = [without_terms(fit, tests[name]) for name in names]

    def each(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, UNITS_AT_ONCE):
                part = batch.slice(at, UNITS_AT_ONCE)
                labels, seen, n, y = matrices(part, first, n_periods)
                signs = part.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(y), draws).astype(float)
                column = labels[:, model.labels]
                for i, null in enumerate(restricted):
                    e = residuals(column, seen, n, y, trends, model, null)
                    yield i, column, seen, n, signs, e, scores(column, e, trends, model, fit)[:, kept]

    def moves(batches: Iterator[pa.RecordBatch]) -> Sums:
        sums: Sums = {}
        for i, _, _, _, signs, e, s in each(batches):
            sums[i, 0, 0] = sums.get((i, 0, 0), 0) + (np.hstack([s, e]).T @ signs).ravel()
        return sums

    series = series.select("labels", "periods", "outcomes", "signs").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inverse = np.linalg.inv(fit.gram[np.ix_(kept, kept)])
        moved = {i: v.reshape(k + n_periods, draws) for (i, _, _), v in add_up(series, moves).items()}
        slopes = {i: inverse @ v[:k] for i, v in moved.items()}
        periods = {i: fit.period_inverse @ v[k:] for i, v in moved.items()}

        def meats(batches: Iterator[pa.RecordBatch]) -> Sums:
            sums: Sums = {}
            for i, column, seen, n, signs, e, s in each(batches):
                by_draw = s[:, :, None] * signs[:, None, :]
                for g in np.unique(column):
                    own = column == g
                    x = free_of_effects(trends, model, fit, g)[:, kept].T[None] * seen[own][:, None, :]
                    x = x - x.sum(axis=2, keepdims=True) / n[own][:, :, None] * seen[own][:, None, :]
                    by_draw[own] -= x @ periods[i] + x @ x.transpose(0, 2, 1) @ slopes[i]
                by_draw = by_draw.transpose(2, 1, 0)
                sums[i, 0, 0] = sums.get((i, 0, 0), 0) + (by_draw @ by_draw.transpose(0, 2, 1)).ravel()
            return sums

        meat = {i: v.reshape(draws, k, k) for (i, _, _), v in add_up(series, meats).items()}
    finally:
        series.unpersist()
    g, n = fit.n_clusters, fit.n_obs
    scale = g / (g - 1) * (n - 1) / (n - fit.n_params)
    out = {}
    for i, name in enumerate(names):
        beta = slopes[i].T + np.array([restricted[i].beta.get(t, 0.0) for t in fit.kept])
        own = [fit.kept.index(t) for t in tests[name]]
        cov = scale * inverse @ meat[i] @ inverse
        out[name] = wald_statistics(beta[:, own], cov[:, own][:, :, own])
    return out
