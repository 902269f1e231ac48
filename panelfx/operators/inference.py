"""Inference on fitted models: coefficient rows, linear combinations, Wald tests.

These work on a :class:`~panelfx.operators.fixed_effects.ModelFit`, whose
covariance is sized by its regressors, so they run on the Spark driver and feed
small result tables.  Degrees of freedom are ``G - 1`` (clusters minus one).
"""

from __future__ import annotations

import math

import numpy as np

from panelfx.functions.distributions import f_sf, t_quantile, t_two_sided_p
from panelfx.operators.fixed_effects import ModelFit


def _interval(est, se, df, level):
    if est is None or se is None:
        return None, None, None, None
    c = t_quantile((1.0 + level) / 2.0, df)
    t = est / se if se > 0 else (math.copysign(math.inf, est) if est != 0 else None)
    p = t_two_sided_p(t, df) if t is not None else None
    return t, p, est - c * se, est + c * se


def coefficient_records(fit: ModelFit, level: float = 0.95) -> list[dict]:
    """One record per declared term; omitted terms carry null statistics."""
    out = []
    for term in fit.terms:
        est = fit.beta.get(term)
        var = fit.cov(term, term)
        se = math.sqrt(var) if var is not None and var >= 0 else None
        t, p, lo, hi = _interval(est, se, fit.df_resid, level)
        out.append(dict(term=term, estimate=est, std_err=se, t_stat=t, p_value=p, ci_low=lo, ci_high=hi,
                        n_obs=fit.n_obs, n_clusters=fit.n_clusters))
    return out


def stars(p: float | None) -> str:
    if p is None:
        return ""
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.10 else ""


def linear_combination(fit: ModelFit, weights: dict[str, float], level: float = 0.95) -> dict:
    """Estimate and clustered error of ``sum w_j b_j``; null if a weighted term was omitted."""
    names = [n for n, w in weights.items() if w != 0]
    if any(n not in fit.kept for n in names) or fit.vcov is None:
        return dict(estimate=None, std_err=None, t_stat=None, p_value=None, ci_low=None, ci_high=None)
    idx = [fit.index(n) for n in names]
    w = np.array([weights[n] for n in names])
    est = float(sum(weights[n] * fit.beta[n] for n in names))
    var = float(w @ fit.vcov[np.ix_(idx, idx)] @ w)
    se = math.sqrt(max(var, 0.0))
    t, p, lo, hi = _interval(est, se, fit.df_resid, level)
    return dict(estimate=est, std_err=se, t_stat=t, p_value=p, ci_low=lo, ci_high=hi)


def wald_test(fit: ModelFit, terms: list[str]) -> dict:
    """F test that all listed kept terms are zero: ``b' V^-1 b / m`` against ``F(m, G-1)``."""
    kept = [t for t in terms if t in fit.kept]
    m = len(kept)
    df2 = fit.df_resid
    if m == 0 or fit.vcov is None:
        return dict(f_stat=None, df1=m, df2=df2, p_value=None)
    idx = [fit.index(t) for t in kept]
    b = np.array([fit.beta[t] for t in kept])
    v = fit.vcov[np.ix_(idx, idx)]
    if np.linalg.matrix_rank(v) < m:
        return dict(f_stat=None, df1=m, df2=df2, p_value=None)
    f = float(b @ np.linalg.solve(v, b) / m)
    return dict(f_stat=f, df1=m, df2=df2, p_value=f_sf(f, m, df2))


def equality_test(fit: ModelFit, a: str, b: str) -> dict:
    """Test ``b_a = b_b``: difference, its error and ``F(1, G-1)``."""
    if a not in fit.kept or b not in fit.kept or fit.vcov is None:
        return dict(diff=None, std_err=None, f_stat=None, df1=1, df2=fit.df_resid, p_value=None)
    diff = fit.beta[a] - fit.beta[b]
    var = fit.cov(a, a) + fit.cov(b, b) - 2 * fit.cov(a, b)
    se = math.sqrt(max(var, 0.0))
    f = (diff / se) ** 2 if se > 0 else None
    return dict(diff=diff, std_err=se, f_stat=f, df1=1, df2=fit.df_resid, p_value=f_sf(f, 1, fit.df_resid))


def vcov_records(fit: ModelFit) -> list[dict]:
    """Long covariance table over kept terms, both orders of each pair."""
    return [dict(term_a=a, term_b=b, cov=fit.cov(a, b)) for a in fit.kept for b in fit.kept]


def stack_estimates(fits: dict[str, ModelFit], pattern: str | None = None, level: float = 0.95) -> list[dict]:
    """Named fits as one list of ``(model, term, ...)`` records, optionally only terms matching ``pattern``."""
    import re

    rx = re.compile(pattern) if pattern else None
    out = []
    for name, fit in fits.items():
        for rec in coefficient_records(fit, level):
            if rx is None or rx.search(rec["term"]):
                out.append(dict(model=name, **rec))
    return out
