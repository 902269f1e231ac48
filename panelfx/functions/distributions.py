"""Student t and F distribution functions for result rows.

Applied on the Spark driver to a handful of estimates (never to panel rows):
two-sided p-values, F-test p-values and t quantiles for confidence intervals.
Built on the regularized incomplete beta function.
"""

from __future__ import annotations

import math


def _lower_part(a: float, b: float, x: float) -> float:
    """``I_x(a, b)`` by its power series, whose terms are all positive.

    ``I_x(a, b) = x^a (1 - x)^b / (a B(a, b)) * sum over n of prod_{i<n} (a + b + i) / (a + 1 + i) * x``
    """
    log_front = math.lgamma(a + b) - math.lgamma(a + 1.0) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    total = term = 1.0
    n = 0
    while term > 1e-17 * total:
        term *= (a + b + n) / (a + 1.0 + n) * x
        total += term
        n += 1
    return math.exp(log_front) * total


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta ``I_x(a, b)``.

    Below the mean ``a / (a + b)`` the series keeps full relative precision, but is
    slow where ``x`` is close to 1; there, and above the mean, the other side is summed.
    """
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    if x <= a / (a + b) and x < 0.998:
        return _lower_part(a, b, x)
    return 1.0 - _lower_part(b, a, 1.0 - x)


def t_two_sided_p(t: float | None, df: float) -> float | None:
    """Two-sided p-value of a Student t statistic."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_sf(f: float | None, d1: float, d2: float) -> float | None:
    """Upper-tail probability of an F(d1, d2) statistic."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - p if t > 0 else p


def t_quantile(q: float, df: float) -> float | None:
    """Quantile of Student t with ``df`` degrees of freedom (bisection on the CDF)."""
    if df is None or df <= 0:
        return None
    if q == 0.5:
        return 0.0
    if q < 0.5:
        return -t_quantile(1.0 - q, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
        if hi > 1e12:
            return math.inf
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)
