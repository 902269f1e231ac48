"""Design columns for policy-effect models, as Spark column expressions.

All of them stay JVM-side, so a panel's design is one ``select`` fused into the
scan by whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_outcome(y: Column | str) -> Column:
    """Natural log; NULL when the value is NULL, zero or negative."""
    c = _col(y)
    return F.when(c > 0, F.log(c))


def step_indicator(t: Column | str, at: int | Column) -> Column:
    """1 from month ``at`` on (the break month counts as post), else 0."""
    return (_col(t) >= F.lit(at)).cast("int")


def hinge_trend(t: Column | str, at: int | Column) -> Column:
    """``max(0, t - at + 1)``: months elapsed since the break, 1 in the break month.

    ``at`` may be a column, as when one frame holds studies with different dates."""
    return F.greatest(F.lit(0), _col(t) - F.lit(at) + 1).cast("int")


def event_time(t: Column | str, at: int | Column, width: int = 12) -> Column:
    """``floor((t - at) / width)``: event year relative to the break (floor, not truncation)."""
    return F.floor((_col(t) - F.lit(at)) / F.lit(width)).cast("int")


def group_slopes(trend: Column | str, group: Column | str, groups: Iterable[int], prefix: str) -> list[Column]:
    """``<prefix>_g<g> = trend * [group == g]`` for each treated group ``g``; the control level gets no column."""
    tr, g = _col(trend), _col(group)
    return [(tr * (g == F.lit(level)).cast("int")).alias(f"{prefix}_g{level}") for level in groups]
