"""Monthly dates as integer indexes: ``t = (year - 1960) * 12 + month - 1``.

Month 0 is January 1960.  Integer months make durations plain subtraction and
keep every date column inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_YEAR = 1960


def month_index_of(year: int, month: int) -> int:
    """Python-side month index of a calendar month."""
    return (year - EPOCH_YEAR) * 12 + month - 1


def month_of_index(t: int) -> dt.date:
    """First day of month index ``t``."""
    y, m = divmod(int(t), 12)
    return dt.date(EPOCH_YEAR + y, m + 1, 1)


def month_index(date_col: Column | str, offset: int = 0) -> Column:
    """Month index of a date column, plus ``offset`` months."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return ((F.year(d) - EPOCH_YEAR) * 12 + F.month(d) - 1 + F.lit(offset)).cast("int")


def month_start(t: Column | str) -> Column:
    """First day of month index ``t`` as a DATE."""
    c = F.col(t) if isinstance(t, str) else t
    return F.add_months(F.lit(dt.date(EPOCH_YEAR, 1, 1)), c.cast("int"))


def format_month(t: Column | str, style: str = "short") -> Column:
    """Readable month label.

    ``short``: year, ``m``, month without padding (``2015m4``).
    ``long``: English three-letter month, hyphen, four-digit year (``Apr-2015``).
    """
    d = month_start(t)
    if style == "short":
        return F.concat(F.year(d).cast("string"), F.lit("m"), F.month(d).cast("string"))
    if style == "long":
        return F.date_format(d, "MMM-yyyy")
    raise ValueError(f"unknown month style {style!r}")
