"""Column functions (dates, design columns) and distribution helpers for result rows."""

from panelfx.functions.dates import format_month, month_index, month_index_of, month_start, month_of_index
from panelfx.functions.design import (
    event_time,
    group_slopes,
    hinge_trend,
    log_outcome,
    step_indicator,
)

__all__ = [
    "format_month",
    "month_index",
    "month_index_of",
    "month_start",
    "month_of_index",
    "event_time",
    "group_slopes",
    "hinge_trend",
    "log_outcome",
    "step_indicator",
]
