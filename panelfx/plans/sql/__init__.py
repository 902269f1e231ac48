"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file computes one query's result from the input tables registered as
views under their own names.  Queries over the study panel share
``study_panel.sql`` (study ``metro_corridor``) as the common table ``panel``.
The test suite runs these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent

# Reference files that read the study panel through the common table ``panel``.
PANEL_BASED = {"group_tabulation", "group_month_means", "panel_balance_report", "study_zone_summary",
               "feed_stream_panel"}


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL for query ``name``, with shared common tables prepended."""
    body = _read(name)
    if name in PANEL_BASED:
        body = f"WITH panel AS (\n{_read('study_panel')}\n)\n" + body
    return body


def reference_names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in {"study_panel", "crosswalk_resolved"})
