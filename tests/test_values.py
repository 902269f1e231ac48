"""Filled gaps, compared sources, overdue releases and discovered corridors against plain versions."""

from __future__ import annotations

import csv
import math
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from panelfx.operators.smoothing import smooth_paths
from panelfx.plans import values
from panelfx.plans.values import filled_values, source_reconciliation
from panelfx.streaming.feed_stream import StreamJob
from panelfx.streaming.release_alarms import current_alarms, missing_release_alarm, release_alarm_stream
from tests.conftest import assert_same_rows, duck_rows

OVERDUE_SQL = """
WITH ok AS (SELECT zone_id, period, min(received_at) AS first FROM value_feed
            WHERE value > 0 AND vintage > period AND day(period) = 1 GROUP BY ALL),
zones AS (SELECT zone_id, min(period) AS start FROM ok GROUP BY ALL),
months AS (SELECT zone_id, CAST(unnest(generate_series(start, (SELECT max(period) FROM ok), INTERVAL 1 MONTH)) AS DATE) AS period FROM zones),
listed AS (SELECT months.*, CAST(months.period + INTERVAL 1 MONTH + INTERVAL 45 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS due, first
           FROM months LEFT JOIN ok USING (zone_id, period))
SELECT * FROM listed WHERE (first IS NULL OR first > due) AND (SELECT max(received_at) FROM value_feed) > due
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overdue_releases(spark, data_root, folder):
    got = missing_release_alarm(spark, f"{data_root}/{folder}").collect()
    assert_same_rows([tuple(r) for r in got], duck_rows(f"{data_root}/{folder}", OVERDUE_SQL))


def test_alarms_survive_a_stop_and_need_no_row_of_the_zone(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/value_feed.parquet")
    source, job = tempfile.mkdtemp(prefix="panelfx-feed-"), StreamJob(tempfile.mkdtemp(prefix="panelfx-alarm-"))
    half = table.num_rows // 2
    pq.write_table(table.slice(half), f"{source}/a.parquet")
    release_alarm_stream(spark, source, job)
    early = current_alarms(spark, job).count()
    pq.write_table(table.slice(0, half), f"{source}/b.parquet")
    release_alarm_stream(spark, source, job)
    want = duck_rows(f"{data_root}/sf0.001", OVERDUE_SQL)
    assert early != len(want)
    assert_same_rows([tuple(r) for r in current_alarms(spark, job).collect()], want)


def test_fills_equal_a_dense_solution(spark, sf001):
    got = {(r.zone_id, r.month.year * 12 + r.month.month): r for r in filled_values(spark, sf001).collect()}
    wide = spark.read.parquet(f"{sf001}/zone_values_wide.parquet")
    months = sorted(c for c in wide.columns if c.startswith("m_"))
    first, seen = int(months[0][2:6]) * 12 + int(months[0][7:]), set()
    for row in wide.collect():
        y = np.array([row[c] if row[c] is not None and 0 < row[c] < math.inf else np.nan for c in months])
        known = np.flatnonzero(~np.isnan(y))
        if len(known) < 3 or known[-1] - known[0] + 1 == len(known):
            continue
        span = np.log(y[known[0]:known[-1] + 1])
        bends = np.diff(np.eye(len(span)), 2, axis=0)
        normal = np.diag((~np.isnan(span)).astype(float)) + bends.T @ bends
        x = np.linalg.solve(normal, np.nan_to_num(span))
        least = np.nansum((span - x) ** 2) + ((bends @ x) ** 2).sum()
        error = np.sqrt(least / (len(known) - 2) * np.diag(np.linalg.inv(normal)))
        for i in np.flatnonzero(np.isnan(span)):
            r = got[row.zone_id, first + known[0] + i]
            seen.add((row.zone_id, first + known[0] + i))
            assert r.value == pytest.approx(math.exp(x[i]), rel=1e-9) and r.log_se == pytest.approx(error[i], rel=1e-6)
    assert seen == got.keys() and seen


def test_long_batches_are_filled_in_parts(spark, data_root, tmp_path, monkeypatch):
    """3,000 zones in one batch: few series are smoothed at once, and all of them are."""
    table = pq.read_table(f"{data_root}/sf0.001/zone_values_wide.parquet")
    table = table.take(np.arange(3000) % table.num_rows)
    pq.write_table(table.set_column(table.schema.get_field_index("zone_id"), table.schema.field("zone_id"),
                                    [np.arange(3000).astype(table.schema.field("zone_id").type.to_pandas_dtype())]),
                   f"{tmp_path}/zone_values_wide.parquet")
    whole = sorted(map(tuple, filled_values(spark, str(tmp_path)).collect()))

    def few(seen, y, stiffness):
        assert len(seen) <= 1000
        return smooth_paths(seen, y, stiffness)

    monkeypatch.setattr(values, "smooth_paths", few)
    assert sorted(map(tuple, filled_values(spark, str(tmp_path)).collect())) == whole
    assert max(zone for zone, *_ in whole) > 2900


def test_sources_compared(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    lines = spark.read.parquet(f"{folder}/download_lines.parquet").where("file_name like 'values%'").collect()
    heads, cells = {r.file_name: [h.lower() for h in next(csv.reader([r.line]))] for r in lines if r.line_no == 1}, {}
    for r in lines:
        fields = next(csv.reader([r.line]), [])
        head = heads[r.file_name]
        if r.line_no > 1 and len(fields) == len(head) and fields[head.index("zoneid")].strip().isdigit():
            for name, v in zip(head, fields):
                if name[:2] == "20" and v.strip() and float(v) > 0:
                    cells["download", int(fields[head.index("zoneid")]), name[:7]] = float(v)
    wide = spark.read.parquet(f"{folder}/zone_values_wide.parquet")
    for r in wide.collect():
        cells |= {("wide", r.zone_id, c[2:].replace("_", "-")): r[c] for c in wide.columns if c.startswith("m_") and r[c] is not None and r[c] > 0}
    newest = "SELECT zone_id, strftime(period, '%Y-%m'), arg_max(value, (vintage, received_at, value)) FROM value_feed WHERE value > 0 AND vintage > period GROUP BY ALL"
    cells |= {("feed", z, m): v for z, m, v in duck_rows(folder, newest)}
    want = {}
    for a, b in (("wide", "download"), ("wide", "feed"), ("download", "feed")):
        for z, m in {k[1:] for k in cells if k[0] in (a, b)}:
            n, x, y = want.setdefault((f"{a}-{b}", m), [0] * 4), cells.get((a, z, m)), cells.get((b, z, m))
            n[0] += x is not None and y is not None
            n[1] += y is None
            n[2] += x is None
            n[3] += x is not None and y is not None and abs(x - y) > 0.01 * x
    result = source_reconciliation(spark, folder, out_dir=str(tmp_path))
    assert {(r.pair, r.month.strftime("%Y-%m")): [r.n_both, r.n_first_only, r.n_second_only, r.n_apart] for r in result.collect()} == want
    apart = {(r.pair, r.zone_id, r.month.strftime("%Y-%m"), r.first, r.second) for r in spark.read.parquet(f"{tmp_path}/apart").collect()}
    assert apart == {(f"{a}-{b}", z, m, x, cells[b, z, m]) for a, b in (("wide", "download"), ("wide", "feed"), ("download", "feed"))
                     for (s, z, m), x in cells.items() if s == a and (b, z, m) in cells and abs(x - cells[b, z, m]) > 0.01 * x}
    # The counts come from one row for each zone-month apart and at most one more for each pair and month.
    assert apart and spark.read.parquet(*result.inputFiles()).count() <= len(apart) + len(want)


def _drift(a, b):
    """Leash for two lines of many points, walked point by point."""
    gap = np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))
    best = np.full((len(a) + 1, len(b) + 1), np.inf)
    best[0, 0] = 0
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1, j + 1] = max(gap[i, j], min(best[i, j], best[i, j + 1], best[i + 1, j]))
    return best[-1, -1]
