"""Feed jobs: stream restarts, batch/stream agreement and idempotent merges."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from panelfx.plans import feed
from panelfx.sources.sinks import PartitionedTable
from panelfx.streaming import feed_stream as fs
from tests.conftest import assert_same_rows


def _split_feed(src: str, parts: int) -> tuple[str, list[str]]:
    """Copy the feed into ``parts`` files in a fresh folder; returns the folder and file paths."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="panelfx-feed-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return folder, paths


def test_latest_values_stream_survives_restart_and_matches_batch(spark, sf001):
    folder, paths = _split_feed(f"{sf001}/value_feed.parquet", 3)
    staged = tempfile.mkdtemp(prefix="panelfx-stage-")
    import shutil
    shutil.copy(paths[0], staged)
    job = fs.StreamJob(tempfile.mkdtemp(prefix="panelfx-job-"))
    fs.latest_values_stream(spark, staged, job, max_files_per_trigger=1)
    for p in paths[1:]:
        shutil.copy(p, staged)
    # Restart from the same checkpoint: only the new files are read.
    fs.latest_values_stream(spark, staged, job, max_files_per_trigger=1)
    fs.latest_values_stream(spark, staged, job, max_files_per_trigger=1)
    got = fs.current_latest_values(spark, job).collect()
    want = feed.latest_values(spark.read.parquet(f"{sf001}/value_feed.parquet")).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    bad = spark.read.parquet(job.quarantine).count()
    assert bad == spark.read.parquet(f"{sf001}/value_feed.parquet").where(~feed.is_valid()).count()


def test_arrival_counts_do_not_double_count_after_restart(spark, sf001):
    folder, paths = _split_feed(f"{sf001}/value_feed.parquet", 2)
    job = fs.StreamJob(tempfile.mkdtemp(prefix="panelfx-job-"))
    fs.arrival_counts_stream(spark, folder, job, max_files_per_trigger=1)
    fs.arrival_counts_stream(spark, folder, job, max_files_per_trigger=1)
    got = fs.current_arrival_counts(spark, job).agg({"n_rows": "sum"}).first()[0]
    assert got == spark.read.parquet(f"{sf001}/value_feed.parquet").count()


def test_merge_is_idempotent(spark, sf001):
    path = f"{tempfile.mkdtemp(prefix='panelfx-merge-')}/table"
    first = feed.feed_merge_values(spark, sf001, table_path=path).collect()
    again = feed.feed_merge_values(spark, sf001, table_path=path).collect()
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in again])


def test_arrival_day_is_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(fs.utc_day("ts")).first()[0] == dt.date(2020, 1, 1)
        assert df.select(F.to_date("ts")).first()[0] == dt.date(2020, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _table_folder(spark, sf: str, tables: list[str], files: int) -> str:
    """A data folder in which each table is itself a folder of several files."""
    folder = tempfile.mkdtemp(prefix="panelfx-tables-")
    for name in tables:
        spark.read.parquet(f"{sf}/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    return folder


STUDY_TABLES = ["value_feed", "zone_values_wide", "corridor_hits", "study_areas", "study_dates"]


def test_streams_read_a_feed_stored_as_a_folder(spark, data_root):
    sf = f"{data_root}/sf0.001"
    folder = _table_folder(spark, sf, STUDY_TABLES, 3)
    for job in (fs.feed_latest_values, fs.feed_arrival_counts, fs.feed_stream_panel):
        want = [tuple(r) for r in job(spark, sf).collect()]
        assert want
        assert_same_rows([tuple(r) for r in job(spark, folder).collect()], want)


def test_panel_stream_resumes_from_its_folder(spark, data_root):
    folder = _table_folder(spark, f"{data_root}/sf0.001", STUDY_TABLES, 3)
    job = tempfile.mkdtemp(prefix="panelfx-job-")
    first = fs.feed_stream_panel(spark, folder, job_dir=job)
    zone, t, old = first.where("value is not null").select("zone_id", "t", "value").first()
    raised = (spark.read.parquet(f"{folder}/value_feed.parquet").limit(1)
              .selectExpr(f"{zone}L AS zone_id", "state", f"add_months(date'1960-01-01', {t}) AS period", f"{2 * old}D AS value",
                          "date'2031-01-01' AS vintage", "received_at"))
    raised.write.mode("append").parquet(f"{folder}/value_feed.parquet")
    second = fs.feed_stream_panel(spark, folder, job_dir=job)
    assert second.count() == first.count()
    assert second.where(f"zone_id = {zone} and t = {t}").first()["value"] == 2 * old
    assert second.exceptAll(first).count() == 1


def test_partitioned_table_ignores_what_a_stopped_write_left(spark):
    path = f"{tempfile.mkdtemp(prefix='panelfx-table-')}/t"
    table = PartitionedTable(spark, path, by="m")
    rows = spark.createDataFrame([(m, k, 1.0) for m in range(4) for k in range(50)] + [(None, 1, 1.0)], "m int, k int, v double")
    assert not table.exists() and table.read(rows.schema).count() == 0
    table.replace(rows)
    rows.where("m = 2").withColumn("v", F.lit(9.0)).write.parquet(f"{path}/data/stopped/_part=2")
    assert_same_rows([tuple(r) for r in table.read(rows.schema).collect()], [tuple(r) for r in rows.collect()])
    before = {f for f in table.read(rows.schema).inputFiles()}
    table.replace(rows.where("m = 2").withColumn("v", F.lit(5.0)))
    now = table.read(rows.schema)
    assert now.count() == 201 and now.where("v = 5").count() == now.where("m = 2").count() == 50
    assert len(before - set(now.inputFiles())) == 1


def test_merge_quarantines_only_rejected_rows(spark, sf001):
    path = f"{tempfile.mkdtemp(prefix='panelfx-merge-')}/table"
    feed.feed_merge_values(spark, sf001, table_path=path)
    rows = spark.read.parquet(f"{sf001}/value_feed.parquet")
    assert spark.read.parquet(f"{path}_quarantine").count() == rows.count() - rows.where(feed.is_valid()).count()


def test_late_arrivals_count_fractions_of_a_second(spark):
    folder = tempfile.mkdtemp(prefix="panelfx-late-")
    spark.sql("""SELECT 1L AS zone_id, 'AZ' AS state, date'2020-01-01' AS period, 1.0D AS value, date'2020-02-01' AS vintage,
                 explode(array(timestamp'2020-03-17 00:00:00', timestamp'2020-03-17 00:00:00.5')) AS received_at""") \
        .write.parquet(f"{folder}/value_feed.parquet")
    assert [r.delay_days for r in feed.feed_late_arrivals(spark, folder, max_days=45).collect()] == [45]
