"""Alarms for zones whose monthly value has not arrived in time.

The stream keeps, for every zone and month, when the first valid row came.  Each batch
gets this whole state back from Spark, moves the clock to the latest arrival of any
row, and lists what is overdue: a zone needs no new row of its own to raise an alarm.
The list of a batch is written under the batch's number, so a batch that is replayed
after a stop replaces its own list, and the newest list is always complete.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.plans.feed import is_valid
from panelfx.session import workspace
from panelfx.streaming.feed_stream import StreamJob, feed_source, feed_stream, read_updates

ALARMS = "zone_id long, period date, due timestamp, received_at timestamp"
# Days after the end of the month by which its value should have arrived.
DAYS_ALLOWED = 45


def due_time(period: Column, days: int) -> Column:
    """Midnight (UTC) ``days`` days after the first day of the month that follows ``period``."""
    return F.timestamp_seconds(F.unix_date(F.date_add(F.add_months(period, 1), days)).cast("long") * 86_400)


def overdue(state: DataFrame, days: int = DAYS_ALLOWED) -> DataFrame:
    """Zone-months without a valid row by their due time, as far as the latest arrival shows.

    ``state`` has ``zone_id``, ``period``, ``first`` (arrival of the first valid row, or
    null) and ``latest`` (arrival of the last row of any kind).  A zone is expected in
    every month from its own first one to the last one of all zones.
    """
    now = state.agg(F.max("latest").alias("now"), F.max(F.when(F.col("first").isNotNull(), F.col("period"))).alias("last"))
    zones = state.where("first is not null").groupBy("zone_id").agg(
        F.min("period").alias("start"), F.map_from_entries(F.collect_list(F.struct("period", "first"))).alias("arrived"))
    months = zones.crossJoin(F.broadcast(now)).select(
        "zone_id", "now", "arrived", F.explode(F.sequence("start", "last", F.expr("interval 1 month"))).alias("period"))
    listed = months.select("zone_id", "period", due_time(F.col("period"), days).alias("due"),
                           F.try_element_at("arrived", F.col("period")).alias("received_at"), "now")
    return listed.where("now > due and (received_at is null or received_at > due)").drop("now")


def release_alarm_stream(spark: SparkSession, source: str, job: StreamJob, *, days: int = DAYS_ALLOWED, available_now: bool = True,
                         max_files_per_trigger: int | None = None, file_glob: str | None = None):
    """Start (or resume) the monitor; each batch writes the list of alarms that hold after it."""
    usable = is_valid() & (F.dayofmonth("period") == 1)
    state = feed_stream(spark, source, max_files_per_trigger, file_glob).groupBy("zone_id", "period").agg(
        F.min(F.when(usable, F.col("received_at"))).alias("first"), F.max("received_at").alias("latest"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overdue(batch, days).write.mode("overwrite").parquet(f"{job.updates}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = state.writeStream.outputMode("complete").option("checkpointLocation", job.checkpoint).foreachBatch(write)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_alarms(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The alarms after the newest batch."""
    lists = read_updates(spark, job.updates)
    if lists is None:
        return spark.createDataFrame([], ALARMS)
    newest = max(int(f.rsplit("batch=", 1)[1].split("/", 1)[0]) for f in lists.inputFiles())
    return spark.read.schema(ALARMS).parquet(f"{job.updates}/batch={newest}")


def missing_release_alarm(spark: SparkSession, data_dir: str, days: int = DAYS_ALLOWED, job_dir: str | None = None) -> DataFrame:
    """Streaming monitor: zone-months whose value came late or not at all, with the arrival if there was one.

    A later call with the same ``job_dir`` resumes from its checkpoint.
    """
    job = StreamJob(job_dir or workspace(spark, "release-alarms"))
    release_alarm_stream(spark, job=job, days=days, **feed_source(spark, data_dir))
    return current_alarms(spark, job)
