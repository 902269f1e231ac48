"""Structured Streaming jobs over the value feed.

Release rows are read as a file stream.  Every job keeps its offsets and state
in a checkpoint folder, so a stopped job restarts where it left off, and writes
each micro-batch with ``foreachBatch`` to a folder named by the batch id in
overwrite mode: a batch replayed after a failure replaces its own output
instead of adding to it, so nothing is lost or counted twice.

* ``latest_values_stream``: a stateful aggregation keyed by (zone, month) keeps
  the newest valid value and the set of releases seen; update mode emits only
  the keys a batch changed.  The current table is the last update per key.
  Invalid rows go to a quarantine sink.  No watermark: late rows are applied.
* ``arrival_counts_stream``: each batch is reduced to partial counts per
  (day, state, zone); the current table sums them and counts distinct zones.
* ``stream_panel``: the latest-values stream restricted to a study's zones and
  window, merged into the stored study panel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.functions.dates import month_index
from panelfx.functions.design import log_outcome
from panelfx.operators.joins import restrict_to_keys
from panelfx.plans.feed import is_valid
from panelfx.session import workspace
from panelfx.sources.sinks import PartitionedTable
from panelfx.sources.tables import table_path

FEED_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("vintage", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])


@dataclass
class StreamJob:
    """Folders of one streaming job: checkpoint, per-batch output and quarantine."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def updates(self) -> str:
        return f"{self.base}/updates"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/quarantine"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.base}/quarantine_checkpoint"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Release rows arriving as Parquet files in the folder ``source``.

    ``file_glob`` limits the stream to matching file names when the folder holds
    other files too.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def feed_source(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Where to stream the ``value_feed`` table from, whether it is a folder of files or a single file."""
    path = table_path(data_dir, "value_feed")
    name = path.rsplit("/", 1)[1]
    files = spark.read.schema(FEED_SCHEMA).parquet(path).inputFiles()
    if [f.rsplit("/", 1)[1] for f in files] == [name]:
        return {"source": data_dir, "file_glob": name}
    return {"source": path, "file_glob": None}


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .parquet(f"{path}/batch={batch_id}")
    return write


def _run(query_builder, available_now: bool):
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def latest_values_stream(spark: SparkSession, source: str, job: StreamJob, *, zones: DataFrame | None = None,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         file_glob: str | None = None):
    """Start (or resume) the newest-value-per-zone-month stream; returns the streaming queries.

    ``zones`` (a static frame with ``zone_id``) restricts the stream to those zones.
    """
    rows = feed_stream(spark, source, max_files_per_trigger, file_glob)
    if zones is not None:
        rows = restrict_to_keys(rows, zones, "zone_id")
    bad = rows.where(~is_valid() | F.col("value").isNull())
    qq = (bad.writeStream.format("parquet").option("path", job.quarantine)
          .option("checkpointLocation", job.quarantine_checkpoint).outputMode("append"))
    q_bad = _run(qq, available_now)
    agg = (rows.where(is_valid()).groupBy("zone_id", "period")
           .agg(F.max(F.struct("vintage", "received_at", "value")).alias("b"),
                F.collect_set("vintage").alias("vintages")))
    out = agg.select("zone_id", "period", F.col("b.value").alias("value"), F.col("b.vintage").alias("vintage"),
                     F.size("vintages").cast("int").alias("n_vintages"))
    qa = (out.writeStream.outputMode("update").option("checkpointLocation", job.checkpoint)
          .foreachBatch(_batch_writer(job.updates)))
    q_main = _run(qa, available_now)
    return q_main, q_bad


def read_updates(spark: SparkSession, path: str) -> DataFrame | None:
    """What a stream's batches have written; none if no batch has run yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    log = read_updates(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    cols = [c for c in schema.fieldNames() if c not in keys]
    best = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("b"))
    return best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in cols])


LATEST_SCHEMA = T.StructType([T.StructField("zone_id", T.LongType()), T.StructField("period", T.DateType()),
                              T.StructField("value", T.DoubleType()), T.StructField("vintage", T.DateType()),
                              T.StructField("n_vintages", T.IntegerType())])


def current_latest_values(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The stream's current table: the last update of every (zone, month)."""
    return _latest_per_key(spark, job.updates, ["zone_id", "period"], LATEST_SCHEMA)


def feed_latest_values(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Streaming job: newest valid value per zone and month as release rows arrive."""
    job = StreamJob(job_dir or workspace(spark, "latest-values"))
    latest_values_stream(spark, job=job, **feed_source(spark, data_dir))
    return current_latest_values(spark, job)


def utc_day(ts: str) -> "F.Column":
    """Calendar day (UTC) of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(F.col(ts)) / 86400).cast("int"))


def _arrival_partials(batch: DataFrame) -> DataFrame:
    """Partial counts of one micro-batch per (UTC day, state, zone)."""
    return (batch.groupBy(utc_day("received_at").alias("day"), "state", "zone_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("n_null")))


def arrival_counts_stream(spark: SparkSession, source: str, job: StreamJob, *, max_files_per_trigger: int | None = None,
                          available_now: bool = True, file_glob: str | None = None):
    """Start (or resume) the arrival monitor; each batch stores its partial counts."""
    rows = feed_stream(spark, source, max_files_per_trigger, file_glob)
    writer = _batch_writer(job.updates)

    def write(batch: DataFrame, batch_id: int) -> None:
        writer(_arrival_partials(batch), batch_id)

    return _run(rows.writeStream.option("checkpointLocation", job.checkpoint).foreachBatch(write), available_now)


def current_arrival_counts(spark: SparkSession, job: StreamJob) -> DataFrame:
    log = read_updates(spark, job.updates)
    if log is None:
        return spark.createDataFrame([], "day date, state string, n_rows bigint, n_null bigint, n_zones bigint")
    return log.groupBy("day", "state").agg(F.sum("n_rows").cast("long").alias("n_rows"),
                                           F.sum("n_null").cast("long").alias("n_null"),
                                           F.count_distinct("zone_id").cast("long").alias("n_zones"))


def feed_arrival_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Streaming monitor: rows, null values and distinct zones arriving per UTC day and state."""
    job = StreamJob(job_dir or workspace(spark, "arrivals"))
    arrival_counts_stream(spark, job=job, **feed_source(spark, data_dir))
    return current_arrival_counts(spark, job)


def panel_with_feed(panel: DataFrame, latest: DataFrame) -> DataFrame:
    """Study panel with values replaced by the feed's newest value where it has one."""
    upd = latest.select("zone_id", month_index("period").alias("t"), F.col("value").alias("_feed"))
    j = panel.join(upd, ["zone_id", "t"], "left")
    v = F.coalesce(F.col("_feed"), F.col("value"))
    return j.select("zone_id", "t", "grp", "ambiguous", v.alias("value"), log_outcome(v).alias("ln_value"))


def stream_panel(spark: SparkSession, data_dir: str, study: str = "metro_corridor", job_dir: str | None = None) -> DataFrame:
    """Keep the study panel's values current from arriving releases (restartable)."""
    from panelfx.plans.study import build_study_panel

    sp = build_study_panel(spark, data_dir, study)
    job = StreamJob(job_dir or workspace(spark, f"panel-stream-{sp.study.study_id}"))
    latest_values_stream(spark, job=job, zones=sp.panel.select("zone_id"), **feed_source(spark, data_dir))
    return upsert_panel(spark, f"{job.base}/panel", sp.panel, current_latest_values(spark, job))


PANEL_SCHEMA = T.StructType([T.StructField("zone_id", T.LongType()), T.StructField("t", T.IntegerType()),
                            T.StructField("grp", T.IntegerType()), T.StructField("ambiguous", T.IntegerType()),
                            T.StructField("value", T.DoubleType()), T.StructField("ln_value", T.DoubleType())])


def upsert_panel(spark: SparkSession, path: str, base: DataFrame, latest: DataFrame) -> DataFrame:
    """Bring the stored panel up to date with the stream's current values and return it.

    The first call stores the whole panel, later ones rewrite only the months in
    which a value has changed.
    """
    table = PartitionedTable(spark, path, by="t")
    now = panel_with_feed(base, latest)
    if table.exists():
        changed = now.exceptAll(table.read(PANEL_SCHEMA)).select("t").distinct()
        now = now.where(F.col("t").isin([r.t for r in changed.collect()]))
    table.replace(now)
    return table.read(PANEL_SCHEMA)


def feed_stream_panel(spark: SparkSession, data_dir: str, study: str = "metro_corridor", job_dir: str | None = None) -> DataFrame:
    """Streaming job keeping the study panel's values current from arriving releases.

    A later call with the same ``job_dir`` resumes from its checkpoint.
    """
    return stream_panel(spark, data_dir, study, job_dir)
