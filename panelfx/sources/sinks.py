"""Stored tables.

``save_table`` overwrites a typed Parquet table and hands back a DataFrame that
reads it, which also cuts the lineage of whatever produced it.
``save_bucketed`` stores a table bucketed (and sorted) by a key so that later
joins, windows and aggregations on that key need no shuffle.
``PartitionedTable`` is a stored table that can be changed safely: a change writes
only the partitions it touches, into new folders, and then commits by adding one
small file that names the folder of every partition.  Readers follow the newest
commit, so a write that stops half-way leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    return (reader if partition_by else reader.schema(df.schema)).parquet(path)


def save_bucketed(df: DataFrame, path: str, key: str, buckets: int, sort_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` bucketed by ``key`` under ``path``, one file per bucket.

    Rows are dealt to their buckets first, so the number of files does not depend
    on the number of tasks.  The catalog entry that Spark needs for writing buckets
    is dropped again; the files stay.
    """
    name = "panelfx_" + re.sub(r"\W", "_", uuid.uuid4().hex[:16])
    dealt = df.repartition(buckets, key)
    writer = dealt.write.mode("overwrite").option("path", path).bucketBy(buckets, key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.format("parquet").saveAsTable(name)
    stored = df.sparkSession.table(name)
    df.sparkSession.sql(f"DROP TABLE {name}")
    return stored


class PartitionedTable:
    """A stored table partitioned by one column, changed partition by partition."""

    COMMITS = "version int, part string, folder string"

    def __init__(self, spark: SparkSession, path: str, by: str):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by

    def _folders(self) -> tuple[int, dict[str, str]]:
        """Newest version and the folder of each of its partitions; version 0 if there is no table."""
        try:
            commits = self.spark.read.schema(self.COMMITS).parquet(f"{self.path}/commits")
            newest = commits.where(F.col("version") == commits.agg(F.max("version")).first()[0]).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = []
        return (newest[0].version if newest else 0), {r.part: r.folder for r in newest if r.part is not None}

    def exists(self) -> bool:
        return self._folders()[0] > 0

    def read(self, schema: StructType) -> DataFrame:
        """All rows of the newest version."""
        folders = sorted(set(self._folders()[1].values()))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())

    def replace(self, rows: DataFrame) -> int:
        """Commit ``rows`` as the new content of every partition they fall in; returns the version."""
        version, folders = self._folders()
        new = f"{self.path}/data/{uuid.uuid4().hex}"
        part = F.coalesce(F.col(self.by).cast("string"), F.lit("null"))
        parted = rows.withColumn("_part", part).repartition("_part")
        parted.write.partitionBy("_part").parquet(new)
        names = [r[0] for r in self.spark.read.schema(parted.schema).parquet(new).select("_part").distinct().collect()]
        folders |= {name: f"{new}/_part={name}" for name in names}
        commit = [(version + 1, name, folder) for name, folder in sorted(folders.items())] or [(version + 1, None, None)]
        self.spark.createDataFrame(commit, self.COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return version + 1
