"""Named Parquet tables in a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one named table; with ``schema`` the files are read with that schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def input_state(spark: SparkSession, data_dir: str, names: list[str]) -> int:
    """A number that changes when a file of the named tables is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, name) for name in names]))
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return int(files.agg(F.sum(state)).first()[0] or 0)
