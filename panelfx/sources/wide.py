"""The wide monthly value table: id columns plus one DOUBLE column per month.

Month columns are named ``m_YYYY_MM``; the month is taken from the name, never
from the column's position.  The table is read with an explicit schema built
from those names, so a column of the wrong type fails the read instead of
silently changing the panel.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelfx.functions.dates import month_index_of
from panelfx.sources.tables import table_path

MONTH_COLUMN = re.compile(r"^m_(\d{4})_(\d{2})$")

# Identifier columns of the wide value table and their types.
WIDE_ID_FIELDS = [
    T.StructField("zone_id", T.LongType(), False),
    T.StructField("size_rank", T.IntegerType(), True),
    T.StructField("postal_code", T.StringType(), True),
    T.StructField("zone_type", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("metro", T.StringType(), True),
    T.StructField("county_name", T.StringType(), True),
]


def month_columns(columns: list[str]) -> list[tuple[str, int, dt.date]]:
    """``(column, month index, first day)`` for every month-named column, in month order."""
    out = []
    for c in columns:
        m = MONTH_COLUMN.match(c)
        if m:
            year, month = int(m.group(1)), int(m.group(2))
            if not 1 <= month <= 12:
                raise ValueError(f"column {c!r} names no month")
            out.append((c, month_index_of(year, month), dt.date(year, month, 1)))
    out.sort(key=lambda r: r[1])
    return out


def wide_schema(columns: list[str]) -> T.StructType:
    """Explicit schema: the id fields, then a nullable DOUBLE per month column."""
    months = month_columns(columns)
    return T.StructType(list(WIDE_ID_FIELDS) + [T.StructField(c, T.DoubleType(), True) for c, _, _ in months])


def read_wide_values(spark: SparkSession, data_dir: str, name: str = "zone_values_wide") -> tuple[DataFrame, list[tuple[str, int, dt.date]]]:
    """Read the wide table with an explicit schema derived from its month-named columns.

    Only the file footer is consulted for the column names; the read itself uses the
    declared schema, so Catalyst can prune every month column a job does not use.
    """
    path = table_path(data_dir, name)
    names = spark.read.parquet(path).columns
    schema = wide_schema(names)
    return spark.read.schema(schema).parquet(path), month_columns(names)
