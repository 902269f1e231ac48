"""Delimited text sources.

``csv_scan`` reads a headed CSV file with lower-cased column names.
``wide_csv_scan`` reads a wide file whose headers are not identifiers (dates,
numbers): such columns are renamed ``v<position>`` (1-based), and the original
header is kept in the column's metadata under ``header``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Headed, quoted CSV; explicit schema when given, else inferred; names lower-cased."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.toDF(*[c.lower() for c in df.columns])


def wide_csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV scan where non-identifier headers become ``v<position>``, original header kept as metadata."""
    df = csv_scan(spark, path, schema)
    cols = []
    for pos, name in enumerate(df.columns, start=1):
        if _IDENT.match(name):
            cols.append(F.col(f"`{name}`"))
        else:
            cols.append(F.col(f"`{name}`").alias(f"v{pos}", metadata={"header": name}))
    return df.select(*cols)
