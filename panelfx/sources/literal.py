"""Small driver-built tables that ride inside the query plan.

Fitted coefficients, period effects and parameters are computed on the Spark
driver and joined back to rows.  Shipping them as one JSON literal keeps the
plan JVM-side (no Python worker, no RDD) and makes the table's size visible at
the call site, where it is bounded by the number of models, terms or periods.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _clean(v):
    if isinstance(v, float) and not math.isfinite(v):
        return None
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _clean(v.item())
    return v


def small_table(spark: SparkSession, rows: list[dict] | list[tuple], schema: T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (dicts or tuples in schema order) with ``schema``."""
    names = schema.fieldNames()
    recs = [{n: _clean(v) for n, v in (r.items() if isinstance(r, dict) else zip(names, r))} for r in rows]
    payload = json.dumps(recs, allow_nan=False)
    arr = F.from_json(F.lit(payload), T.ArrayType(schema))
    return spark.range(1).select(F.inline(arr)).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Largest table shipped as a literal inside the plan; larger ones go through Arrow.
MAX_LITERAL_ROWS = 20_000


def driver_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A driver-computed table: a plan literal when small, else an Arrow-backed DataFrame."""
    if len(rows) <= MAX_LITERAL_ROWS:
        return small_table(spark, rows, schema)
    import pandas as pd

    return spark.createDataFrame(pd.DataFrame(rows, columns=schema.fieldNames()), schema)
