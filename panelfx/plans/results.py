"""Result tables built from driver-side records (bounded by models and terms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelfx.sources.literal import small_table

_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def schema_of(ddl: str) -> T.StructType:
    """``"name type, name type"`` -> StructType (types as in Spark SQL)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[typ.strip()], True))
    return T.StructType(fields)


def records_frame(spark: SparkSession, records: list[dict], ddl: str) -> DataFrame:
    schema = schema_of(ddl)
    names = schema.fieldNames()
    return small_table(spark, [{n: r.get(n) for n in names} for r in records], schema)


COEF_DDL = ("term string, estimate double, std_err double, t_stat double, p_value double, ci_low double, "
            "ci_high double, n_obs bigint, n_clusters bigint")
