"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps types stable across files and lets the
Parquet scan prune columns and push filters.  Timestamps are naive (``timestamp_ntz``) so the session zone
never shifts them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "weather_points": _schema(
        ("obs_id", L), ("dataset", S), ("series", S), ("zone", S), ("variable", S), ("ts", TS), ("value", D),
        ("received_at", TS), ("source_file", S),
    ),
    "day_selection": _schema(("selection_id", L), ("season", S), ("weight", D)),
    "day_sequence": _schema(("selection_id", L), ("position", L), ("season", S)),
    "model_meta": _schema(("row_id", L), ("db", S), ("element", S), ("value", D), ("notes", S)),
    "demand_shares": _schema(
        ("row_id", L), ("db", S), ("region", S), ("period", L), ("season", S), ("tod", S), ("demand_name", S),
        ("dsd", D), ("notes", S),
    ),
    "demand_totals": _schema(
        ("row_id", L), ("db", S), ("region", S), ("period", L), ("commodity", S), ("demand", D), ("units", S),
        ("notes", S),
    ),
    "capacity_factors": _schema(
        ("row_id", L), ("db", S), ("region", S), ("period", L), ("season", S), ("tod", S), ("tech", S),
        ("factor", D),
    ),
    "seasonal_limits": _schema(
        ("row_id", L), ("db", S), ("region", S), ("period", L), ("season", S), ("tech", S), ("kind", S),
        ("act", D),
    ),
    "model_techs": _schema(
        ("row_id", L), ("db", S), ("tech", S), ("sector", S), ("flag", S), ("description", S), ("reference", S),
    ),
}

#: Readings over several weather years have the columns of the delivered ones.
SCHEMAS["weather_history"] = SCHEMAS["weather_points"]

#: Tables of the planning databases, keyed by ``db``.
DATABASE_TABLES = ("model_meta", "demand_shares", "demand_totals", "capacity_factors", "seasonal_limits",
                   "model_techs")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema.

    Parquet files written with another physical type for a column are cast to the declared one, so a file
    that stores ``ts`` as an instant still yields a naive timestamp.
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(folder, name))
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}
