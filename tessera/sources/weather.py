"""Delivered hourly readings: cleaning, quarantine and merging into one current value per series and hour.

A delivery may repeat a row exactly, correct an earlier row (same dataset, series and hour, a new ``obs_id``
and a later ``received_at``) or arrive days late.  The current value of an hour is the row received last,
ties broken by the highest ``obs_id``.  The merge is a hash aggregation with ``max_by`` rather than a window,
so every task pre-aggregates its rows before the shuffle and repeated deliveries collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.time import hours_since, year_start

SERIES_KEY = ["dataset", "series"]
POINT_KEY = ["dataset", "series", "ts"]
#: Readings that one task merges at most, by average: they are sorted in memory.
READINGS_PER_TASK = 1_000_000


def nan_to_null(col: str = "value"):
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col))


def latest_per_key(df: DataFrame, key: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the payload of the row with the latest ``received_at``, ties to the highest ``obs_id``.

    Exact repeats carry the same ordering struct, so they count once.
    """
    order = F.struct(F.col("received_at"), F.col("obs_id"))
    body = F.struct(*[F.col(c) for c in payload])
    return (
        df.groupBy(*key)
        .agg(F.max_by(body, order).alias("_w"))
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload])
    )


def by_series(weather: DataFrame) -> DataFrame:
    """Readings dealt by series, over more tasks than usual where these would hold too many to sort in memory."""
    tasks = -(-weather.count() // READINGS_PER_TASK)
    usual = int(weather.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return weather.repartition(tasks, *SERIES_KEY) if tasks > usual else weather.repartition(*SERIES_KEY)


def current_points(weather: DataFrame, year: int = 2018) -> DataFrame:
    """(dataset, series, variable, t, value) of ``clean_points``; no other column is carried through the merge."""
    merged = latest_per_key(by_series(weather), POINT_KEY, ["variable", "value"])
    return merged.select(*SERIES_KEY, "variable", hours_since(F.col("ts"), year_start(year)).alias("t"), nan_to_null("value").alias("value"))


def clean_points(weather: DataFrame, year: int = 2018, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current value per (dataset, series, ts), NaN read as NULL, with ``t`` = whole hours since 1 January.

    Columns: dataset, series, variable, zone, ts, t, value, obs_id, received_at (+ ``extra``).  Readings are dealt by series,
    so that they need no other shuffle to be merged, and what is written from them holds a series in one place.
    """
    payload = ["variable", "zone", "value", "obs_id", "received_at", *extra]
    merged = latest_per_key(by_series(weather), POINT_KEY, payload)
    return merged.select(
        "dataset", "series", "variable", "zone", "ts",
        hours_since(F.col("ts"), year_start(year)).alias("t"),
        nan_to_null("value").alias("value"),
        "obs_id", "received_at", *extra,
    )


def quarantine_rule(value: str = "value", variable: str = "variable"):
    """True for a reading that must not enter the current-value table.

    NaN; negative for any variable but temperature; above 1 for cloud cover (a fraction).
    """
    v = F.col(value)
    rule = (
        F.isnan(v)
        | ((F.col(variable) != F.lit("temperature")) & (v < 0))
        | ((F.col(variable) == F.lit("cloud_cover")) & (v > 1))
    )
    return F.coalesce(rule, F.lit(False))


def split_quarantine(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with a reason)."""
    bad = quarantine_rule()
    quarantined = weather.filter(bad).withColumn(
        "reason",
        F.when(F.isnan("value"), F.lit("nan"))
        .when(F.col("variable") == "cloud_cover", F.lit("above_range"))
        .otherwise(F.lit("negative")),
    )
    return weather.filter(~bad), quarantined


def current_values(weather: DataFrame) -> DataFrame:
    """Merge good rows into one current value per (dataset, series, ts)."""
    good, _ = split_quarantine(weather)
    return latest_per_key(good, POINT_KEY, ["value", "obs_id", "received_at"]).select(
        "dataset", "series", "ts", nan_to_null("value").alias("value"), "obs_id", "received_at"
    )


def series_catalogue(points: DataFrame) -> DataFrame:
    """Distinct (dataset, series, variable, zone) of a set of points."""
    return points.groupBy("dataset", "series").agg(
        F.first("variable", ignorenulls=True).alias("variable"), F.first("zone", ignorenulls=True).alias("zone")
    )


CURRENT_COLUMNS = ["dataset", "series", "ts", "value", "obs_id", "received_at"]


def ingest_delivery(spark, path: str, root: str) -> None:
    """Merge one delivery file into the current-values table at ``root``; bad rows go to ``root/_quarantine``.

    The file is read with the declared schema.  The merge keeps, per (dataset, series, ts), the row received
    last (ties: highest ``obs_id``), so merging a delivery again, in any order or after a restart, leaves
    the table unchanged.  Each merge commits a new version of the table; nothing is deleted.
    """
    from tessera.sources import versioned
    from tessera.sources.tables import SCHEMAS

    raw = spark.read.schema(SCHEMAS["weather_points"]).parquet(path)
    good, bad = split_quarantine(raw)
    qroot = f"{root}/_quarantine"
    old_bad = versioned.read(spark, qroot)
    all_bad = bad if old_bad is None else old_bad.unionByName(bad)
    versioned.write(spark, all_bad.dropDuplicates(["obs_id", "received_at"]), qroot)
    fresh = good.select(*CURRENT_COLUMNS)
    old = versioned.read(spark, root)
    rows = fresh if old is None else old.select(*CURRENT_COLUMNS).unionByName(fresh)
    merged = latest_per_key(rows, POINT_KEY, ["value", "obs_id", "received_at"]).select(*CURRENT_COLUMNS)
    versioned.write(spark, merged, root)
