"""Cutting series into periods and building period profiles.

A period is a block of ``steps`` consecutive hours (one day by default).  A dataset's profile of period ``p``
is the vector of normalised values over its series (sorted by name) and steps; profiles are compared by
Euclidean distance when clustering.  Profiles are kept long, one ``array<double>`` of ``steps`` values per
(dataset, series, period), so no row ever holds a whole dataset and the work spreads over series.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

SERIES_KEY = ["dataset", "series"]


def dataset_horizon(points: DataFrame, horizon: int | None = None) -> DataFrame:
    """(dataset, n): number of hours per dataset, fixed or the largest ``t`` + 1."""
    if horizon is not None:
        return points.select("dataset").distinct().withColumn("n", F.lit(int(horizon)).cast("bigint"))
    return points.groupBy("dataset").agg((F.max("t") + 1).cast("bigint").alias("n"))


def minmax_stats(points: DataFrame) -> DataFrame:
    """(dataset, series, lo, hi) over non-null values."""
    return points.groupBy(*SERIES_KEY).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def minmax_x(value, lo, hi):
    """(value - lo) / (hi - lo); 0 for a constant series; NULL for a NULL value."""
    return F.when(value.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (value - lo) / (hi - lo)
    )


def normalised_cells(points: DataFrame, horizon: int | None = None, steps: int = 24) -> DataFrame:
    """Min-max normalised points cut into periods, with padding from the head of the series.

    ``points``: clean points (dataset, series, t, value).  Only ``0 <= t < n`` is used, where ``n`` is the
    fixed ``horizon`` or the dataset's largest ``t`` + 1.  Statistics use those hours only.  When ``n`` is
    not a multiple of ``steps``, the last period is completed with the values at ``t - n`` (the head).

    Columns: dataset, series, t, period_idx, step, x (NULL when missing), is_pad, n.
    """
    n = dataset_horizon(points.filter(F.col("t") >= 0), horizon)
    pts = points.filter(F.col("t") >= 0).join(n, "dataset").filter(F.col("t") < F.col("n"))
    stats = minmax_stats(pts)
    pts = pts.join(stats, SERIES_KEY).select(
        *SERIES_KEY, "t", "n", minmax_x(F.col("value"), F.col("lo"), F.col("hi")).alias("x")
    )
    padded_len = F.ceil(F.col("n") / steps) * steps
    pad = pts.filter(F.col("t") < padded_len - F.col("n")).select(
        *SERIES_KEY, (F.col("t") + F.col("n")).alias("t"), "n", "x"
    ).withColumn("is_pad", F.lit(True))
    cells = pts.withColumn("is_pad", F.lit(False)).unionByName(pad)
    return cells.select(
        *SERIES_KEY, "t", F.floor(F.col("t") / steps).alias("period_idx"),
        F.pmod(F.col("t"), F.lit(steps)).cast("int").alias("step"), "x", "is_pad", "n",
    )


def period_vectors(cells: DataFrame, steps: int = 24, value: str = "x") -> DataFrame:
    """(dataset, series, period_idx, vec, n_real): one array of ``steps`` values per series and period, and how many of
    them are no padding; gaps are 0."""
    entries = F.map_from_entries(F.collect_list(F.struct(F.col("step"), F.col(value))))
    return (
        cells.groupBy("dataset", "series", "period_idx")
        .agg(entries.alias("_m"), F.count_if(~F.col("is_pad")).cast("int").alias("n_real"))
        .select(
            "dataset", "series", "period_idx",
            F.transform(F.sequence(F.lit(0), F.lit(steps - 1)), lambda s: F.coalesce(F.col("_m")[s], F.lit(0.0)))
            .alias("vec"), "n_real",
        )
    )


PROFILE_SCHEMA = "dataset string, series string, period_idx bigint, vec array<double>, n_real int"


def _series_profiles(readings: pa.Table, steps: int) -> pa.Table:
    """One series' (dataset, series, t, value, n) as rows of PROFILE_SCHEMA."""
    n = readings["n"][0].as_py()
    periods = -(-n // steps)
    t, value = readings["t"].to_numpy(), readings["value"].to_numpy()
    hours = np.full(periods * steps, np.nan)
    np.fmax.at(hours, t, value)
    head = min(n, len(hours) - n)
    hours[n:n + head] = hours[:head]
    lo, hi = np.fmin.reduce(value), np.fmax.reduce(value)
    x = np.zeros(len(hours)) if not hi > lo else np.where(np.isnan(hours), 0.0, (hours - lo) / (hi - lo))
    numbers = np.arange(periods)
    repeated = [pa.repeat(readings[c][0], periods) for c in SERIES_KEY]
    vec = pa.ListArray.from_arrays(pa.array(np.arange(periods + 1) * steps, pa.int32()), pa.array(x))
    return pa.table([*repeated, pa.array(numbers), vec, pa.array(np.minimum(steps, n - numbers * steps), pa.int32())],
                    ["dataset", "series", "period_idx", "vec", "n_real"])


def period_profiles(points: DataFrame, horizon: int | None = None, steps: int = 24) -> DataFrame:
    """The same rows as ``period_vectors(dense_cells(points, horizon, steps), steps)``, cut from one series at a time.

    Hours are neither joined nor laid out one by one, and a series' periods stay side by side, so that what is summed over
    them is summed before it is shuffled.
    """
    points = points.filter(F.col("t") >= 0).select(*SERIES_KEY, "t", "value")
    if horizon is None:
        points = points.join(stored(dataset_horizon(points), "dataset-hours"), "dataset")
    else:
        points = points.filter(F.col("t") < horizon).withColumn("n", F.lit(horizon).cast("bigint"))

    def task(readings: pa.Table) -> pa.Table:
        return _series_profiles(readings, steps)

    return points.groupBy(*SERIES_KEY).applyInArrow(task, PROFILE_SCHEMA)


def cells_of(vectors: DataFrame, steps: int = 24) -> DataFrame:
    """The cells that ``period_vectors`` was given by ``dense_cells``; padding stands at a period's end."""
    return vectors.select("dataset", "series", "period_idx", "n_real", F.posexplode("vec").alias("step", "x")).select(
        "dataset", "series", "period_idx", "step", (F.col("period_idx") * steps + F.col("step")).alias("t"), "x",
        (F.col("step") >= F.col("n_real")).alias("is_pad"),
    )


def period_counts(cells: DataFrame, steps: int = 24) -> DataFrame:
    """(dataset, n_periods) = ceil(n / steps)."""
    return cells.select("dataset", "n").distinct().select(
        "dataset", F.ceil(F.col("n") / steps).cast("bigint").alias("n_periods")
    )


def dense_cells(points: DataFrame, horizon: int | None = None, steps: int = 24) -> DataFrame:
    """Every (dataset, series, t < 24 N) cell, missing or NULL hours as x = 0 (the clustering view).

    Columns: dataset, series, period_idx, step, t, x, is_pad.
    """
    cells = normalised_cells(points, horizon, steps)
    grid = (
        cells.select("dataset", "series", "n").distinct()
        .select(
            "dataset", "series", "n",
            F.explode(F.sequence(F.lit(0).cast("bigint"), (F.ceil(F.col("n") / steps) * steps - 1).cast("bigint")))
            .alias("t"),
        )
    )
    return grid.join(cells.select("dataset", "series", "t", "x", "is_pad"), ["dataset", "series", "t"], "left").select(
        "dataset", "series", F.floor(F.col("t") / steps).alias("period_idx"),
        F.pmod(F.col("t"), F.lit(steps)).cast("int").alias("step"), "t",
        F.coalesce(F.col("x"), F.lit(0.0)).alias("x"),
        F.coalesce(F.col("is_pad"), F.col("t") >= F.col("n")).alias("is_pad"),
    )


def period_unstack(points: DataFrame, steps: int = 24) -> DataFrame:
    """Raw values cut into periods; the last period is padded with values from the head.

    Per dataset ``n`` = largest ``t`` + 1, missing hours are NULL.  Columns: dataset, series, period_idx,
    step, value, is_pad.
    """
    pts = points.filter(F.col("t") >= 0)
    n = dataset_horizon(pts)
    series = pts.select("dataset", "series").distinct().join(n, "dataset")
    grid = series.select(
        "dataset", "series", "n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), (F.ceil(F.col("n") / steps) * steps - 1).cast("bigint")))
        .alias("t"),
    ).withColumn("src_t", F.when(F.col("t") >= F.col("n"), F.col("t") - F.col("n")).otherwise(F.col("t")))
    vals = pts.select("dataset", "series", F.col("t").alias("src_t"), "value")
    return grid.join(vals, ["dataset", "series", "src_t"], "left").select(
        "dataset", "series", F.floor(F.col("t") / steps).alias("period_idx"),
        F.pmod(F.col("t"), F.lit(steps)).cast("int").alias("step"), "value",
        (F.col("t") >= F.col("n")).alias("is_pad"),
    )


def period_sum_features(vectors: DataFrame, periods: DataFrame, steps: int = 24) -> DataFrame:
    """Each period's profile (series by name, then step) followed by each series' period sum.

    ``vectors``: (dataset, series, period_idx, vec); ``periods``: (dataset, period_idx) to emit.  A series
    without values in a period contributes zeros.  One output row holds series x (steps + 1) values.
    """
    series = vectors.select("dataset", "series").distinct()
    full = (
        periods.join(series, "dataset")
        .join(vectors, ["dataset", "series", "period_idx"], "left")
        .withColumn("vec", F.coalesce(F.col("vec"), F.array_repeat(F.lit(0.0), F.lit(steps))))
    )
    per = full.groupBy("dataset", "period_idx").agg(
        F.array_sort(F.collect_list(F.struct(F.col("series"), F.col("vec")))).alias("_s")
    )
    return per.select(
        "dataset", "period_idx",
        F.concat(
            F.flatten(F.transform("_s", lambda e: e["vec"])),
            F.transform("_s", lambda e: F.aggregate(e["vec"], F.lit(0.0), lambda a, b: a + b)),
        ).alias("vec"),
    )
