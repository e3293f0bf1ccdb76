"""Shared stages of the jobs: loading, cleaning and the clustering view of a folder of tables."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import ntz, year_start
from tessera.operators import cluster as C
from tessera.operators import periods as P
from tessera.operators.distances import pairs_of, period_distances
from tessera.session import stored
from tessera.sources.tables import read_table
from tessera.sources.weather import clean_points, current_points

#: Study year of the delivered readings, and the hours of one non-leap year.
STUDY_YEAR = 2018
YEAR_HOURS = 8760
#: Cluster count of the shipped reduction.
DEFAULT_K = 16


def points(spark: SparkSession, folder: str, hours: int | None = None, first: int = 0) -> DataFrame:
    """Clean points of ``weather_points`` in ``folder``.

    ``hours`` keeps as many hours from hour ``first`` of the study year on, by a plain range of ``ts`` that the scan can use
    to skip files.
    """
    return clean_points(_readings(spark, folder, hours, first), STUDY_YEAR)


def _readings(spark: SparkSession, folder: str, hours: int | None = None, first: int = 0) -> DataFrame:
    readings = read_table(spark, folder, "weather_points")
    if hours is not None:
        start = datetime.datetime.fromisoformat(year_start(STUDY_YEAR)) + datetime.timedelta(hours=first)
        readings = readings.filter((F.col("ts") >= ntz(start)) & (F.col("ts") < ntz(start + datetime.timedelta(hours=hours))))
    return readings


def whole_span(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points (dataset, series, variable, t, value) of all hours, merged and written once."""
    return stored(current_points(_readings(spark, folder), STUDY_YEAR), "clean-points")


@dataclass
class ClusterView:
    """Frames every clustering job starts from.  ``points``, ``vectors`` and ``distances`` are written tables; cells,
    periods, pairs and stats are read off them."""

    points: DataFrame  # clean points (dataset, series, variable, t, value)
    cells: DataFrame  # dense normalised cells (dataset, series, period_idx, step, t, x, is_pad)
    vectors: DataFrame  # (dataset, series, period_idx, vec, n_real)
    periods: DataFrame  # (dataset, n_periods)
    distances: DataFrame  # (dataset, p, d2): distances of p to all periods after it
    pairs: DataFrame  # (dataset, p, q, d2), p < q
    stats: DataFrame  # (dataset, series, lo, hi)


def cluster_view(spark: SparkSession, folder: str, horizon: int | None = YEAR_HOURS, steps: int = 24,
                 sort_within_series: bool = False) -> ClusterView:
    """Profiles and period distances of every dataset in ``folder``."""
    return view_of(current_points(_readings(spark, folder, horizon), STUDY_YEAR), horizon, steps, sort_within_series)


def view_of(pts: DataFrame, horizon: int | None = YEAR_HOURS, steps: int = 24, sort_within_series: bool = False,
            series_weights: DataFrame | None = None, period_sums: bool = False) -> ClusterView:
    """Profiles and period distances of every dataset of clean points ``pts``.

    ``horizon`` fixes the hours used (a year by default); ``None`` uses each dataset's full span, padding
    the last period from the head.  Three options change the distances alone: ``sort_within_series`` compares the
    sorted values of each period, ``series_weights`` (dataset, series, w) scale a series' share, and ``period_sums``
    adds each series' sum over the period as a further feature.

    Readings are merged once and profiles built once; both are written, and everything else starts from them.
    """
    pts = stored(pts.select(*[c for c in ("dataset", "series", "variable", "t", "value") if c in pts.columns]), "clean-points")
    vectors = stored(P.period_profiles(pts, horizon, steps), "period-profiles")
    used = pts.filter(F.col("t") >= 0)
    stats = P.minmax_stats(used if horizon is None else used.filter(F.col("t") < horizon))
    periods = vectors.groupBy("dataset").agg((F.max("period_idx") + 1).alias("n_periods"))
    features = vectors
    if sort_within_series:
        features = features.withColumn("vec", F.sort_array("vec", asc=False))
    if period_sums:
        features = features.withColumn("vec", F.concat("vec", F.array(F.aggregate("vec", F.lit(0.0), lambda a, b: a + b))))
    if series_weights is not None:
        features = features.join(series_weights, ["dataset", "series"], "left").withColumn(
            "vec", F.transform("vec", lambda v: v * F.coalesce(F.col("w"), F.lit(1.0)))
        ).drop("w")
    distances = stored(period_distances(features, periods), "period-distances")
    return ClusterView(pts, P.cells_of(vectors, steps), vectors, periods, distances, pairs_of(distances), stats)


def ward_assignment(view: ClusterView, k: int = DEFAULT_K) -> DataFrame:
    """Ward clusters, written so that Spark knows how small they are and need not shuffle what it joins with them."""
    return stored(C.cluster_hierarchical(view.distances, k), "ward-clusters")
