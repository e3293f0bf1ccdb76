"""Representing each cluster by a typical period.

``cells`` is the dense clustering view (dataset, series, period_idx, step, x) and ``assignment`` maps
(dataset, period_idx) to a cluster.  All representations are aggregations keyed by (dataset, cluster,
series, step) or windows keyed by (dataset, cluster, series), whose size is bounded by members x steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CENTRE_KEY = ["dataset", "cluster", "series", "step"]


def _members(cells: DataFrame, assignment: DataFrame) -> DataFrame:
    return cells.join(assignment.select("dataset", "period_idx", "cluster"), ["dataset", "period_idx"])


def represent_mean(cells: DataFrame, assignment: DataFrame) -> DataFrame:
    """Mean x per (dataset, cluster, series, step)."""
    return _members(cells, assignment).groupBy(*CENTRE_KEY).agg(F.avg("x").alias("value"))


def represent_period(cells: DataFrame, centres: DataFrame, centre_col: str) -> DataFrame:
    """Profile of a chosen member per cluster (medoid, maxoid): (dataset, cluster, series, step, value)."""
    chosen = centres.select("dataset", "cluster", F.col(centre_col).alias("period_idx"))
    return cells.join(chosen, ["dataset", "period_idx"]).select(*CENTRE_KEY, F.col("x").alias("value"))


def represent_minmaxmean(cells: DataFrame, assignment: DataFrame, rules: DataFrame) -> DataFrame:
    """Min, max or mean per step, chosen per series by ``rules`` (dataset, series, rule); mean by default."""
    agg = _members(cells, assignment).groupBy(*CENTRE_KEY).agg(
        F.min("x").alias("_mn"), F.max("x").alias("_mx"), F.avg("x").alias("_av")
    )
    out = agg.join(rules, ["dataset", "series"], "left")
    value = F.when(F.col("rule") == "max", F.col("_mx")).when(F.col("rule") == "min", F.col("_mn")).otherwise(
        F.col("_av")
    )
    return out.select(*CENTRE_KEY, value.alias("value"))


def _bin_means(members: DataFrame, steps: int) -> DataFrame:
    """Sorted member values of each (dataset, cluster, series) cut into ``steps`` equal bins: (.., r, b)."""
    sizes = members.groupBy("dataset", "cluster").agg(F.countDistinct("period_idx").alias("n"))
    w = Window.partitionBy("dataset", "cluster", "series").orderBy("x", "period_idx", "step")
    ranked = members.join(sizes, ["dataset", "cluster"]).withColumn("_i", F.row_number().over(w) - 1)
    return ranked.groupBy("dataset", "cluster", "series", F.floor(F.col("_i") / F.col("n")).alias("r")).agg(
        F.avg("x").alias("b"), F.min("x").alias("bmin"), F.max("x").alias("bmax")
    )


def _step_ranks(members: DataFrame) -> DataFrame:
    means = members.groupBy(*CENTRE_KEY).agg(F.avg("x").alias("m"))
    w = Window.partitionBy("dataset", "cluster", "series").orderBy("m", "step")
    return means.withColumn("r", F.row_number().over(w) - 1)


def represent_distribution(cells: DataFrame, assignment: DataFrame, steps: int = 24,
                           pin_extremes: bool = False) -> DataFrame:
    """Distribution-preserving centre per (dataset, cluster, series).

    Member values sorted ascending and cut into ``steps`` bins of n (members) values; the step ranked r-th
    by the cluster's mean profile gets the r-th bin mean.  With ``pin_extremes`` the first and last bins
    take the cluster's true minimum and maximum instead.
    """
    members = _members(cells, assignment)
    bins = _bin_means(members, steps)
    ranks = _step_ranks(members)
    out = ranks.join(bins, ["dataset", "cluster", "series", "r"])
    value = F.col("b")
    if pin_extremes:
        value = F.when(F.col("r") == 0, F.col("bmin")).when(F.col("r") == steps - 1, F.col("bmax")).otherwise(value)
    return out.select(*CENTRE_KEY, value.alias("value"))


def represent_distribution_global(vectors: DataFrame, cells: DataFrame, assignment: DataFrame) -> DataFrame:
    """Distribution-preserving centres over the whole series.

    Per (dataset, series): cells (cluster, step) are ranked by the cluster mean at that step; walking the
    ranks, each cell takes the next slice of the ascending series values, as long as its cluster has
    members, and its value is that slice's mean.  The slices partition the series exactly.  A series' values are sorted as
    one array of its length, which the calendar bounds.
    """
    sizes = assignment.groupBy("dataset", "cluster").agg(F.count("*").cast("int").alias("n"))
    means = represent_mean(cells, assignment).join(sizes, ["dataset", "cluster"])
    run = Window.partitionBy("dataset", "series").orderBy("value", "cluster", "step").rowsBetween(Window.unboundedPreceding, 0)
    slots = means.withColumn("start", (F.sum("n").over(run) - F.col("n") + 1).cast("int"))
    slots = slots.groupBy("dataset", "series").agg(F.collect_list(F.struct("cluster", "step", "start", "n")).alias("slots"))
    ordered = vectors.groupBy("dataset", "series").agg(F.sort_array(F.flatten(F.collect_list("vec"))).alias("x"))
    mean = lambda s: F.aggregate(F.slice("x", s["start"], s["n"]), F.lit(0.0), lambda a, b: a + b) / s["n"]
    filled = F.transform("slots", lambda s: F.struct(s["cluster"].alias("cluster"), s["step"].alias("step"), mean(s).alias("value")))
    return ordered.join(slots, ["dataset", "series"]).select("dataset", "series", F.inline(filled)).select(*CENTRE_KEY, "value")


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    return assignment.groupBy("dataset", "cluster").agg(F.count("*").alias("size"))
