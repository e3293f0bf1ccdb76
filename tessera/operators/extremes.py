"""Extreme periods and their integration into a clustering.

A pick names a period that must be represented on its own: a forced day, or the period holding a series'
peak or lowest value or mean.  Picks are merged in priority order, dropping repeats, and then either added
as clusters of their own, turned into new centres that attract closer periods, or written into the centre
of the cluster that holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.cluster import period_list
from tessera.operators.distances import symmetric_pairs
from tessera.session import stored

KEY = ["dataset", "series"]
KINDS = ("peak_max", "peak_min", "mean_max", "mean_min")


def peak_periods(points: DataFrame, horizon: int | None, steps: int = 24) -> DataFrame:
    """Per series the period of the largest and of the smallest value (earliest hour on ties)."""
    pts = points.filter(F.col("value").isNotNull() & (F.col("t") >= 0))
    if horizon is not None:
        pts = pts.filter(F.col("t") < horizon)
    return pts.groupBy(*KEY).agg(
        F.max_by(F.struct("t", "value"), F.struct(F.col("value"), -F.col("t"))).alias("_mx"),
        F.min_by(F.struct("t", "value"), F.struct(F.col("value"), F.col("t"))).alias("_mn"),
    ).select(
        *KEY, F.floor(F.col("_mx.t") / steps).alias("max_period"), F.col("_mx.value").alias("max_value"),
        F.floor(F.col("_mn.t") / steps).alias("min_period"), F.col("_mn.value").alias("min_value"),
    )


def mean_periods(points: DataFrame, horizon: int | None, steps: int = 24) -> DataFrame:
    """Per series the period with the highest and the lowest mean (lowest period on ties)."""
    pts = points.filter(F.col("value").isNotNull() & (F.col("t") >= 0))
    if horizon is not None:
        pts = pts.filter(F.col("t") < horizon)
    daily = pts.groupBy(*KEY, F.floor(F.col("t") / steps).alias("p")).agg(F.avg("value").alias("m"))
    return daily.groupBy(*KEY).agg(
        F.max_by(F.struct("p", "m"), F.struct(F.col("m"), -F.col("p"))).alias("_mx"),
        F.min_by(F.struct("p", "m"), F.struct(F.col("m"), F.col("p"))).alias("_mn"),
    ).select(
        *KEY, F.col("_mx.p").alias("max_period"), F.col("_mx.m").alias("max_mean"),
        F.col("_mn.p").alias("min_period"), F.col("_mn.m").alias("min_mean"),
    )


def pick_list(peaks: DataFrame, means: DataFrame | None, forced: DataFrame | None,
              kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Candidate picks (dataset, order_key, period_idx, kind, series) before dropping repeats.

    Order: forced days first (in their given order), then series by name, kinds in the order given.
    """
    parts = []
    kind_cols = {"peak_max": (peaks, "max_period"), "peak_min": (peaks, "min_period")}
    if means is not None:
        kind_cols.update({"mean_max": (means, "max_period"), "mean_min": (means, "min_period")})
    for rank, kind in enumerate(kinds):
        src, col = kind_cols[kind]
        parts.append(src.select(
            "dataset", F.struct(F.lit(1), F.col("series"), F.lit(rank).cast("bigint")).alias("order_key"),
            F.col(col).cast("bigint").alias("period_idx"), F.lit(kind).alias("kind"), "series",
        ))
    if forced is not None:
        parts.append(forced.select(
            "dataset", F.struct(F.lit(0), F.lit("").alias("series"), F.col("rank").cast("bigint")).alias("order_key"),
            F.col("period_idx").cast("bigint"), F.lit("forced").alias("kind"),
            F.lit(None).cast("string").alias("series"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_picks(candidates: DataFrame) -> DataFrame:
    """Walk the candidates in order and keep the first pick of each period; number survivors 0..

    Returns (dataset, priority, period_idx, kind, series).
    """
    firsts = candidates.groupBy("dataset", "period_idx").agg(
        F.min_by(F.struct("order_key", "kind", "series"), F.col("order_key")).alias("_f")
    ).select("dataset", "period_idx", F.col("_f.order_key").alias("order_key"), F.col("_f.kind").alias("kind"),
             F.col("_f.series").alias("series"))
    w = Window.partitionBy("dataset").orderBy("order_key")
    return firsts.select(
        "dataset", (F.row_number().over(w) - 1).cast("int").alias("priority"), "period_idx", "kind", "series"
    )


def drop_centre_equal(picks: DataFrame, pairs: DataFrame, centres: DataFrame) -> DataFrame:
    """Drop picks whose profile equals a centre's profile by value (zero distance, or the centre itself).

    ``centres``: (dataset, cluster, centre_period).
    """
    cp = centres.select("dataset", F.col("centre_period").alias("c"))
    same_pq = pairs.filter(F.col("d2") == 0)
    eq = (
        same_pq.select("dataset", F.col("p").alias("period_idx"), F.col("q").alias("c"))
        .unionByName(same_pq.select("dataset", F.col("q").alias("period_idx"), F.col("p").alias("c")))
        .join(cp, ["dataset", "c"]).select("dataset", "period_idx")
        .unionByName(cp.select("dataset", F.col("c").alias("period_idx")))
        .distinct()
    )
    return picks.join(eq, ["dataset", "period_idx"], "left_anti")


def number_extremes(picks: DataFrame, k: DataFrame) -> DataFrame:
    """Give surviving picks cluster ids k, k+1, ... in priority order.  ``k``: (dataset, k)."""
    w = Window.partitionBy("dataset").orderBy("priority")
    return picks.join(k, "dataset").withColumn(
        "cluster", (F.col("k") + F.row_number().over(w) - 1).cast("int")
    ).drop("k")


def extreme_append(assignment: DataFrame, extremes: DataFrame) -> DataFrame:
    """Each extreme becomes a cluster holding only itself.  Adds ``is_extreme``."""
    ex = extremes.select("dataset", "period_idx", F.col("cluster").alias("_xc"))
    return assignment.join(ex, ["dataset", "period_idx"], "left").select(
        "dataset", "period_idx", F.coalesce(F.col("_xc"), F.col("cluster")).alias("cluster"),
        F.col("_xc").isNotNull().alias("is_extreme"),
    )


def extreme_new_centre(assignment: DataFrame, extremes: DataFrame, pairs: DataFrame,
                       centres: DataFrame) -> DataFrame:
    """Extremes become centres; a period moves when its squared distance to an extreme is strictly below
    that to its original centre; the last qualifying extreme (highest priority number) wins."""
    base = assignment.join(centres.select("dataset", "cluster", "centre_period"), ["dataset", "cluster"], "left")
    centre = lambda period: F.get("list", F.col(period).cast("int"))["is"]
    to_centre = pairs.join(period_list(base, "centre_period"), "dataset").filter((centre("p") == F.col("q")) | (centre("q") == F.col("p"))).select("dataset", F.explode(F.array(
        F.when(centre("p") == F.col("q"), F.struct(F.col("p").alias("period_idx"), F.col("q").alias("centre_period"))),
        F.when(centre("q") == F.col("p"), F.struct(F.col("q").alias("period_idx"), F.col("p").alias("centre_period"))))).alias("of"), F.col("d2").alias("d_own"))
    own = base.join(
        to_centre.filter("of is not null").select("dataset", "of.*", "d_own"), ["dataset", "period_idx", "centre_period"], "left",
    ).withColumn(
        "d_own", F.when(F.col("period_idx") == F.col("centre_period"), F.lit(0.0)).otherwise(F.col("d_own"))
    )
    extremes = stored(extremes, "extreme-periods")
    ex = extremes.select("dataset", F.col("period_idx").alias("q"), "priority", F.col("cluster").alias("xc"))
    cand = (
        symmetric_pairs(pairs).join(ex, ["dataset", "q"]).select("dataset", F.col("p").alias("period_idx"), "priority", "xc", "d2")
        .join(own.select("dataset", "period_idx", "d_own"), ["dataset", "period_idx"])
        .filter(F.col("d2") < F.col("d_own"))
        .groupBy("dataset", "period_idx").agg(F.max_by("xc", "priority").alias("moved"))
    )
    is_ex = extremes.select("dataset", "period_idx", F.col("cluster").alias("_xc"))
    return (
        assignment.join(is_ex, ["dataset", "period_idx"], "left")
        .join(cand, ["dataset", "period_idx"], "left")
        .select(
            "dataset", "period_idx",
            F.coalesce(F.col("_xc"), F.col("moved"), F.col("cluster")).cast("int").alias("cluster"),
            F.col("_xc").isNotNull().alias("is_extreme"),
        )
    )


def extreme_replace_centre(centres: DataFrame, assignment: DataFrame, extremes: DataFrame,
                           cells: DataFrame) -> DataFrame:
    """Overwrite only the triggering series of the centre of the cluster that holds each extreme period.

    ``centres``: (dataset, cluster, series, step, value); ``cells``: (dataset, series, period_idx, step, x).
    Later picks overwrite earlier ones.  Forced picks (no series) write their first series by name.
    """
    first_series = cells.groupBy("dataset").agg(F.min("series").alias("_fs"))
    ex = (
        extremes.join(first_series, "dataset")
        .select("dataset", "priority", "period_idx", F.coalesce(F.col("series"), F.col("_fs")).alias("series"))
        .join(assignment.select("dataset", "period_idx", "cluster"), ["dataset", "period_idx"])
    )
    repl = (
        ex.join(cells.select("dataset", "series", "period_idx", "step", "x"), ["dataset", "series", "period_idx"])
        .groupBy("dataset", "cluster", "series", "step").agg(F.max_by("x", "priority").alias("_x"))
    )
    return centres.join(repl, ["dataset", "cluster", "series", "step"], "left").select(
        "dataset", "cluster", "series", "step", F.coalesce(F.col("_x"), F.col("value")).alias("value"),
        F.col("_x").isNotNull().alias("replaced"),
    )


def max_mean_block(points: DataFrame, days: int, period_hours: int = 24, horizon: int = 8760,
                   true_argmax: bool = False) -> DataFrame:
    """Per series, the non-overlapping block of ``days`` whole periods with the largest positive mean.

    By default the block mean leaves out the block's last hour and block 0 wins when no mean is positive,
    as the shipped feature selection does; ``true_argmax`` uses every hour and the plain arg-max.
    Returns (dataset, series, block, period_idx) for each period of the winning block.
    """
    blen = days * period_hours
    n_blocks = horizon // blen
    pts = points.filter(F.col("value").isNotNull() & (F.col("t") >= 0) & (F.col("t") < n_blocks * blen))
    b = F.floor(F.col("t") / blen)
    if not true_argmax:
        pts = pts.filter(F.col("t") - b * blen < blen - 1)
    means = pts.groupBy(*KEY, b.alias("block")).agg(F.avg("value").alias("m"))
    if not true_argmax:
        means = means.filter(F.col("m") > 0)
    best = means.groupBy(*KEY).agg(F.max_by("block", F.struct(F.col("m"), -F.col("block"))).alias("block"))
    every = points.select(*KEY).distinct()
    win = every.join(best, KEY, "left").withColumn("block", F.coalesce(F.col("block"), F.lit(0)).cast("bigint"))
    return win.select(
        *KEY, "block",
        F.explode(F.sequence(F.col("block") * days, F.col("block") * days + days - 1)).alias("period_idx"),
    )
