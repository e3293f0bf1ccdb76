"""Clustering the periods of every dataset.

Each method reads the rows of ``period_distances`` and runs one pandas task per dataset over that
dataset's N x N matrix (N = number of periods, bounded by the calendar).  The
matrix never grows with the number of series or readings, which stay distributed.  ``cluster_averaging``
and ``cluster_predefined`` need no distances at all and are plain column expressions and joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import linkage
from tessera.operators.distances import matrix_of
from tessera.session import stored

ASSIGN_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("period_idx", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("centre_period", T.LongType()),
])


def _run(distances: DataFrame, solve) -> DataFrame:
    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        labels, centres = solve(matrix_of(pdf))
        centre_of = np.full(n, -1, dtype=np.int64) if centres is None else np.asarray(centres)[labels]
        return pd.DataFrame({
            "dataset": pdf["dataset"].iloc[0], "period_idx": np.arange(n, dtype=np.int64),
            "cluster": labels.astype(np.int32), "centre_period": centre_of.astype(np.int64),
        })

    out = distances.groupBy("dataset").applyInPandas(task, ASSIGN_SCHEMA)
    return out


def cluster_hierarchical(distances: DataFrame, k: int = 16) -> DataFrame:
    """Ward clustering; (dataset, period_idx, cluster) numbered by earliest member."""
    return _run(distances, lambda d2: (linkage.ward(d2, k), None)).drop("centre_period")


def cluster_adjacent(distances: DataFrame, k: int = 16) -> DataFrame:
    """Ward clustering restricted to neighbours in time; every cluster is a run of periods."""
    return _run(distances, lambda d2: (linkage.ward_adjacent(d2, k), None)).drop("centre_period")


def cluster_kmeans(distances: DataFrame, k: int = 16, restarts: int = 10, seed: int = 0) -> DataFrame:
    """k-means (best of seeded restarts), numbered by earliest member."""
    return _run(distances, lambda d2: (linkage.kmeans(d2, k, restarts, seed), None)).drop("centre_period")


def cluster_kmedoids(distances: DataFrame, k: int = 16) -> DataFrame:
    """k-medoids at a swap-local optimum: (dataset, period_idx, cluster, medoid)."""
    def solve(d2):
        labels, meds = linkage.pam(d2, k)
        return labels, meds
    out = _run(distances, solve)
    return out.withColumnRenamed("centre_period", "medoid")


def cluster_kmaxoids(distances: DataFrame, k: int = 16, seed: int = 0) -> DataFrame:
    """k-maxoids: (dataset, period_idx, cluster, maxoid)."""
    out = _run(distances, lambda d2: linkage.kmaxoids(d2, k, seed))
    return out.withColumnRenamed("centre_period", "maxoid")


def cluster_sweep(distances: DataFrame, counts: list[int]) -> DataFrame:
    """Ward labels for several cluster counts from one merge tree: (dataset, k, period_idx, cluster)."""
    schema = T.StructType([
        T.StructField("dataset", T.StringType()), T.StructField("k", T.IntegerType()),
        T.StructField("period_idx", T.LongType()), T.StructField("cluster", T.IntegerType()),
    ])

    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        n = len(pdf)
        cuts = linkage.merge_tree_cuts(matrix_of(pdf), counts)
        frames = [pd.DataFrame({"dataset": pdf["dataset"].iloc[0], "k": np.int32(c),
                                "period_idx": np.arange(n, dtype=np.int64), "cluster": lab.astype(np.int32)})
                  for c, lab in cuts.items()]
        return pd.concat(frames, ignore_index=True)

    return distances.groupBy("dataset").applyInPandas(task, schema)


def cluster_averaging(periods: DataFrame, k: int = 16) -> DataFrame:
    """k consecutive blocks of floor(N/k) periods, the remainder joining the last block."""
    kk = F.least(F.lit(k), F.col("n_periods"))
    size = F.floor(F.col("n_periods") / kk)
    return periods.select(
        "dataset", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_periods") - 1)).alias("period_idx"),
        kk.alias("_k"), size.alias("_size"),
    ).select(
        "dataset", "period_idx", F.least(F.floor(F.col("period_idx") / F.col("_size")), F.col("_k") - 1)
        .cast("int").alias("cluster"),
    )


def period_list(table: DataFrame, column: str, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """(by, list): for each period, by its number, ``column`` as ``is`` and the number of its rows as ``n``.

    These are a few values per dataset, written so that Spark knows their size.
    """
    once = table.groupBy(*by, "period_idx").agg(F.min(column).alias("is"), F.count("*").alias("n"))
    values = once.groupBy(*by).agg(F.max("period_idx").alias("last"), F.map_from_entries(F.collect_list(F.struct("period_idx", F.struct("is", "n")))).alias("of"))
    return stored(values.select(*by, F.transform(F.sequence(F.lit(0).cast("bigint"), "last"), lambda i: F.col("of")[i]).alias("list")), "period-lists")


def sums_within(pairs: DataFrame, assignment: DataFrame, distance: Column, column: str = "cluster", by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """(by, period_idx, s): summed ``distance`` of each period to the others of its group; none for a period alone.

    Pairs are looked up in a list of each dataset's groups where they are read; only sums are shuffled.
    """
    group = lambda period: F.get("list", F.col(period).cast("int"))
    same = pairs.join(period_list(assignment, column, by), "dataset").filter(group("p")["is"] == group("q")["is"])
    return same.select(*by, F.explode(F.array("p", "q")).alias("period_idx"), (distance * group("p")["n"] * group("q")["n"]).alias("d")).groupBy(*by, "period_idx").agg(F.sum("d").alias("s"))


def euclidean() -> Column:
    return F.sqrt(F.greatest("d2", F.lit(0.0)))


def medoids(pairs: DataFrame, assignment: DataFrame) -> DataFrame:
    """(dataset, cluster, medoid, size): member with least summed Euclidean distance to its fellow members.

    Lowest period on ties.  Singletons are their own medoid.
    """
    within = sums_within(pairs, assignment, euclidean())
    members = assignment.join(within, ["dataset", "period_idx"], "left")
    members = members.withColumn("s", F.coalesce(F.col("s"), F.lit(0.0)))
    return members.groupBy("dataset", "cluster").agg(
        F.min_by(F.col("period_idx"), F.struct(F.col("s"), F.col("period_idx"))).alias("medoid"),
        F.count("*").alias("size"),
    )


def maxoids(pairs: DataFrame, assignment: DataFrame) -> DataFrame:
    """(dataset, cluster, maxoid): member with the greatest summed distance to all periods; lowest on ties."""
    total = pairs.select("dataset", F.explode(F.array("p", "q")).alias("period_idx"), euclidean().alias("d")).groupBy(
        "dataset", "period_idx").agg(F.sum("d").alias("s"))
    members = assignment.join(total, ["dataset", "period_idx"], "left").withColumn(
        "s", F.coalesce(F.col("s"), F.lit(0.0))
    )
    return members.groupBy("dataset", "cluster").agg(
        F.max_by(F.col("period_idx"), F.struct(F.col("s"), -F.col("period_idx"))).alias("maxoid")
    )


def cluster_predefined(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Reuse a given grouping: ``groups`` (dataset, group_key..., period_idx, season) -> medoid per group.

    Returns (dataset, selection_id, season, medoid_period, members).  Medoid = least summed distance to the
    group's members, lowest period on ties.
    """
    key = ("dataset", "selection_id")
    within = sums_within(pairs, groups, euclidean(), "season", key)
    members = groups.join(within, [*key, "period_idx"], "left").withColumn("s", F.coalesce(F.col("s"), F.lit(0.0)))
    return members.groupBy("dataset", "selection_id", "season").agg(
        F.min_by(F.col("period_idx"), F.struct(F.col("s"), F.col("period_idx"))).alias("medoid_period"),
        F.count("*").alias("members"),
    )


def nearest_to_mean(pairs: DataFrame, assignment: DataFrame) -> DataFrame:
    """(dataset, cluster, centre_period): the member nearest its cluster mean, from pair distances only.

    |x_p - mean|^2 = mean_q d2(p, q) - sum_{q,r} d2(q, r) / (2 n^2), over members q, r.
    """
    within = sums_within(pairs, assignment, F.col("d2")).select("dataset", F.col("period_idx").alias("p"), F.col("s").alias("s2"))
    sizes = assignment.groupBy("dataset", F.col("cluster").alias("cp")).agg(F.count("*").alias("n"))
    members = (
        assignment.select("dataset", F.col("cluster").alias("cp"), F.col("period_idx").alias("p"))
        .join(within, ["dataset", "p"], "left").join(sizes, ["dataset", "cp"])
        .withColumn("s2", F.coalesce(F.col("s2"), F.lit(0.0)))
    )
    tot = members.groupBy("dataset", "cp").agg(F.sum("s2").alias("tot"))
    members = members.join(tot, ["dataset", "cp"]).withColumn(
        "to_mean", F.col("s2") / F.col("n") - F.col("tot") / (2.0 * F.col("n") * F.col("n"))
    )
    return members.groupBy("dataset", F.col("cp").alias("cluster")).agg(
        F.min_by(F.col("p"), F.struct(F.col("to_mean"), F.col("p"))).alias("centre_period")
    )
