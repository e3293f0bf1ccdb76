"""Pairwise squared distances between the periods of each dataset.

The distance between two periods sums over series and steps, so it is computed as a sum of per-series
parts.  Series are hashed into buckets of about ``series_per_bucket`` series per dataset; one pandas task
per (dataset, bucket) turns its bucket's period vectors into the partial N x N matrix, and a Spark
aggregation adds the parts.  A dataset with very many series is therefore spread
over many tasks; only the final N x N matrix (N = periods, bounded by the calendar) is per dataset.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("p", T.LongType()),
    T.StructField("d2", T.ArrayType(T.DoubleType())),
])


def _bucket_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    n = int(pdf["n_periods"].iloc[0])
    dataset = pdf["dataset"].iloc[0]
    acc = np.zeros((n, n))
    for _, grp in pdf.groupby("series", sort=False):
        steps = len(grp["vec"].iloc[0])
        x = np.zeros((n, steps))
        x[grp["period_idx"].to_numpy(dtype=np.int64)] = np.stack(grp["vec"].to_numpy())
        for lo in range(0, n, 64):
            diff = x[lo:lo + 64, None, :] - x[None, lo:, :]
            acc[lo:lo + 64, lo:] += np.einsum("ijk,ijk->ij", diff, diff)
    return pd.DataFrame({"dataset": dataset, "p": np.arange(n, dtype=np.int64), "d2": [acc[p, p + 1:] for p in range(n)]})


def sum_rows(partial: DataFrame) -> DataFrame:
    """(dataset, p, d2): the sum of all arrays ``d2``, of equal length, of each dataset and ``p``."""
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    parts = partial.groupBy("dataset", "p").agg(F.collect_list("d2").alias("parts"))
    total = F.aggregate(F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0)), add)
    return parts.select("dataset", "p", F.when(F.size("parts") == 1, F.get("parts", F.lit(0))).otherwise(total).alias("d2"))


def period_distances(vectors: DataFrame, periods: DataFrame, series_per_bucket: int = 32) -> DataFrame:
    """(dataset, p, d2): for every period p of a dataset, its distances to the periods after it, in order.

    ``vectors``: (dataset, series, period_idx, vec), missing (series, period) rows count as zero vectors.
    ``periods``: (dataset, n_periods).
    """
    per_ds = vectors.select("dataset", "series").distinct().groupBy("dataset").agg(F.count("*").alias("n_series"))
    buckets = per_ds.select("dataset", F.greatest(F.lit(1), F.ceil(F.col("n_series") / series_per_bucket)).alias("nb"))
    tagged = (
        vectors.join(buckets, "dataset")
        .join(periods, "dataset")
        .withColumn("bucket", F.pmod(F.xxhash64("series"), F.col("nb")))
        .filter(F.col("period_idx") < F.col("n_periods"))
        .select("dataset", "bucket", "series", "period_idx", "vec", "n_periods")
    )
    partial = tagged.groupBy("dataset", "bucket").applyInPandas(_bucket_partial, ROW_SCHEMA)
    return sum_rows(partial)


def pairs_of(distances: DataFrame) -> DataFrame:
    """(dataset, p, q, d2) for every pair p < q of a dataset's periods, read off ``period_distances``."""
    return distances.select("dataset", "p", F.posexplode("d2").alias("at", "d2")).select(
        "dataset", "p", (F.col("p") + F.col("at") + 1).alias("q"), "d2")


def symmetric_pairs(pairs: DataFrame) -> DataFrame:
    """Both orders of every pair plus the zero diagonal is not included: (dataset, p, q, d2) with p != q."""
    return pairs.unionByName(pairs.select("dataset", F.col("q").alias("p"), F.col("p").alias("q"), "d2"))


def matrix_of(pdf: pd.DataFrame) -> np.ndarray:
    """Dense symmetric N x N matrix from one dataset's rows of ``period_distances``."""
    m = np.zeros((len(pdf), len(pdf)))
    for p, d2 in zip(pdf["p"], pdf["d2"]):
        m[p, p + 1:] = m[p + 1:, p] = d2
    return m
