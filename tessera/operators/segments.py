"""Segmenting typical periods: merging adjacent steps into fewer segments with durations.

Per (dataset, cluster) the squared distances between the steps of the typical period (summed over series)
form a steps x steps matrix, computed by Spark from one row per series.  Adjacent Ward merging on that small
matrix runs in one pandas task per typical period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.linkage import ward_adjacent

SEG_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("cluster", T.IntegerType()),
    T.StructField("step", T.IntegerType()), T.StructField("segment", T.IntegerType()),
])


def step_distances(centres: DataFrame) -> DataFrame:
    """(dataset, cluster, i, j, d2) for steps i < j of each typical period."""
    days = centres.groupBy("dataset", "series", "cluster").agg(F.collect_list(F.struct("step", "value")).alias("day"))
    first = days.select("dataset", "cluster", "day", F.explode("day").alias("a"))
    pairs = first.select("dataset", "cluster", "a", F.explode("day").alias("b")).filter("a.step < b.step")
    return pairs.groupBy("dataset", "cluster", F.col("a.step").alias("i"), F.col("b.step").alias("j")).agg(
        F.sum((F.col("a.value") - F.col("b.value")) ** 2).alias("d2"))


def step_segments_of(centres: DataFrame, n_segments: int) -> DataFrame:
    """(dataset, cluster, step, segment): segments numbered 0.. in time order."""
    steps = centres.groupBy("dataset", "cluster").agg(F.max("step").alias("_last"))
    pairs = step_distances(centres).join(steps, ["dataset", "cluster"])

    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["_last"].iloc[0]) + 1
        m = np.zeros((n, n))
        i = pdf["i"].to_numpy(dtype=np.int64)
        j = pdf["j"].to_numpy(dtype=np.int64)
        m[i, j] = pdf["d2"].to_numpy(dtype=float)
        m[j, i] = m[i, j]
        labels = ward_adjacent(m, n_segments)
        return pd.DataFrame({"dataset": pdf["dataset"].iloc[0], "cluster": np.int32(pdf["cluster"].iloc[0]),
                             "step": np.arange(n, dtype=np.int32), "segment": labels.astype(np.int32)})

    return pairs.groupBy("dataset", "cluster").applyInPandas(task, SEG_SCHEMA)


def segment_periods(centres: DataFrame, n_segments: int = 10) -> DataFrame:
    """(dataset, cluster, segment, start_step, duration, series, value): mean value per segment."""
    seg = step_segments_of(centres, n_segments)
    joined = centres.join(seg, ["dataset", "cluster", "step"])
    bounds = seg.groupBy("dataset", "cluster", "segment").agg(
        F.min("step").alias("start_step"), F.count("*").cast("int").alias("duration")
    )
    vals = joined.groupBy("dataset", "cluster", "segment", "series").agg(F.avg("value").alias("value"))
    return vals.join(bounds, ["dataset", "cluster", "segment"]).select(
        "dataset", "cluster", "segment", "start_step", "duration", "series", "value"
    )


def step_segments(segments: DataFrame) -> DataFrame:
    """(dataset, cluster, step, segment) from a segments frame."""
    return segments.select("dataset", "cluster", "segment", "start_step", "duration").distinct().select(
        "dataset", "cluster", "segment",
        F.explode(F.sequence(F.col("start_step"), F.col("start_step") + F.col("duration") - 1)).alias("step"),
    )
