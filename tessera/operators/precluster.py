"""Ward clustering of very many periods: k-means groups first, then Ward on the groups' means.

A series is one row that holds all of its periods, so that a round of k-means finds the series' means where the row is read
and shuffles only distances: ``micro_clusters`` numbers for each period, summed over the series of a dataset that lie together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.distances import ROW_SCHEMA, sum_rows
from tessera.operators.linkage import ward
from tessera.session import stored


def _distances_to_means(m: int, between: bool):
    """Squared distances of each period, or with ``between`` of each group's mean, to the means of all groups.

    Groups without periods are infinitely far.
    """
    def task(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = lambda: pd.DataFrame({"dataset": name, "p": np.arange(len(total)), "d2": list(np.where(size > 0, total, np.inf))})
        name = total = None
        for pdf in batches:
            for dataset, profile, groups in zip(pdf["dataset"], pdf["profile"], pdf["groups"]):
                if dataset != name:
                    if name is not None:
                        yield rows()
                    member = (np.asarray(groups) == np.arange(m)[:, None]).astype(float)
                    name, size = dataset, member.sum(axis=1)
                    total = np.zeros((m if between else len(groups), m))
                x = np.asarray(profile).reshape(len(groups), -1)
                means = member @ x / np.maximum(size, 1)[:, None]
                difference = (means if between else x)[:, None] - means
                total += np.einsum("ijk,ijk->ij", difference, difference)
        if name is not None:
            yield rows()
    return task


def micro_groups(series: DataFrame, m: int) -> DataFrame:
    """(dataset, groups): the k-means group of each period, in order; rounds go on for datasets whose periods still move.

    ``series`` (dataset, profile) hold all periods of a series.  Evenly spaced periods are the first means.
    """
    n, state = F.col("n"), F.xxhash64("groups")
    seeds = F.transform(F.sequence(F.lit(0), F.lit(m - 1)), lambda i: F.floor(i * n / m))
    first = F.transform(F.sequence(F.lit(0).cast("bigint"), n - 1), lambda p: (F.array_position(seeds, p) - 1).cast("int"))
    found = stored(series.groupBy("dataset").agg(F.max("n").alias("n")).select(
        "dataset", first.alias("groups"), F.array().cast("array<bigint>").alias("seen"), F.lit(True).alias("moves")), "micro-groups")
    while not (moving := found.filter("moves")).isEmpty():
        near = sum_rows(series.join(moving.select("dataset", "groups"), "dataset").select("dataset", "profile", "groups").mapInPandas(
            _distances_to_means(m, False), ROW_SCHEMA)).select("dataset", "p", (F.array_position("d2", F.array_min("d2")) - 1).cast("int").alias("group"))
        groups = near.groupBy("dataset").agg(F.array_sort(F.collect_list(F.struct("p", "group"))).getField("group").alias("groups"))
        moved = groups.join(moving.select("dataset", "seen"), "dataset").select(
            "dataset", "groups", F.concat("seen", F.array(state)).alias("seen"), (~F.array_contains("seen", state)).alias("moves"))
        found = stored(moved.unionByName(found.filter("not moves")), "micro-groups")
    return found.select("dataset", "groups")


def precluster_ward(vectors: DataFrame, k: int, m: int) -> DataFrame:
    """(dataset, period_idx, cluster) of profiles (dataset, series, period_idx, vec), numbered by earliest member."""
    whole = vectors.filter("series is not null").groupBy("dataset", "series").agg(F.array_sort(F.collect_list(F.struct("period_idx", "vec"))).alias("periods"))
    series = stored(whole.select("dataset", "series", F.size("periods").cast("bigint").alias("n"), F.flatten(F.col("periods.vec")).alias("profile")).repartitionByRange(
        "dataset", "series").sortWithinPartitions("dataset"), "whole-series")
    groups = micro_groups(series, m)

    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        of = np.asarray(pdf["groups"].iloc[0])
        ids, first, size = np.unique(of, return_index=True, return_counts=True)
        order = np.argsort(first)
        matrix = np.stack(pdf.sort_values("p")["d2"].to_numpy())[np.ix_(ids[order], ids[order])]
        label = np.zeros(m, np.int32)
        label[ids[order]] = ward(matrix, k, sizes=size[order].astype(float))
        return pd.DataFrame({"dataset": pdf["dataset"].iloc[0], "period_idx": np.arange(len(of)), "cluster": label[of]})

    between = sum_rows(series.join(groups, "dataset").select("dataset", "profile", "groups").mapInPandas(_distances_to_means(m, True), ROW_SCHEMA))
    return between.join(groups, "dataset").groupBy("dataset").applyInPandas(task, "dataset string, period_idx long, cluster int")
