"""Reweighting demand distributions (the share of annual demand in each season and hour).

Groups are (db, region[, period], demand_name) with one row per (season, tod): bounded by the hours of a
year, never by the number of databases, so windows over a group are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_V3_1 = ["db", "region", "period", "demand_name"]
GROUP_OLDER = ["db", "region", "demand_name"]
#: Share of a group below which the smallest values are cut (the shipped threshold).
TAIL_THETA = 0.01


def distribution_weighting(shares: DataFrame, factor) -> DataFrame:
    """``weighted = dsd * factor`` (a column expression over the joined selection and dialect)."""
    return shares.withColumn("weighted", F.col("dsd") * factor)


def flatline_fill(df: DataFrame, group: list[str], value: str = "dsd") -> DataFrame:
    """A group summing to 0 gets ``1 / rows`` on every row.  Adds ``filled``."""
    w = Window.partitionBy(*group)
    total = F.sum(value).over(w)
    filled = total == 0
    return df.withColumn("filled", filled).withColumn(
        value, F.when(F.col("filled"), F.lit(1.0) / F.count(F.lit(1)).over(w)).otherwise(F.col(value))
    )


def tail_threshold(df: DataFrame, group: list[str], theta: float = TAIL_THETA, value: str = "dsd",
                   order: str = "row_id") -> DataFrame:
    """Zero the smallest values of each group whose running share, row by row, stays strictly below theta.

    ``cut`` is the largest value whose running share is below theta; values strictly below it become 0,
    so ``cut`` and its ties survive.  Groups summing to 0 are left alone.  Adds ``cut``.
    """
    w_all = Window.partitionBy(*group)
    w_run = Window.partitionBy(*group).orderBy(F.col(value), F.col(order)).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(value).over(w_all)
    share = F.sum(value).over(w_run) / total
    df = df.withColumn("_share", F.when(total != 0, share))
    df = df.withColumn("cut", F.max(F.when(F.col("_share") < theta, F.col(value))).over(w_all))
    return df.withColumn(
        value, F.when(F.col("cut").isNotNull() & (F.col(value) < F.col("cut")), F.lit(0.0)).otherwise(F.col(value))
    ).drop("_share")


def distribution_renormalise(df: DataFrame, group: list[str], value: str = "dsd") -> DataFrame:
    """Scale each group to sum to 1 (NULL when the sum is 0).  Adds ``total``."""
    w = Window.partitionBy(*group)
    return df.withColumn("total", F.sum(value).over(w)).withColumn(value, F.try_divide(F.col(value), F.col("total")))


def group_totals(shares: DataFrame, group: list[str], value: str = "dsd") -> DataFrame:
    return shares.groupBy(*group).agg(F.sum(value).alias("total"))


def demand_preservation(demand: DataFrame, totals: DataFrame, keys: list[str], mode: str = "hourly") -> DataFrame:
    """Annual demand times its distribution group's total in ``hourly`` mode; unmatched rows unchanged.

    ``totals``: (keys..., demand_name, total); matched on ``commodity = demand_name``.
    """
    t = totals.withColumnRenamed("demand_name", "commodity").withColumn("_m", F.lit(True))
    j = demand.join(t, keys + ["commodity"], "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    factor = F.coalesce(F.col("total"), F.lit(1.0)) if mode == "hourly" else F.lit(1.0)
    return j.withColumn("demand_out", F.when(matched, F.col("demand") * factor).otherwise(F.col("demand"))).withColumn(
        "matched", matched
    ).drop("_m")
