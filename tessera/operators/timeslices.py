"""Time tables of a reduced model: season weights, segment fractions, season and hour lists, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.labels import day_label, season_bounds, tod_label


def weight_normalise(selection: DataFrame) -> DataFrame:
    """share = weight / sum of the selection's weights."""
    total = selection.groupBy("selection_id").agg(F.sum("weight").alias("_tot"))
    return selection.join(total, "selection_id").withColumn("share", F.col("weight") / F.col("_tot")).drop("_tot")


def multiday_disaggregate(selection: DataFrame) -> DataFrame:
    """Range seasons split into single days sharing the season's share evenly; repeats summed."""
    shares = weight_normalise(selection)
    first, last = season_bounds(F.col("season"))
    days = shares.select("selection_id", "share", first.alias("a"), last.alias("b")).filter(F.col("a").isNotNull())
    per_day = days.select(
        "selection_id", (F.col("share") / (F.col("b") - F.col("a") + 1)).alias("share"),
        F.explode(F.sequence(F.col("a"), F.col("b"))).alias("day"),
    )
    return per_day.groupBy("selection_id", day_label(F.col("day")).alias("season")).agg(F.sum("share").alias("share"))


def hours_column(hours: int = 24):
    """An array column of the time-of-day labels of one season."""
    return F.transform(F.sequence(F.lit(1), F.lit(hours)), lambda h: tod_label(h, hours))


def segment_fractions(seasons: DataFrame, hours: int = 24) -> DataFrame:
    """segfrac = weight / (sum of the selection's weights x hours) for each season and hour.

    ``seasons``: (..., selection_id, season, weight) already combined with whatever else the rows repeat
    over (database, model year).  Adds ``tod`` and ``segfrac``.
    """
    total = seasons.select("selection_id", "season", "weight").dropDuplicates(["selection_id", "season"]).groupBy(
        "selection_id"
    ).agg(F.sum("weight").alias("_tot"))
    return seasons.join(total, "selection_id").select(
        "*", F.explode(hours_column(hours)).alias("tod")
    ).withColumn("segfrac", F.col("weight") / (F.col("_tot") * hours)).drop("_tot")


def sequence_runs(sequence: DataFrame) -> DataFrame:
    """Run-length encoding of each selection's day sequence: (selection_id, seas_seq, season, num_days).

    Runs are numbered 0.. in position order and labelled ``S`` + the number zero-padded to the digits of
    the run count.  The window is per selection, bounded by the days of a year.
    """
    w = Window.partitionBy("selection_id").orderBy("position")
    starts = sequence.withColumn(
        "_new", F.when(F.lag("season").over(w).eqNullSafe(F.col("season")), F.lit(0)).otherwise(F.lit(1))
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    runs = starts.groupBy("selection_id", "_run").agg(
        F.first("season").alias("season"), F.count("*").alias("num_days")
    )
    counts = runs.groupBy("selection_id").agg(F.count("*").alias("_n"))
    digits = F.length(F.col("_n").cast("string"))
    label = F.concat(F.lit("S"), F.lpad(F.col("_run").cast("string"), digits, "0"))
    return runs.join(counts, "selection_id").select("selection_id", label.alias("seas_seq"), "season", "num_days")


def period_labels(positions: DataFrame, days_per_period: int | str, day_to_index: int = -1) -> DataFrame:
    """Season and first/last hour labels of representative periods at ``position``.

    day = position x days per period - day_to_index; ``Dnnn`` for one day, ``Da-Db`` for several.
    """
    dpp = F.lit(days_per_period) if isinstance(days_per_period, int) else F.col(days_per_period)
    day = F.col("position") * dpp - F.lit(day_to_index)
    season = F.when(dpp == 1, day_label(day)).otherwise(
        F.concat(day_label(day), F.lit("-"), day_label(day + dpp - 1))
    )
    hours = dpp * 24
    return positions.select(
        "*", season.alias("season_label"), tod_label(F.lit(1), hours).alias("tod_first"),
        tod_label(hours, hours).alias("tod_last"),
    )
