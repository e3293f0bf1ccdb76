"""Operators over the tables of many planning databases (a "table set": one DataFrame per table, ``db`` column).

Selections are small tables (one row per representative season); the database tables are large.  Joins
against a selection are equi-joins on the season label, so Spark can broadcast the selection side when
its measured size is small, and shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.labels import day_label, season_bounds

#: Marker season standing for "no season" in equi-joins that must keep NULL-season rows.
NO_SEASON = "\u0000"


def latest_element(meta: DataFrame, element: str) -> Column:
    return F.max_by(F.when(F.col("element") == element, F.col("value")),
                    F.when(F.col("element") == element, F.col("row_id")))


def dialects(meta: DataFrame, dbs: DataFrame) -> DataFrame:
    """(db, major, minor, dialect) for every db in ``dbs``.

    No metadata rows: ``legacy``; version (3, 0): ``3.0``; (3, 1): ``3.1``; anything else: ``skip``.
    When a version element repeats, the row with the highest ``row_id`` counts.
    """
    versions = meta.groupBy("db").agg(
        latest_element(meta, "DB_MAJOR").cast("bigint").alias("major"),
        latest_element(meta, "DB_MINOR").cast("bigint").alias("minor"),
        F.lit(True).alias("_has_meta"),
    )
    out = dbs.select("db").distinct().join(versions, "db", "left")
    dialect = (
        F.when(F.col("_has_meta").isNull(), F.lit("legacy"))
        .when((F.col("major") == 3) & (F.col("minor") == 0), F.lit("3.0"))
        .when((F.col("major") == 3) & (F.col("minor") == 1), F.lit("3.1"))
        .otherwise(F.lit("skip"))
    )
    return out.select("db", "major", "minor", dialect.alias("dialect"))


def all_dbs(*tables: DataFrame) -> DataFrame:
    out = tables[0].select("db")
    for t in tables[1:]:
        out = out.unionByName(t.select("db"))
    return out.distinct()


def selection_kinds(selection: DataFrame) -> DataFrame:
    """(selection_id, multi_day): a selection is multi-day when any of its seasons is a day range."""
    return selection.groupBy("selection_id").agg(F.max(F.col("season").contains("-")).alias("multi_day"))


def single_day(selection: DataFrame) -> DataFrame:
    kinds = selection_kinds(selection).filter(~F.col("multi_day")).select("selection_id")
    return selection.join(kinds, "selection_id", "left_semi")


def multi_day(selection: DataFrame) -> DataFrame:
    kinds = selection_kinds(selection).filter(F.col("multi_day")).select("selection_id")
    return selection.join(kinds, "selection_id", "left_semi")


def expand_days(selection: DataFrame) -> DataFrame:
    """Selection seasons expanded to their days: (selection_id, season, day, day_season, offset, days)."""
    first, last = season_bounds(F.col("season"))
    return selection.select(
        "*", first.alias("_a"), last.alias("_b")
    ).filter(F.col("_a").isNotNull() & (F.col("_b") >= F.col("_a"))).select(
        *selection.columns, F.explode(F.sequence(F.col("_a"), F.col("_b"))).alias("day"),
        (F.col("_b") - F.col("_a") + 1).alias("days"), F.col("_a").alias("first_day"),
    ).withColumn("day_season", day_label(F.col("day"))).withColumn("offset", F.col("day") - F.col("first_day"))


def season_filter(table: DataFrame, selection: DataFrame, keep_null: bool = False) -> DataFrame:
    """Rows of ``table`` whose season is selected, once per selection, with ``selection_id`` in front.

    Single-day seasons match by exact label; a range season ``Da-Db`` matches every day label in it.
    ``keep_null`` keeps rows without a season under every selection (the older dialects' delete rule).
    """
    days = expand_days(selection).select("selection_id", F.col("day_season").alias("_key"))
    exact = selection.filter(~F.col("season").contains("-")).select("selection_id", F.col("season").alias("_key"))
    keys = exact.unionByName(days.join(multi_day(selection).select("selection_id").distinct(), "selection_id",
                                       "left_semi")).distinct()
    if keep_null:
        keys = keys.unionByName(selection.select("selection_id", F.lit(NO_SEASON).alias("_key")).distinct())
        key_col = F.coalesce(F.col("season"), F.lit(NO_SEASON))
    else:
        key_col = F.col("season")
    return table.withColumn("_key", key_col).join(keys, "_key").drop("_key").select(
        "selection_id", *table.columns
    )


def keyed_upsert(table: DataFrame, key: list[str], order: str = "row_id") -> DataFrame:
    """``REPLACE INTO`` semantics: the last row (highest ``order``) per key wins; rows with a NULL key part
    are all kept."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    loose = table.filter(null_key)
    body = F.struct(*[F.col(c) for c in table.columns])
    keyed = table.filter(~null_key).groupBy(*key).agg(F.max_by(body, F.col(order)).alias("_w")).select("_w.*")
    return keyed.unionByName(loose)


def multiday_relabel(table: DataFrame, selection: DataFrame) -> DataFrame:
    """Daily rows relabelled into the range seasons of a multi-day selection.

    Day ``x`` of season ``Da-Db`` and hour ``h`` become season ``Da-Db`` and hour ``24 (x - a) + h``,
    three digits.  Rows outside every season are dropped.
    """
    from tessera.functions.labels import tod_hour, tod_label

    days = expand_days(multi_day(selection)).select(
        "selection_id", F.col("season").alias("new_season"), F.col("day_season").alias("season"), "offset", "days"
    )
    hour = tod_hour(F.col("tod"))
    return table.join(days, "season").select(
        "selection_id", *table.columns, "new_season",
        tod_label(F.col("offset") * 24 + hour, F.col("days") * 24).alias("new_tod"),
    )


def schema_conform(table: DataFrame, target: dict[str, str], renames: dict[str, str],
                   defaults: dict[str, object] | None = None) -> DataFrame:
    """Project ``table`` to ``target`` columns (name -> type), renaming old names and filling defaults."""
    defaults = defaults or {}
    df = table
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    cols = []
    for name, typ in target.items():
        if name in df.columns:
            c = F.col(name).cast(typ)
            if name in defaults:
                c = F.coalesce(c, F.lit(defaults[name]).cast(typ))
        else:
            c = F.lit(defaults.get(name)).cast(typ)
        cols.append(c.alias(name))
    return df.select(*cols)
