"""Planning databases rewritten for stored selections of representative days or weeks.

A rewritten database keeps only the selected seasons, reweights demand, gets new time tables and carries every other
table over unchanged.  Each job writes one complete copy per database and selection, named by database and number of
days, and returns rows read back from those copies.  Inputs are never touched.

Older databases (no metadata, or version 3.0) keep a week as one season of 168 hours.  Version 3.1 knows single days
only, so a week is split into its days, each with the week's whole weight.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.labels import tod_hour, tod_label
from tessera.operators import demand as DM
from tessera.operators import integrity as IG
from tessera.operators import tables as TB
from tessera.operators import timeslices as TSL
from tessera.session import fresh_folder, stored
from tessera.sources.tables import DATABASE_TABLES, read_table

#: Days of a year, to which the shares of 3.0 databases are scaled.
YEAR_DAYS = 365
OLDER = ("legacy", "3.0")
#: Columns that tell a copy apart; they become folders of the written tables.
COPY_KEY = ("selection_id", "copy")
#: The column that names what a row is about, and the one with its number.
NAME_AND_VALUE = {
    "capacity_factors": ("tech", "factor"), "demand_shares": ("demand_name", "dsd"), "demand_totals": ("commodity", "demand"),
    "seasonal_limits": ("tech", "act"), "model_meta": ("element", "value"), "model_techs": ("tech", None),
    "time_season": (None, "sequence"), "time_of_day": (None, "sequence"), "time_segment_fraction": (None, "segfrac"),
    "time_season_sequential": ("seas_seq", "num_days"), "orphans": ("tech", None),
}
#: Names of the time tables in each older dialect.
TIME_TABLES = {
    "legacy": {"time_season": "time_season", "time_of_day": "time_of_day", "time_segment_fraction": "SegFrac"},
    "3.0": {"time_season": "TimeSeason", "time_of_day": "TimeOfDay", "time_segment_fraction": "TimeSegmentFraction"},
}


def read_table_set(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every table of the planning databases that ``folder`` has."""
    found = {}
    for name in DATABASE_TABLES:
        try:
            found[name] = read_table(spark, folder, name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def selected_days(selection: DataFrame) -> DataFrame:
    """Each selected season's days: (selection_id, period, season, offset, span, weight, total).

    ``period`` is the selected season, ``season`` the day's own label, ``span`` the days of the period, ``total`` the
    summed weights of the selection's periods.
    """
    total = F.sum("weight").over(Window.partitionBy("selection_id")).alias("total")
    periods = selection.select("selection_id", "season", "weight", total)
    is_range = F.col("season").contains("-")
    single = periods.filter(~is_range).select(
        "selection_id", F.col("season").alias("period"), "season", F.lit(0).alias("offset"), F.lit(1).alias("span"), "weight", "total")
    weeks = TB.expand_days(periods.filter(is_range)).select(
        "selection_id", F.col("season").alias("period"), F.col("day_season").alias("season"), "offset", F.col("days").alias("span"),
        "weight", "total")
    return single.unionByName(weeks)


def _by_season(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of selected days, once per selection, with the columns of ``days``."""
    return table.join(days.withColumnRenamed("period", "new_season"), "season")


def rewrite_older(tables: dict[str, DataFrame], dbs: DataFrame, days: DataFrame) -> dict[str, DataFrame]:
    """Legacy and 3.0 databases (``dbs``: db, dialect) for every selection.

    Rows without a season stay as they are, outside all sums.  Demand shares sum to 1 per region and demand; 3.0
    databases scale annual demand by the share of the year's demand that the selection stands for.
    """
    ids = days.groupBy("selection_id").agg(F.max("span").alias("span"))
    own = {name: table.join(dbs, "db") for name, table in tables.items()}
    new_tod = F.when(F.col("span") > 1, tod_label(F.col("offset") * 24 + tod_hour(F.col("tod")), F.col("span") * 24)).otherwise(F.col("tod"))

    def with_unseasoned(name: str, rows: DataFrame) -> DataFrame:
        columns = ["selection_id", *tables[name].columns]
        loose = own[name].filter("season is null").crossJoin(ids)
        return rows.select(*columns).unionByName(loose.select(*columns))

    def relabelled(name: str) -> DataFrame:
        return _by_season(own[name], days).withColumns({"tod": new_tod, "season": F.col("new_season")})

    out = {name: table.drop("dialect").crossJoin(ids.select("selection_id")) for name, table in own.items()}
    if "capacity_factors" in tables:
        out["capacity_factors"] = with_unseasoned("capacity_factors", relabelled("capacity_factors"))
    if "seasonal_limits" in tables:
        limits = _by_season(own["seasonal_limits"], days).withColumn("single", F.when(F.col("span") == 1, F.col("row_id")))
        key = ["selection_id", "db", "region", "period", "tech", "kind", "new_season", "single"]
        summed = limits.groupBy(*key).agg(F.sum("act").alias("act"), F.min("row_id").alias("row_id"))
        out["seasonal_limits"] = with_unseasoned("seasonal_limits", summed.withColumnRenamed("new_season", "season"))
    if "demand_shares" in tables:
        weighted = relabelled("demand_shares").withColumn("dsd", F.col("dsd") * F.col("weight") / F.col("total")).drop("total")
        group = ["selection_id", *DM.GROUP_OLDER]
        sums = DM.group_totals(weighted, group)
        out["demand_shares"] = with_unseasoned("demand_shares", weighted.join(sums, group).withColumn("dsd", F.try_divide("dsd", "total")))
        if "demand_totals" in tables:
            demand = own["demand_totals"].crossJoin(ids).join(
                sums.withColumnRenamed("demand_name", "commodity"), ["selection_id", "db", "region", "commodity"], "left")
            scale = F.when((F.col("dialect") == "3.0") & F.col("total").isNotNull(), F.col("total") * YEAR_DAYS / F.col("span"))
            out["demand_totals"] = demand.withColumn("demand", F.col("demand") * F.coalesce(scale, F.lit(1.0))).select(
                "selection_id", *tables["demand_totals"].columns)
    return out | time_tables_older(dbs, days)


def time_tables_older(dbs: DataFrame, days: DataFrame) -> dict[str, DataFrame]:
    """Season, hour and segment-fraction tables of legacy and 3.0 databases; they do not depend on the model year."""
    seasons = days.select("selection_id", F.col("period").alias("season"), "span", "weight", "total").distinct()
    hours = F.explode(F.transform(F.sequence(F.lit(1), F.col("span") * 24), lambda h: F.struct(
        h.alias("sequence"), tod_label(h, F.col("span") * 24).alias("tod"))))
    spans = days.groupBy("selection_id").agg(F.max("span").alias("span"))
    return {
        "time_season": dbs.select("db").crossJoin(seasons.select("selection_id", "season")),
        "time_of_day": dbs.select("db").crossJoin(spans.select("selection_id", hours.alias("hour"))).select("selection_id", "db", "hour.*"),
        "time_segment_fraction": dbs.select("db").crossJoin(seasons.select("*", hours.alias("hour"))).select(
            "selection_id", "db", "season", "hour.tod", (F.col("weight") / (F.col("total") * F.col("span") * 24)).alias("segfrac")),
    }


def rewrite_v3_1(tables: dict[str, DataFrame], dbs: DataFrame, days: DataFrame, sequence: DataFrame) -> dict[str, DataFrame]:
    """Version 3.1 databases (``dbs``: db, dialect) for every selection, weeks split into days.

    All-zero demand groups get equal shares, the smallest shares are cut and the rest sums to 1 per region, year and
    demand.  ``orphans`` lists kept capacity factors of technologies that their database does not define.
    """
    ids = days.select("selection_id").distinct()
    own = {name: table.join(dbs, "db", "left_semi") for name, table in tables.items()}
    out = {name: table.crossJoin(ids) for name, table in own.items()}
    seasons = days.groupBy("selection_id", "season").agg(F.sum("weight").alias("weight"))
    if "capacity_factors" in tables:
        out["capacity_factors"] = own["capacity_factors"].join(seasons, "season").select("selection_id", *tables["capacity_factors"].columns)
        if "model_techs" in tables:
            out["orphans"] = IG.orphan_rows(out["capacity_factors"], "capacity_factors", own["model_techs"], ["db", "tech"], ("selection_id",))
    if "demand_shares" in tables:
        group = ["selection_id", *DM.GROUP_V3_1]
        shares = own["demand_shares"].join(seasons, "season").withColumn("dsd", F.col("dsd") * F.col("weight"))
        shares = stored(DM.distribution_renormalise(DM.tail_threshold(DM.flatline_fill(shares, group), group), group), "reweighted-shares")
        out["demand_shares"] = shares.select("selection_id", *tables["demand_shares"].columns)
        if "demand_totals" in tables:
            sums = shares.groupBy(*group).agg(F.max("total").alias("total")).withColumnRenamed("demand_name", "commodity")
            demand = out["demand_totals"].join(sums, ["selection_id", "db", "region", "period", "commodity"], "left")
            out["demand_totals"] = demand.withColumn("demand", F.col("demand") * F.coalesce("total", F.lit(1.0))).select(
                "selection_id", *tables["demand_totals"].columns)
        years = own["demand_shares"].select("db", "period").distinct()
        place = F.row_number().over(Window.partitionBy("selection_id").orderBy("season")) - 1
        out["time_season"] = years.crossJoin(seasons.select("selection_id", "season", place.alias("sequence")))
        out["time_segment_fraction"] = years.crossJoin(TSL.segment_fractions(seasons)).drop("weight")
        order = sequence.join(days.select("selection_id", "period", F.col("season").alias("day"), "offset", "span"), [
            sequence.selection_id == days.selection_id, sequence.season == F.col("period")]).select(
            sequence.selection_id, (F.col("position") * F.col("span") + F.col("offset")).alias("position"), F.col("day").alias("season"))
        out["time_season_sequential"] = years.crossJoin(TSL.sequence_runs(order))
    out["time_of_day"] = dbs.select("db").crossJoin(ids).select(
        "selection_id", "db", F.posexplode(TSL.hours_column()).alias("sequence", "tod")).withColumn("sequence", F.col("sequence") + 1)
    if "model_meta" in tables:
        latest = own["model_meta"].groupBy("db", "element").agg(F.max_by(F.struct("row_id", "value", "notes"), "row_id").alias("row")).select(
            "db", "element", "row.*")
        is_span = F.col("element") == "days_per_period"
        added = dbs.join(latest.filter(is_span), "db", "left_anti").select("db", F.lit("days_per_period").alias("element"))
        weights = seasons.groupBy("selection_id").agg(F.sum("weight").alias("days"))
        out["model_meta"] = latest.unionByName(added, allowMissingColumns=True).crossJoin(weights).withColumn(
            "value", F.when(is_span, F.col("days")).otherwise(F.col("value"))).select("selection_id", *tables["model_meta"].columns)
    return out


def write_copies(tables: dict[str, DataFrame], days: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write each table below ``root``, one folder per copy, and read it back.

    A copy is named by database and number of selected days.  Rows are grouped by copy before writing, so that a copy
    has few files; Spark splits the groups that are too large for one task.
    """
    sizes = days.groupBy("selection_id").agg(F.count("*").cast("string").alias("days"))
    back = {}
    for name, table in tables.items():
        named = table.join(sizes, "selection_id").withColumn("copy", F.concat("db", F.lit("_"), "days", F.lit("d"))).drop("days")
        named.hint("rebalance", *COPY_KEY).write.partitionBy(*COPY_KEY).parquet(f"{root}/{name}")
        back[name] = table.sparkSession.read.schema(T.StructType([*named.schema])).parquet(f"{root}/{name}")
    return back


def long_rows(tables: dict[str, DataFrame], keys: tuple[str, ...] = COPY_KEY) -> DataFrame:
    """Rows of different tables in one shape: what a row is about, when, and its number."""
    shape = {"row_id": "bigint", "db": "string", "region": "string", "period": "bigint", "season": "string", "tod": "string"}
    parts = []
    for name, table in tables.items():
        about, value = NAME_AND_VALUE[name]
        cell = lambda column, kind: (F.col(column) if column in table.columns else F.lit(None)).cast(kind)
        parts.append(table.select(*keys, F.lit(name).alias("table"), *[cell(c, kind).alias(c) for c, kind in shape.items()],
                                  cell(about, "string").alias("name"), cell(value, "double").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def apply_selections(spark: SparkSession, folder: str, selection: DataFrame, sequence: DataFrame,
                     wanted: tuple[str, ...]) -> dict[str, dict[str, DataFrame]]:
    """Write copies of all databases of the ``wanted`` dialects for every selection; the tables read back, by dialect."""
    tables = read_table_set(spark, folder)
    dbs = stored(TB.dialects(tables["model_meta"], TB.all_dbs(*tables.values())).select("db", "dialect"), "dialects")
    days = stored(selected_days(selection), "selected-days")
    root = fresh_folder(spark, "databases")
    out = {}
    for dialect in wanted:
        mine = dbs.filter(F.col("dialect") == dialect)
        new = rewrite_v3_1(tables, mine, days, sequence) if dialect == "3.1" else rewrite_older(tables, mine, days)
        out[dialect] = write_copies(new, days, f"{root}/{dialect}")
    return out


def _apply(spark: SparkSession, folder: str, kind, *wanted: str) -> dict[str, dict[str, DataFrame]]:
    return apply_selections(spark, folder, kind(read_table(spark, folder, "day_selection")), read_table(spark, folder, "day_sequence"), wanted)


def apply_selection_v3_1(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the 3.1 databases rewritten for each selection of single days, orphan technologies included."""
    return long_rows(_apply(spark, folder, TB.single_day, "3.1")["3.1"])


def apply_selection_v3(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the 3.0 databases rewritten for each selection of single days."""
    return long_rows(_apply(spark, folder, TB.single_day, "3.0")["3.0"])


def apply_selection_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the databases without metadata rewritten for each selection of single days."""
    return long_rows(_apply(spark, folder, TB.single_day, "legacy")["legacy"])


def _seasonal_rows(tables: dict[str, DataFrame], *names: str) -> DataFrame:
    return long_rows({name: tables[name] for name in names if name in tables}).select(
        "selection_id", "table", "row_id", "db", "season", "tod", "value")


def apply_weekly_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal and demand rows of legacy and 3.0 databases rewritten for selections of weeks, a week being one season."""
    done = _apply(spark, folder, TB.multi_day, *OLDER)
    legacy, newer = (_seasonal_rows(done[d], "capacity_factors", "demand_shares", "seasonal_limits", "demand_totals") for d in OLDER)
    return legacy.unionByName(newer)


def apply_weekly_selection_as_days(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal and demand rows of 3.1 databases rewritten for selections of weeks that are split into days."""
    return _seasonal_rows(_apply(spark, folder, TB.multi_day, "3.1")["3.1"], "capacity_factors", "demand_shares", "demand_totals")


def segment_fractions_multiday(spark: SparkSession, folder: str) -> DataFrame:
    """Time tables of legacy and 3.0 databases for selections of weeks, under each dialect's own table names."""
    tables = read_table_set(spark, folder)
    dbs = stored(TB.dialects(tables["model_meta"], TB.all_dbs(*tables.values())).select("db", "dialect"), "dialects")
    days = selected_days(TB.multi_day(read_table(spark, folder, "day_selection")))
    parts = []
    for dialect, names in TIME_TABLES.items():
        made = time_tables_older(dbs.filter(F.col("dialect") == dialect), days)
        for name, own_name in names.items():
            cells = [F.col(c) if c in made[name].columns else F.lit(None).cast(kind).alias(c)
                     for c, kind in (("season", "string"), ("tod", "string"), ("segfrac", "double"))]
            parts.append(made[name].select("selection_id", "db", F.lit(own_name).alias("table"), *cells))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_set_sink(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every database per selection, of days and of weeks; rows of each written table, read back."""
    done = _apply(spark, folder, lambda selection: selection, "3.1", *OLDER)
    parts = [table.groupBy(*COPY_KEY).agg(F.count("*").alias("rows")).withColumn("table", F.lit(name))
             for tables in done.values() for name, table in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_set_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of all databases' tables in one shape."""
    return long_rows(read_table_set(spark, folder), keys=())


# SQL (DuckDB dialect) stating the results of the weekly jobs above.

_DIALECTS_SQL = """v as (select db, arg_max(value, row_id) filter (where element = 'DB_MAJOR') ma,
  arg_max(value, row_id) filter (where element = 'DB_MINOR') mi from model_meta group by db),
dbs as (select db, case when v.db is null then 'legacy' when ma = 3 and mi = 0 then '3.0' when ma = 3 and mi = 1 then '3.1' end dialect
  from (select db from demand_shares union select db from demand_totals union select db from capacity_factors
        union select db from seasonal_limits union select db from model_techs union select db from model_meta) left join v using (db)),
weeks as (select *, cast(season[2:4] as int) a, cast(season[7:9] as int) b, sum(weight) over (partition by selection_id) total
  from day_selection where contains(season, '-'))"""

APPLY_WEEKLY_SELECTION_SQL = f"""with {_DIALECTS_SQL},
older as (select * from dbs where dialect in ('legacy', '3.0')),
days as (select selection_id, season new_season, a, weight, total, unnest(range(a, b + 1)) x from weeks),
ids as (select distinct selection_id from weeks),
c as (select selection_id, 'capacity_factors' as "table", row_id, db, new_season season,
    printf('H%03d', 24 * (x - a) + cast(tod[2:] as int)) tod, factor as value
  from capacity_factors join older using (db) join days on season = printf('D%03d', x)),
w as (select selection_id, row_id, db, region, demand_name, new_season season, printf('H%03d', 24 * (x - a) + cast(tod[2:] as int)) tod,
    dsd * weight / total w from demand_shares join older using (db) join days on season = printf('D%03d', x)),
g as (select selection_id, db, region, demand_name, sum(w) total from w group by all)
select * from c
union all select selection_id, 'capacity_factors', row_id, db, null, tod, factor from capacity_factors join older using (db), ids where season is null
union all select selection_id, 'demand_shares', row_id, db, season, tod, case when total = 0 then null else w / total end
  from w join g using (selection_id, db, region, demand_name)
union all select selection_id, 'demand_shares', row_id, db, null, tod, dsd from demand_shares join older using (db), ids where season is null
union all select selection_id, 'seasonal_limits', min(row_id), db, new_season, null, sum(act)
  from seasonal_limits join older using (db) join days on season = printf('D%03d', x)
  group by selection_id, db, region, period, tech, kind, new_season
union all select ids.selection_id, 'demand_totals', row_id, d.db, null, null,
    case when dialect = '3.0' and g.total is not null then demand * g.total * 365 / 7 else demand end
  from demand_totals d join older using (db) cross join ids left join g
    on g.selection_id = ids.selection_id and g.db = d.db and g.region = d.region and g.demand_name = d.commodity"""

SEGMENT_FRACTIONS_MULTIDAY_SQL = f"""with {_DIALECTS_SQL},
names as (select * from (values ('legacy', 'time_season', 'time_of_day', 'SegFrac'),
  ('3.0', 'TimeSeason', 'TimeOfDay', 'TimeSegmentFraction')) n(dialect, seasons, hours, fractions)),
h as (select printf('H%03d', unnest(range(1, 169))) tod)
select selection_id, db, seasons as "table", season, null as tod, null as segfrac from dbs join names using (dialect), weeks
union all select selection_id, db, hours, null, tod, null from dbs join names using (dialect), (select distinct selection_id from weeks), h
union all select selection_id, db, fractions, season, tod, weight / (total * 168) from dbs join names using (dialect), weeks, h"""

APPLY_WEEKLY_SELECTION_AS_DAYS_SQL = f"""with {_DIALECTS_SQL},
new as (select db from dbs where dialect = '3.1'),
days as (select selection_id, weight, printf('D%03d', unnest(range(a, b + 1))) season from weeks),
m as (select selection_id, row_id, db, region, period, demand_name, season, tod, dsd * weight w
  from demand_shares join new using (db) join days using (season)),
f as (select * replace (case when sum(w) over g = 0 then 1.0 / count(*) over g else w end as w) from m
  window g as (partition by selection_id, db, region, period, demand_name)),
r as (select *, sum(w) over (g order by w, row_id rows unbounded preceding) / sum(w) over g share from f
  window g as (partition by selection_id, db, region, period, demand_name)),
c as (select *, max(case when share < 0.01 then w end) over (partition by selection_id, db, region, period, demand_name) cut from r),
z as (select * replace (case when w < cut then 0 else w end as w) from c),
t as (select selection_id, db, region, period, demand_name, sum(w) total from z group by all)
select selection_id, 'capacity_factors' as "table", row_id, db, season, tod, factor as value
  from capacity_factors join new using (db) join days using (season)
union all select selection_id, 'demand_shares', row_id, db, season, tod, w / total from z join t using (selection_id, db, region, period, demand_name)
union all select i.selection_id, 'demand_totals', row_id, d.db, null, null, demand * coalesce(total, 1)
  from demand_totals d join new using (db) cross join (select distinct selection_id from weeks) i left join t
    on t.selection_id = i.selection_id and t.db = d.db and t.region = d.region and t.period = d.period and t.demand_name = d.commodity"""
