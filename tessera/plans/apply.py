"""Jobs that apply a stored day selection to many planning databases.

Every function takes (spark, folder) and reads the planning tables and ``day_selection`` /
``day_sequence`` from ``folder``.  The three schema dialects (legacy, 3.0, 3.1) share one implementation;
what differs is data: the demand group, the weight factor, the NULL-season rule and the tail cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import tod_label
from tessera.operators import demand as DM
from tessera.operators import integrity as IG
from tessera.operators import tables as TB
from tessera.operators import timeslices as TSL
from tessera.session import work_root
from tessera.sources import versioned
from tessera.sources.tables import DATABASE_TABLES, read_table, read_tables

#: Hours of one single-day season.
DAY_HOURS = 24
#: Days of a year, the factor of 3.0 demand shares.
YEAR_DAYS = 365


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _dialects(spark: SparkSession, folder: str) -> DataFrame:
    tabs = read_tables(spark, folder, DATABASE_TABLES)
    return TB.dialects(tabs["model_meta"], TB.all_dbs(*tabs.values()))


def dialect_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Schema dialect of every database from its metadata version rows."""
    return _dialects(spark, folder)


DIALECT_DETECT_SQL = """with dbs as (select db from model_meta union select db from demand_shares
  union select db from demand_totals union select db from capacity_factors union select db from seasonal_limits
  union select db from model_techs),
v as (select db, cast(arg_max(value, row_id) filter (where element = 'DB_MAJOR') as bigint) major,
             cast(arg_max(value, row_id) filter (where element = 'DB_MINOR') as bigint) minor from model_meta group by db)
select db, major, minor, case when v.db is null then 'legacy' when major = 3 and minor = 0 then '3.0'
  when major = 3 and minor = 1 then '3.1' else 'skip' end as dialect from dbs left join v using (db)"""


def season_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity-factor rows of the selected seasons, per selection (NULL seasons never match)."""
    sel = _t(spark, folder, "day_selection")
    return TB.season_filter(_t(spark, folder, "capacity_factors"), sel)


SEASON_FILTER_SQL = """with s as (select selection_id, season from day_selection),
multi as (select selection_id from day_selection group by all having bool_or(contains(season, '-'))),
keys as (select selection_id, season as k from s where not contains(season, '-')
  union select s.selection_id, printf('D%03d', unnest(range(cast(substr(season, 2, 3) as int),
         cast(substr(season, 7, 3) as int) + 1))) from s join multi using (selection_id) where contains(season, '-'))
select keys.selection_id, c.* from capacity_factors c join keys on c.season = keys.k"""


def _weighted_rows(spark: SparkSession, folder: str, *dialects: str) -> DataFrame:
    """Demand-share rows of databases of these dialects matched to single-day selection seasons, with the
    dialect's weight factor: ``weight`` (3.1), ``365 weight / sum`` (3.0), ``weight / sum`` (legacy)."""
    shares = _t(spark, folder, "demand_shares")
    sel = TB.single_day(_t(spark, folder, "day_selection"))
    totals = sel.groupBy("selection_id").agg(F.sum("weight").alias("_wsum"))
    dbs = _dialects(spark, folder).filter(F.col("dialect").isin(*dialects)).select("db", "dialect")
    rows = shares.join(dbs, "db").join(sel.join(totals, "selection_id"), "season")
    share = F.col("weight") / F.col("_wsum")
    factor = F.when(F.col("dialect") == "3.1", F.col("weight")).when(F.col("dialect") == "3.0", YEAR_DAYS * share).otherwise(share)
    return rows.withColumn("_f", factor).drop("dialect")


def distribution_weighting(spark: SparkSession, folder: str) -> DataFrame:
    """Demand shares of selected seasons times season weight and the dialect factor."""
    out = DM.distribution_weighting(_weighted_rows(spark, folder, "3.1", "3.0", "legacy"), F.col("_f"))
    return out.select("selection_id", "row_id", "db", "weighted")


def flatline_fill(spark: SparkSession, folder: str) -> DataFrame:
    """All-zero demand groups replaced by equal shares."""
    df = DM.flatline_fill(_t(spark, folder, "demand_shares"), DM.GROUP_V3_1)
    return df.select("row_id", "dsd", "filled")


FLATLINE_FILL_SQL = """select row_id, case when sum(dsd) over g = 0 then 1.0 / count(*) over g else dsd end as dsd,
  sum(dsd) over g = 0 as filled from demand_shares window g as (partition by db, region, period, demand_name)"""


def tail_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest demand shares whose running share stays below 1 percent set to 0."""
    df = DM.tail_threshold(_t(spark, folder, "demand_shares"), DM.GROUP_V3_1)
    return df.select("row_id", "dsd", "cut")


TAIL_THRESHOLD_SQL = """with r as (select *, sum(dsd) over (partition by db, region, period, demand_name) tot,
  sum(dsd) over (partition by db, region, period, demand_name order by dsd, row_id rows between unbounded preceding
  and current row) run from demand_shares),
c as (select *, max(case when tot <> 0 and run / tot < 0.01 then dsd end)
  over (partition by db, region, period, demand_name) cut from r)
select row_id, case when cut is not null and dsd < cut then 0.0 else dsd end as dsd, cut from c"""


def distribution_renormalise(spark: SparkSession, folder: str) -> DataFrame:
    """Each demand group scaled to sum to 1, with the total used."""
    df = DM.distribution_renormalise(_t(spark, folder, "demand_shares"), DM.GROUP_V3_1)
    return df.select("row_id", "dsd", "total")


DISTRIBUTION_RENORMALISE_SQL = """select row_id, case when sum(dsd) over g = 0 then null else dsd / sum(dsd) over g end
  as dsd, sum(dsd) over g as total from demand_shares window g as (partition by db, region, period, demand_name)"""


def demand_preservation(spark: SparkSession, folder: str) -> DataFrame:
    """Annual demand scaled by its distribution group's share total (hourly mode)."""
    totals = DM.group_totals(_t(spark, folder, "demand_shares"), DM.GROUP_V3_1)
    out = DM.demand_preservation(_t(spark, folder, "demand_totals"), totals, ["db", "region", "period"], "hourly")
    return out.select("row_id", "demand_out", "matched")


DEMAND_PRESERVATION_SQL = """with t as (select db, region, period, demand_name, sum(dsd) total from demand_shares group by all)
select d.row_id, case when t.total is null then d.demand else d.demand * t.total end as demand_out,
  t.total is not null as matched
from demand_totals d left join t on d.db = t.db and d.region = t.region and d.period = t.period
  and d.commodity = t.demand_name"""


def reweight_v3_1(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Shares and annual demand of 3.1 databases for every single-day selection.

    Weight, fill all-zero groups, cut the tail, renormalise; returns (shares with dsd_out, demand with
    demand_out), the latter scaled by the group total in hourly mode.
    """
    rows = _weighted_rows(spark, folder, "3.1").withColumn("dsd", F.col("dsd") * F.col("_f"))
    group = ["selection_id", *DM.GROUP_V3_1]
    rows = DM.flatline_fill(rows, group)
    rows = DM.tail_threshold(rows, group)
    rows = DM.distribution_renormalise(rows, group).withColumnRenamed("dsd", "dsd_out")
    totals = rows.groupBy(*group).agg(F.first("total").alias("total"))
    demand = _t(spark, folder, "demand_totals")
    dbs = _dialects(spark, folder).filter(F.col("dialect") == "3.1").select("db")
    selections = TB.single_day(_t(spark, folder, "day_selection")).select("selection_id").distinct()
    per_sel = demand.join(dbs, "db", "left_semi").crossJoin(selections)
    t = totals.withColumnRenamed("demand_name", "commodity")
    scaled = per_sel.join(t, ["selection_id", "db", "region", "period", "commodity"], "left").withColumn(
        "demand_out", F.when(F.col("total").isNotNull(), F.col("demand") * F.col("total")).otherwise(F.col("demand"))
    )
    return rows, scaled


def demand_apply_v3_1(spark: SparkSession, folder: str) -> DataFrame:
    """Reweighted demand shares of 3.1 databases per selection; the rescaled demand table is written too."""
    shares, demand = reweight_v3_1(spark, folder)
    versioned.write(spark, demand.select("selection_id", "row_id", "db", "region", "period", "commodity",
                                         "demand_out", "units", "notes"),
                    f"{work_root(spark)}/demand_v3_1", partition_by=("selection_id",))
    return shares.select("selection_id", "row_id", "dsd_out")


def _reweight_older(spark: SparkSession, folder: str, dialect: str) -> DataFrame:
    rows = _weighted_rows(spark, folder, dialect).withColumn("dsd", F.col("dsd") * F.col("_f"))
    group = ["selection_id", *DM.GROUP_OLDER]
    matched = DM.distribution_renormalise(rows, group).select("selection_id", "row_id", F.col("dsd").alias("dsd_out"))
    shares = _t(spark, folder, "demand_shares").filter(F.col("season").isNull())
    dbs = _dialects(spark, folder).filter(F.col("dialect") == dialect).select("db")
    sel_ids = TB.single_day(_t(spark, folder, "day_selection")).select("selection_id").distinct()
    keep = shares.join(dbs, "db", "left_semi").crossJoin(sel_ids).select(
        "selection_id", "row_id", F.col("dsd").alias("dsd_out")
    )
    return matched.unionByName(keep)


def demand_apply_v3(spark: SparkSession, folder: str) -> DataFrame:
    """Reweighted demand shares of 3.0 databases: 365-scaled weight shares renormalised per region, demand."""
    return _reweight_older(spark, folder, "3.0")


def demand_apply_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Reweighted demand shares of legacy databases: weight shares renormalised per region and demand."""
    return _reweight_older(spark, folder, "legacy")


def _v31_db_periods(spark: SparkSession, folder: str) -> DataFrame:
    dbs = _dialects(spark, folder).filter(F.col("dialect") == "3.1").select("db")
    return _t(spark, folder, "demand_shares").join(dbs, "db", "left_semi").select("db", "period").distinct()


def segment_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Segment fractions of every single-day selection, repeated per 3.1 database and model year."""
    sel = TB.single_day(_t(spark, folder, "day_selection"))
    seasons = _v31_db_periods(spark, folder).crossJoin(sel)
    out = TSL.segment_fractions(seasons, DAY_HOURS)
    return out.select("selection_id", "db", "period", "season", "tod", "segfrac")


def time_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Season lists per model year (0-based order by label) and hour lists (1-based) per selection and db."""
    from pyspark.sql import Window

    sel = TB.single_day(_t(spark, folder, "day_selection"))
    w = Window.partitionBy("selection_id").orderBy("season")
    ranked = sel.select("selection_id", "season").distinct().withColumn("seq", F.row_number().over(w) - 1)
    seasons = _v31_db_periods(spark, folder).crossJoin(ranked).select(
        "selection_id", "db", F.lit("season").alias("kind"), "period", F.col("season").alias("label"),
        F.col("seq").cast("bigint").alias("seq"),
    )
    dbs = _v31_db_periods(spark, folder).select("db").distinct()
    ids = ranked.select("selection_id").distinct()
    hours = dbs.crossJoin(ids).select(
        "selection_id", "db", F.explode(F.sequence(F.lit(1), F.lit(DAY_HOURS))).alias("h")
    ).select(
        "selection_id", "db", F.lit("tod").alias("kind"), F.lit(None).cast("bigint").alias("period"),
        tod_label(F.col("h"), DAY_HOURS).alias("label"), F.col("h").cast("bigint").alias("seq"),
    )
    return seasons.unionByName(hours)


def sequence_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run-length encoded day sequence of every selection."""
    return TSL.sequence_runs(_t(spark, folder, "day_sequence"))


def seasonal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity limits summed into the seasons of the multi-day selection."""
    sel = TB.multi_day(_t(spark, folder, "day_selection"))
    days = TB.expand_days(sel).select(F.col("season").alias("range_season"), F.col("day_season").alias("season"))
    lim = _t(spark, folder, "seasonal_limits").join(days, "season")
    return lim.groupBy("db", "region", "period", "tech", "kind", F.col("range_season").alias("season")).agg(
        F.sum("act").alias("act"), F.count("*").alias("days")
    )


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Demand shares with repeated keys collapsed, the highest row_id winning (NULL keys all kept)."""
    key = ["db", "region", "period", "season", "tod", "demand_name"]
    out = TB.keyed_upsert(_t(spark, folder, "demand_shares"), key)
    return out.select("row_id", *key, "dsd")


KEYED_UPSERT_SQL = """select row_id, db, region, period, season, tod, demand_name, dsd from demand_shares
where db is null or region is null or period is null or season is null or tod is null or demand_name is null
   or row_id = (select max(row_id) from demand_shares d2 where d2.db = demand_shares.db and d2.region = demand_shares.region
     and d2.period = demand_shares.period and d2.season = demand_shares.season and d2.tod = demand_shares.tod
     and d2.demand_name = demand_shares.demand_name)"""


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Range, NOT NULL and key violations of demand shares and capacity factors."""
    ds = _t(spark, folder, "demand_shares")
    cf = _t(spark, folder, "capacity_factors")
    parts = [
        IG.range_violations(ds, "demand_shares", "dsd", 0.0, 1.0),
        IG.range_violations(cf, "capacity_factors", "factor", 0.0, 1.0),
        IG.not_null_violations(ds, "demand_shares", "season"),
        IG.not_null_violations(cf, "capacity_factors", "season"),
        IG.unique_violations(ds, "demand_shares", ["db", "region", "period", "season", "tod", "demand_name"]),
        IG.unique_violations(cf, "capacity_factors", ["db", "region", "period", "season", "tod", "tech"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONSTRAINT_CHECK_SQL = """
select 'demand_shares' as "table", row_id, 'range' as rule from demand_shares where dsd < 0 or dsd > 1
union all select 'capacity_factors', row_id, 'range' from capacity_factors where factor < 0 or factor > 1
union all select 'demand_shares', row_id, 'not_null' from demand_shares where season is null
union all select 'capacity_factors', row_id, 'not_null' from capacity_factors where season is null
union all select 'demand_shares', row_id, 'unique' from (select row_id, count(*) over (partition by db, region, period,
  season, tod, demand_name) n from demand_shares where db is not null and region is not null and period is not null
  and season is not null and tod is not null and demand_name is not null) where n > 1
union all select 'capacity_factors', row_id, 'unique' from (select row_id, count(*) over (partition by db, region,
  period, season, tod, tech) n from capacity_factors where db is not null and region is not null and period is not null
  and season is not null and tod is not null and tech is not null) where n > 1"""


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity-factor and seasonal-limit rows naming a technology missing from their database."""
    techs = _t(spark, folder, "model_techs")
    a = IG.orphan_rows(_t(spark, folder, "capacity_factors"), "capacity_factors", techs, ["db", "tech"])
    b = IG.orphan_rows(_t(spark, folder, "seasonal_limits"), "seasonal_limits", techs, ["db", "tech"])
    return a.unionByName(b).select("table", "row_id", "db", "tech")


FOREIGN_KEY_CHECK_SQL = """select 'capacity_factors' as "table", row_id, db, tech from capacity_factors c
where tech is not null and db is not null and not exists (select 1 from model_techs m where m.db = c.db and m.tech = c.tech)
union all select 'seasonal_limits', row_id, db, tech from seasonal_limits c
where tech is not null and db is not null and not exists (select 1 from model_techs m where m.db = c.db and m.tech = c.tech)"""


def reference_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct citations in technology references, with the number of rows naming each."""
    return IG.citations(_t(spark, folder, "model_techs"))


REFERENCE_HARVEST_SQL = """select citation, count(distinct row_id) n_rows from (
  select row_id, unnest(string_split(reference, '; ')) citation from model_techs where reference is not null)
where length(citation) > 1 group by citation"""


def label_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Technology descriptions cleaned, digit-stripped and flagged for the existing-capacity suffix."""
    t = _t(spark, folder, "model_techs")
    return t.select(
        "row_id", IG.clean_label(F.col("description")).alias("clean"),
        IG.strip_label(F.col("description")).alias("stripped"), IG.is_existing(F.col("description")).alias("exs"),
    )


def selection_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored selections checked: sequence seasons exist and weights cover the sequence."""
    sel = _t(spark, folder, "day_selection")
    seq = _t(spark, folder, "day_sequence")
    s_agg = sel.groupBy("selection_id").agg(F.count("*").alias("n_seasons"), F.sum("weight").alias("weight_sum"))
    q_agg = seq.groupBy("selection_id").agg(F.count("*").alias("n_positions"))
    unknown = seq.join(sel.select("selection_id", "season"), ["selection_id", "season"], "left_anti").groupBy(
        "selection_id"
    ).agg(F.count("*").alias("unknown"))
    unused = sel.join(seq.select("selection_id", "season"), ["selection_id", "season"], "left_anti").groupBy(
        "selection_id"
    ).agg(F.count("*").alias("unused"))
    ids = sel.select("selection_id").unionByName(seq.select("selection_id")).distinct()
    out = ids.join(s_agg, "selection_id", "left").join(q_agg, "selection_id", "left").join(
        unknown, "selection_id", "left"
    ).join(unused, "selection_id", "left")
    out = out.select(
        "selection_id", F.coalesce("n_seasons", F.lit(0)).cast("bigint").alias("n_seasons"),
        F.coalesce("weight_sum", F.lit(0.0)).alias("weight_sum"),
        F.coalesce("n_positions", F.lit(0)).cast("bigint").alias("n_positions"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
        F.coalesce("unused", F.lit(0)).cast("bigint").alias("unused"),
    )
    return out.withColumn(
        "ok", (F.col("unknown") == 0) & (F.abs(F.col("weight_sum") - F.col("n_positions")) < 1)
    )


def weight_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Season weights of each stored selection as shares summing to 1."""
    return TSL.weight_normalise(_t(spark, folder, "day_selection")).select("selection_id", "season", "share")


WEIGHT_NORMALISE_SQL = """select selection_id, season, weight / sum(weight) over (partition by selection_id) share
from day_selection"""


def multiday_disaggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-day seasons expanded to single days sharing the season's share evenly."""
    return TSL.multiday_disaggregate(_t(spark, folder, "day_selection"))


def multiday_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity factors of older databases relabelled into the range seasons of the multi-day selection."""
    dbs = _dialects(spark, folder).filter(F.col("dialect").isin("legacy", "3.0")).select("db")
    cf = _t(spark, folder, "capacity_factors").join(dbs, "db", "left_semi")
    out = TB.multiday_relabel(cf, _t(spark, folder, "day_selection"))
    return out.select("row_id", "db", "new_season", "new_tod", "factor")


def time_slice_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Season and first/last hour labels of every representative period position."""
    from tessera.functions.labels import season_bounds

    sequence = _t(spark, folder, "day_sequence")
    a, b = season_bounds(F.col("season"))
    dpp = sequence.groupBy("selection_id").agg(F.coalesce(F.max(b - a + 1), F.lit(1)).cast("int").alias("dpp"))
    pos = sequence.select("selection_id", "position").distinct().join(dpp, "selection_id")
    out = TSL.period_labels(pos, "dpp", day_to_index=-1)
    return out.select("selection_id", "position", F.col("season_label").alias("season"), "tod_first", "tod_last")


def metadata_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """3.1 metadata per selection with ``days_per_period`` set to the selection's total weight."""
    meta = _t(spark, folder, "model_meta")
    dbs = _dialects(spark, folder).filter(F.col("dialect") == "3.1").select("db")
    latest = meta.join(dbs, "db", "left_semi").groupBy("db", "element").agg(
        F.max_by(F.struct("value", "notes"), F.col("row_id")).alias("_w")
    ).select("db", "element", F.col("_w.value").alias("value"))
    sums = _t(spark, folder, "day_selection").groupBy("selection_id").agg(F.sum("weight").alias("_sum"))
    kept = latest.filter(F.col("element") != "days_per_period").crossJoin(sums).select(
        "selection_id", "db", "element", "value"
    )
    dpp = dbs.crossJoin(sums).select(
        "selection_id", "db", F.lit("days_per_period").alias("element"), F.col("_sum").alias("value")
    )
    return kept.unionByName(dpp)


def season_filter_older(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving rows of capacity factors and seasonal limits of older databases: selected or no season."""
    dbs = _dialects(spark, folder).filter(F.col("dialect").isin("legacy", "3.0")).select("db")
    sel = TB.single_day(_t(spark, folder, "day_selection"))
    out = None
    for name in ("capacity_factors", "seasonal_limits"):
        t = _t(spark, folder, name).join(dbs, "db", "left_semi")
        kept = TB.season_filter(t, sel, keep_null=True).select(
            "selection_id", F.lit(name).alias("table"), "row_id"
        )
        out = kept if out is None else out.unionByName(kept)
    return out


SEASON_FILTER_OLDER_SQL = """with v as (select db, arg_max(value, row_id) filter (where element = 'DB_MAJOR') ma,
  arg_max(value, row_id) filter (where element = 'DB_MINOR') mi from model_meta group by db),
dbs as (select db from (select db from capacity_factors union select db from seasonal_limits) d left join v using (db)
  where v.db is null or (ma = 3 and mi = 0)),
sel as (select * from day_selection where selection_id not in
  (select selection_id from day_selection where contains(season, '-'))),
ids as (select distinct selection_id from sel)
select ids.selection_id, 'capacity_factors' as "table", c.row_id from capacity_factors c join ids on true
where c.db in (select db from dbs) and (c.season is null
  or exists (select 1 from sel where sel.selection_id = ids.selection_id and sel.season = c.season))
union all
select ids.selection_id, 'seasonal_limits', c.row_id from seasonal_limits c join ids on true
where c.db in (select db from dbs) and (c.season is null
  or exists (select 1 from sel where sel.selection_id = ids.selection_id and sel.season = c.season))"""


# SQL stating the results of the table-building jobs above over the raw tables (DuckDB dialect).

_VERSIONS_SQL = """v as (select db, cast(arg_max(value, row_id) filter (where element = 'DB_MAJOR') as bigint) major,
  cast(arg_max(value, row_id) filter (where element = 'DB_MINOR') as bigint) minor from model_meta group by db),
d31 as (select db from v where major = 3 and minor = 1),
single as (select selection_id, season, weight, sum(weight) over (partition by selection_id) tot from day_selection
  where selection_id not in (select selection_id from day_selection where contains(season, '-')))"""

DISTRIBUTION_WEIGHTING_SQL = f"""with {_VERSIONS_SQL},
dia as (select d.db, case when v.db is null then 'legacy' when major = 3 and minor = 0 then '3.0'
  when major = 3 and minor = 1 then '3.1' else 'skip' end dialect from (select distinct db from demand_shares) d
  left join v using (db))
select s.selection_id, d.row_id, d.db, d.dsd * case dia.dialect when '3.1' then s.weight
  when '3.0' then 365 * s.weight / s.tot else s.weight / s.tot end as weighted
from demand_shares d join dia using (db) join single s on d.season = s.season where dia.dialect <> 'skip'"""

SEGMENT_FRACTIONS_SQL = f"""with {_VERSIONS_SQL},
per as (select distinct db, cast(period as bigint) period from demand_shares where db in (select db from d31))
select s.selection_id, p.db, p.period, s.season, printf('H%02d', h) tod, s.weight / (s.tot * 24) segfrac
from single s cross join per p cross join range(1, 25) t(h)"""

TIME_DIMENSIONS_SQL = f"""with {_VERSIONS_SQL},
per as (select distinct db, cast(period as bigint) period from demand_shares where db in (select db from d31))
select s.selection_id, p.db, 'season' kind, p.period, s.season label,
  cast(row_number() over (partition by s.selection_id, p.db, p.period order by s.season) - 1 as bigint) seq
from single s cross join per p
union all
select s.selection_id, d.db, 'tod', cast(null as bigint), printf('H%02d', h), cast(h as bigint)
from (select distinct selection_id from single) s cross join (select distinct db from per) d cross join range(1, 25) t(h)"""

SEQUENCE_RUNS_SQL = """with s as (select selection_id, position, season,
  case when season = lag(season) over (partition by selection_id order by position) then 0 else 1 end brk
  from day_sequence),
r as (select *, sum(brk) over (partition by selection_id order by position rows unbounded preceding) - 1 run from s),
g as (select selection_id, run, any_value(season) season, count(*) num_days from r group by selection_id, run),
n as (select selection_id, count(*) nruns from g group by selection_id)
select selection_id, 'S' || lpad(cast(run as varchar), cast(length(cast(nruns as varchar)) as integer), '0') seas_seq, season,
  cast(num_days as bigint) num_days from g join n using (selection_id)"""

METADATA_UPSERT_SQL = f"""with {_VERSIONS_SQL},
m as (select db, element, arg_max(value, row_id) value from model_meta where db in (select db from d31)
  group by db, element),
sel as (select selection_id, sum(weight) w from day_selection group by selection_id)
select s.selection_id, m.db, m.element, case when m.element = 'days_per_period' then s.w else m.value end value
from m cross join sel s
union all
select s.selection_id, d.db, 'days_per_period', s.w from sel s cross join d31 d
where not exists (select 1 from m where m.db = d.db and m.element = 'days_per_period')"""

DEMAND_APPLY_V3_1_SQL = f"""with {_VERSIONS_SQL},
m as (select s.selection_id, d.row_id, d.db, d.region, d.period, d.demand_name, d.dsd * s.weight w
  from demand_shares d join single s on d.season = s.season where d.db in (select db from d31)),
f as (select *, case when sum(w) over g = 0 then 1.0 / count(*) over g else w end w2 from m
  window g as (partition by selection_id, db, region, period, demand_name)),
r as (select *, sum(w2) over (partition by selection_id, db, region, period, demand_name order by w2, row_id
  rows unbounded preceding) / sum(w2) over (partition by selection_id, db, region, period, demand_name) share from f),
c as (select *, max(case when share < 0.01 then w2 end)
  over (partition by selection_id, db, region, period, demand_name) cut from r),
z as (select *, case when cut is not null and w2 < cut then 0 else w2 end w3 from c)
select selection_id, row_id, w3 / sum(w3) over (partition by selection_id, db, region, period, demand_name) dsd_out
from z"""

_OLDER_DEMAND_SQL = """with {versions},
dbs as ({dbs}),
m as (select s.selection_id, d.row_id, d.db, d.region, d.demand_name, d.dsd * {factor} w
  from demand_shares d join single s on d.season = s.season where d.db in (select db from dbs))
select selection_id, row_id, case when sum(w) over g = 0 then null else w / sum(w) over g end dsd_out from m
  window g as (partition by selection_id, db, region, demand_name)
union all
select s.selection_id, d.row_id, d.dsd from demand_shares d cross join (select distinct selection_id from single) s
where d.db in (select db from dbs) and d.season is null"""

DEMAND_APPLY_V3_SQL = _OLDER_DEMAND_SQL.format(
    versions=_VERSIONS_SQL, dbs="select db from v where major = 3 and minor = 0", factor="365 * s.weight / s.tot")

DEMAND_APPLY_LEGACY_SQL = _OLDER_DEMAND_SQL.format(
    versions=_VERSIONS_SQL, dbs="select distinct db from demand_shares where db not in (select db from model_meta)",
    factor="s.weight / s.tot")

MULTIDAY_DISAGGREGATE_SQL = """with s as (select selection_id, season,
  weight / sum(weight) over (partition by selection_id) share from day_selection),
d as (select selection_id, cast(substr(season, 2, 3) as int) a,
  cast(case when contains(season, '-') then substr(season, 7, 3) else substr(season, 2, 3) end as int) b, share from s),
e as (select selection_id, unnest(range(a, b + 1)) x, share / (b - a + 1) part from d)
select selection_id, printf('D%03d', x) season, sum(part) share from e group by selection_id, x"""

LABEL_CLEAN_SQL = """select row_id, clean, lower(regexp_replace(clean, '[1-9]', '', 'g')) stripped, exs from (
  select row_id, regexp_replace(description, '[^\\p{L}\\p{N} ()/\\-–]', '', 'g') clean,
    rtrim(description, ' ') like '%-EXS' exs from model_techs)"""

#: The stored weekly selection the multi-day jobs use.
_WEEKLY_SQL = """s as (select season, cast(substr(season, 2, 3) as int) a, cast(substr(season, 7, 3) as int) b
  from day_selection where selection_id = 105)"""

SEASONAL_ROLLUP_SQL = f"""with {_WEEKLY_SQL},
m as (select l.*, s.season as wk from seasonal_limits l join s
  on try_cast(substr(l.season, 2) as int) between s.a and s.b)
select db, region, cast(period as bigint) period, tech, kind, wk as season, sum(act) as act, count(*) as "days"
from m group by db, region, period, tech, kind, wk"""

MULTIDAY_RELABEL_SQL = f"""with {_VERSIONS_SQL}, {_WEEKLY_SQL},
older as (select db from v where major = 3 and minor = 0
  union select distinct db from capacity_factors where db not in (select db from model_meta))
select c.row_id, c.db, s.season new_season,
  printf('H%03d', 24 * (try_cast(substr(c.season, 2) as int) - s.a) + cast(substr(c.tod, 2) as int)) new_tod, c.factor
from capacity_factors c join s on try_cast(substr(c.season, 2) as int) between s.a and s.b
where c.db in (select db from older)"""

TIME_SLICE_LABELS_SQL = """with d as (select distinct selection_id, position,
  case when selection_id = 105 then 7 else 1 end dpp from day_sequence),
e as (select *, position * dpp + 1 as day, 24 * dpp as n_hours from d)
select selection_id, cast(position as bigint) position,
  case when dpp = 1 then printf('D%03d', day) else printf('D%03d-D%03d', day, day + dpp - 1) end season,
  case when n_hours < 100 then 'H01' else 'H001' end tod_first,
  case when n_hours < 100 then printf('H%02d', n_hours) else printf('H%03d', n_hours) end tod_last from e"""

SELECTION_SCAN_SQL = """with ids as (select selection_id from day_selection union select selection_id from day_sequence),
s as (select selection_id, count(*) n_seasons, sum(weight) weight_sum from day_selection group by 1),
q as (select selection_id, count(*) n_positions from day_sequence group by 1),
unk as (select q.selection_id, count(*) unknown from day_sequence q where not exists (
  select 1 from day_selection s where s.selection_id = q.selection_id and s.season = q.season) group by 1),
unu as (select s.selection_id, count(*) unused from day_selection s where not exists (
  select 1 from day_sequence q where q.selection_id = s.selection_id and q.season = s.season) group by 1)
select i.selection_id, coalesce(n_seasons, 0) n_seasons, weight_sum, coalesce(n_positions, 0) n_positions,
  coalesce(unknown, 0) unknown, coalesce(unused, 0) unused,
  coalesce(unknown, 0) = 0 and abs(coalesce(weight_sum, 0) - coalesce(n_positions, 0)) < 1 ok
from ids i left join s using (selection_id) left join q using (selection_id) left join unk using (selection_id)
  left join unu using (selection_id)"""


def selection_demand_check(spark: SparkSession, folder: str) -> DataFrame:
    """What every single-day selection does to each group's demand: whether its peak hour survives, and how far the
    energy that the selected days stand for is from the year's."""
    group = ["db", "region", "period", "demand_name"]
    total = _t(spark, folder, "demand_totals").groupBy(*group[:3], F.col("commodity").alias("demand_name")).agg(F.sum("demand").alias("D"))
    shares = TB.keyed_upsert(_t(spark, folder, "demand_shares"), [*group[:3], "season", "tod", "demand_name"])
    hourly = F.col("dsd") * F.col("D")
    seasons = shares.join(total, group).groupBy(*group, "season").agg(F.max(hourly).alias("peak"), F.sum(hourly).alias("energy"))
    whole = seasons.groupBy(*group).agg(F.max("peak").alias("peak"), F.sum("energy").alias("energy"))
    chosen = TB.single_day(_t(spark, folder, "day_selection")).dropDuplicates(["selection_id", "season"])
    weights = chosen.groupBy("selection_id").agg(F.sum("weight").alias("all_weight"))
    kept = seasons.join(chosen.join(weights, "selection_id"), "season").groupBy("selection_id", *group).agg(
        F.max("peak").alias("peak_kept"), F.sum(F.col("energy") * 365 * F.col("weight") / F.col("all_weight")).alias("energy_kept"))
    return whole.crossJoin(weights.select("selection_id")).join(kept, ["selection_id", *group], "left").select(
        "selection_id", *group, "peak", "peak_kept", "energy", F.coalesce("energy_kept", F.lit(0.0)).alias("energy_kept"))


SELECTION_DEMAND_CHECK_SQL = """with s as (select distinct selection_id, season, weight from day_selection
  where selection_id not in (select selection_id from day_selection where season like '%-%')),
r as (select * from demand_shares where season is null union all
  select * from demand_shares where season is not null
  qualify row_id = max(row_id) over (partition by db, region, period, season, tod, demand_name)),
t as (select db, region, period, commodity as demand_name, sum(demand) as d from demand_totals group by all),
h as (select r.db, r.region, r.period, r.demand_name, r.season, r.dsd * t.d as v from r join t
  using (db, region, period, demand_name)),
w as (select selection_id, sum(weight) as total from s group by 1)
select w.selection_id, h.db, h.region, h.period, h.demand_name, max(v) as peak,
  max(v) filter (where s.season is not null) as peak_kept, sum(v) as energy,
  coalesce(sum(v * 365 * s.weight / w.total) filter (where s.season is not null), 0) as energy_kept
from h cross join w left join s on s.selection_id = w.selection_id and s.season = h.season group by all"""
