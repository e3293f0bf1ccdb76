"""Jobs over delivered readings: cleaning, calendars, scaling, gaps, curves and extreme periods.

Every function takes (spark, folder) and reads ``weather_points`` from ``folder``.  SQL constants beside a
job state the same result over the raw tables in DuckDB's dialect; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import hours_since, shift_hours
from tessera.operators import extremes as X
from tessera.operators import periods as P
from tessera.operators import scaling as SC
from tessera.operators import timeseries as TS
from tessera.operators.cluster import cluster_averaging as averaging
from tessera.plans.common import STUDY_YEAR, YEAR_HOURS, points
from tessera.session import fresh_folder, work_root
from tessera.sources import versioned
from tessera.sources.tables import read_table
from tessera.sources.weather import latest_per_key

#: Days of the study year left out of prepared series (first and last day), and the local zone offset.
DROPPED_DAYS = (1, 365)
LOCAL_OFFSET_HOURS = -5
#: Export zone codes whose region name is not the lower-cased code.
ZONE_RENAMES = {"NF": "nllab", "PE": "pei"}
#: Per-variable clustering weights of the shipped configuration; unlisted variables weigh 1.
VARIABLE_WEIGHTS = {"load": 2.0, "ev_charging": 0.0}
#: Forced representative days of the shipped configuration and the day-to-index offset.
FORCED_DAYS = (172, 355)
DAY_TO_INDEX = -1
QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)

#: DuckDB: the clean points every job starts from (latest delivery per hour, NaN read as NULL).
CLEAN_POINTS_SQL = """
clean as (
  select dataset, series, ts, w.variable, w.zone,
         case when isnan(w.value) then null else w.value end as value, w.obs_id, w.received_at,
         date_diff('hour', timestamp '2018-01-01 00:00:00', ts) as t
  from (select dataset, series, ts,
               arg_max({'variable': variable, 'zone': zone, 'value': value, 'obs_id': obs_id,
                        'received_at': received_at}, (received_at, obs_id)) as w
        from weather_points group by dataset, series, ts)
)"""


def _local(df: DataFrame) -> DataFrame:
    return df.withColumn("local_ts", shift_hours(F.col("ts"), LOCAL_OFFSET_HOURS))


def _local_year(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the study year in local time."""
    return _local(points(spark, folder, YEAR_HOURS, first=-LOCAL_OFFSET_HOURS))


def calendar_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of local study-year days, less the first and the last day."""
    pts = _local_year(spark, folder)
    return TS.calendar_filter(pts, "local_ts", STUDY_YEAR, DROPPED_DAYS).select(
        "dataset", "series", "local_ts", "value"
    )


CALENDAR_FILTER_SQL = f"""with {CLEAN_POINTS_SQL}
select dataset, series, ts - interval 5 hour as local_ts, value from clean
where year(ts - interval 5 hour) = 2018 and dayofyear(ts - interval 5 hour) not in (1, 365)"""


def timezone_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row with its reading time in the local zone (fixed UTC-5 by default)."""
    wp = read_table(spark, folder, "weather_points")
    return TS.timezone_convert(wp, "ts", TS.DEFAULT_ZONE).select("obs_id", "dataset", "series", "ts", "local_ts")


TIMEZONE_CONVERT_SQL = """select obs_id, dataset, series, ts, ts - interval 5 hour as local_ts from weather_points"""


def year_rotate(spark: SparkSession, folder: str) -> DataFrame:
    """Each series rotated to start at its last local 1 January 00:00 (else last local midnight)."""
    pts = _local(points(spark, folder))
    return TS.year_rotate(pts).select("dataset", "series", "local_ts", "value", "rotated")


YEAR_ROTATE_SQL = f"""with {CLEAN_POINTS_SQL},
o as (select *, ts - interval 5 hour as lt,
             row_number() over (partition by dataset, series order by ts) - 1 as i,
             count(*) over (partition by dataset, series) as n from clean),
a as (select dataset, series,
             coalesce(max(case when hour(lt) = 0 and minute(lt) = 0 and month(lt) = 1 and day(lt) = 1 then i end),
                      max(case when hour(lt) = 0 and minute(lt) = 0 then i end), 0) as anchor
      from o group by dataset, series)
select dataset, series, lt as local_ts, value, ((i - anchor) % n + n) % n as rotated from o join a using (dataset, series)"""


def regional_series(spark: SparkSession, folder: str) -> DataFrame:
    pts = _local_year(spark, folder)
    kept = TS.calendar_filter(pts, "local_ts", STUDY_YEAR, DROPPED_DAYS)
    region = TS.region_of_zone(F.col("zone"), ZONE_RENAMES)
    first_local = f"{STUDY_YEAR:04d}-01-02 00:00:00"
    return kept.select(
        "dataset", "series", region.alias("region"), "variable",
        F.concat(region, F.lit("_"), F.col("variable")).alias("name"), "local_ts",
        hours_since(F.col("local_ts"), first_local).alias("step"), "value",
    )


def prepare_regional_series(spark: SparkSession, folder: str) -> DataFrame:
    """Zone exports to regional hourly series in local time for the study year, written one output per
    region and series name (replacing earlier output) and read back."""
    df = regional_series(spark, folder)
    root = f"{work_root(spark)}/regional_series"
    _write_series(spark, df, root)
    return versioned.read(spark, root, _REGIONAL_SCHEMA).select(*df.columns)


PREPARE_REGIONAL_SERIES_SQL = f"""with {CLEAN_POINTS_SQL},
r as (select *, ts - interval 5 hour as lt,
             case upper(split_part(zone, '.', 2)) when 'NF' then 'nllab' when 'PE' then 'pei'
                  else lower(split_part(zone, '.', 2)) end as region from clean)
select dataset, series, region, variable, region || '_' || variable as name, lt as local_ts,
       date_diff('hour', timestamp '2018-01-02 00:00:00', lt) as step, value
from r where year(lt) = 2018 and dayofyear(lt) not in (1, 365)"""

_REGIONAL_SCHEMA = "dataset string, series string, variable string, local_ts timestamp_ntz, step bigint, " \
                   "value double, region string, name string"


def _write_series(spark: SparkSession, df: DataFrame, root: str) -> str:
    # Range partitioning on (region, name, step) keeps each file in step order and splits a hot name
    # over several tasks instead of sending it whole to one.
    out = df.repartitionByRange("region", "name", "step").sortWithinPartitions("region", "name", "step")
    return versioned.write(spark, out, root, partition_by=("region", "name"))


def series_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write prepared regional series, one folder per (region, name), replacing earlier output; read back."""
    df = regional_series(spark, folder).drop("variable")
    root = f"{work_root(spark)}/series_sink"
    _write_series(spark, df, root)
    schema = "dataset string, series string, local_ts timestamp_ntz, step bigint, value double, region string, " \
             "name string"
    back = versioned.read(spark, root, schema)
    return back.select("dataset", "series", "region", "name", "local_ts", "step", "value")


SERIES_SINK_SQL = f"""select dataset, series, region, name, local_ts, step, value from
({PREPARE_REGIONAL_SERIES_SQL})"""


def minmax_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Each series scaled to [0, 1] by its own minimum and maximum."""
    return SC.minmax_normalise(points(spark, folder))


MINMAX_NORMALISE_SQL = f"""with {CLEAN_POINTS_SQL},
s as (select dataset, series, min(value) lo, max(value) hi from clean group by all)
select dataset, series, t, case when value is null then null when hi = lo then 0.0
       else (value - lo) / (hi - lo) end as x, lo, hi from clean join s using (dataset, series)"""


def same_mean_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max values divided by their series mean."""
    return SC.same_mean_normalise(SC.minmax_normalise(points(spark, folder))).select("dataset", "series", "t", "y")


SAME_MEAN_NORMALISE_SQL = f"""with n as ({MINMAX_NORMALISE_SQL}),
m as (select dataset, series, avg(x) m from n group by all)
select dataset, series, t, case when m = 0 then null else x / m end as y from n join m using (dataset, series)"""


def _variables(spark: SparkSession, folder: str) -> DataFrame:
    return points(spark, folder).select("dataset", "series", "variable").dropDuplicates(["dataset", "series"])


def series_weighting(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max values times per-variable weights (floored at 1e-6; unlisted series weigh 1)."""
    pts = points(spark, folder)
    weights = SC.series_weights(pts.select("dataset", "series", "variable").dropDuplicates(["dataset", "series"]),
                                VARIABLE_WEIGHTS)
    return SC.series_weighting(SC.minmax_normalise(pts), weights).select("dataset", "series", "t", "w", "xw")


SERIES_WEIGHTING_SQL = f"""with {CLEAN_POINTS_SQL},
s as (select dataset, series, min(value) lo, max(value) hi, any_value(variable) var from clean group by all)
select dataset, series, t,
  case var when 'load' then 2.0 when 'ev_charging' then 1e-6 else 1.0 end as w,
  case when value is null then null when hi = lo then 0.0 else (value - lo) / (hi - lo) end
  * case var when 'load' then 2.0 when 'ev_charging' then 1e-6 else 1.0 end as xw
from clean join s using (dataset, series)"""


def denormalise(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip: weighted same-mean values mapped back to original units, rounded half-even to 3 places."""
    pts = points(spark, folder)
    norm = SC.same_mean_normalise(SC.minmax_normalise(pts))
    weights = SC.series_weights(pts.select("dataset", "series", "variable").dropDuplicates(["dataset", "series"]),
                                {"load": 2.0})
    z = SC.series_weighting(norm, weights, x="y").withColumnRenamed("xw", "z")
    kept = z.filter(F.col("z").isNotNull() & (F.col("m") > 0))
    back = SC.denormalise(kept, "z", m="m", w="w", decimals=3)
    return back.select("dataset", "series", "t", "value_back")


DENORMALISE_SQL = f"""with {CLEAN_POINTS_SQL}
select dataset, series, t, round_even(value, 3) as value_back from clean
where value is not null and (dataset, series) in (
  select dataset, series from clean group by all having max(value) > min(value))"""


def zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each series standardised by its mean and population deviation (0 counts as 1)."""
    return SC.zscore(points(spark, folder))


ZSCORE_SQL = f"""with {CLEAN_POINTS_SQL},
s as (select dataset, series, avg(value) mu, case when stddev_pop(value) = 0 then 1 else stddev_pop(value) end sg
      from clean group by all)
select dataset, series, t, (value - mu) / sg as z from clean join s using (dataset, series)"""


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps filled linearly by hour; trailing gaps hold the last value; leading gaps stay NULL."""
    return TS.interpolate_linear(points(spark, folder))


def infer_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Step length of each series from its first two distinct reading times."""
    return TS.infer_resolution(read_table(spark, folder, "weather_points"))


INFER_RESOLUTION_SQL = """with d as (select distinct dataset, series, ts from weather_points),
f as (select dataset, series, min(ts) t0 from d group by all),
s as (select d.dataset, d.series, min(d.ts) t1 from d join f using (dataset, series) where d.ts > f.t0 group by all)
select dataset, series, date_diff('second', t0, t1) / 3600.0 as resolution_h,
  case when t1 is not null and 24.0 / (date_diff('second', t0, t1) / 3600.0) = floor(24.0 / (date_diff('second', t0, t1) / 3600.0))
       then cast(24.0 / (date_diff('second', t0, t1) / 3600.0) as bigint) end as steps_per_period,
  t1 is not null and 24.0 / (date_diff('second', t0, t1) / 3600.0) = floor(24.0 / (date_diff('second', t0, t1) / 3600.0)) as ok
from f left join s using (dataset, series)"""


def series_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: kept hours, missing hours over the delivered year span, NULL and NaN readings."""
    wp = read_table(spark, folder, "weather_points")
    merged = latest_per_key(wp, ["dataset", "series", "ts"], ["value"])
    return TS.series_validate(merged, f"{STUDY_YEAR}-01-01 00:00:00", f"{STUDY_YEAR + 1}-01-01 04:00:00")


SERIES_VALIDATE_SQL = """with m as (select dataset, series, ts, arg_max({'v': value}, (received_at, obs_id)).v as value
  from weather_points group by all)
select dataset, series, count(*) as n_hours, 8765 - count(*) as n_missing,
  count(*) filter (where value is null) as n_null, count(*) filter (where isnan(value)) as n_nan,
  (8765 - count(*)) = 0 and count(*) filter (where value is null) = 0 and count(*) filter (where isnan(value)) = 0 as ok
from m group by all"""


def series_align(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of a dataset for every one of its series, NULL where absent."""
    return TS.series_align(points(spark, folder))


SERIES_ALIGN_SQL = f"""with {CLEAN_POINTS_SQL},
g as (select c.dataset, s.series, unnest(range(0, max(c.t) + 1)) as t
      from clean c join (select distinct dataset, series from clean) s using (dataset) group by c.dataset, s.series)
select g.dataset, g.t, g.series, clean.value from g left join clean using (dataset, series, t)"""


def duration_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' values from highest to lowest with a 0-based rank."""
    return TS.duration_curve(points(spark, folder))


DURATION_CURVE_SQL = f"""with {CLEAN_POINTS_SQL}
select dataset, series, row_number() over (partition by dataset, series order by value desc) - 1 as rank, value
from clean where value is not null"""


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of each series (rank error at most 1e-4 n)."""
    return TS.approx_quantiles(points(spark, folder), QUANTILES)


def extreme_peak_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per series the day holding its highest and lowest single value."""
    return X.peak_periods(points(spark, folder, YEAR_HOURS), YEAR_HOURS)


EXTREME_PEAK_PERIODS_SQL = f"""with {CLEAN_POINTS_SQL},
c as (select * from clean where value is not null and t >= 0 and t < 8760)
select dataset, series, floor(arg_max(t, (value, -t)) / 24)::bigint as max_period, max(value) as max_value,
       floor(arg_min(t, (value, t)) / 24)::bigint as min_period, min(value) as min_value from c group by all"""


def extreme_mean_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per series the day with the highest and the lowest mean."""
    return X.mean_periods(points(spark, folder, YEAR_HOURS), YEAR_HOURS)


EXTREME_MEAN_PERIODS_SQL = f"""with {CLEAN_POINTS_SQL},
d as (select dataset, series, floor(t / 24)::bigint p, avg(value) m from clean
      where value is not null and t >= 0 and t < 8760 group by all)
select dataset, series, arg_max(p, (m, -p)) max_period, max(m) max_mean, arg_min(p, (m, p)) min_period,
       min(m) min_mean from d group by all"""


def max_mean_block(spark: SparkSession, folder: str) -> DataFrame:
    """Per series the 7-day block with the highest mean, listed day by day."""
    return X.max_mean_block(points(spark, folder, YEAR_HOURS), days=7, horizon=YEAR_HOURS)


MAX_MEAN_BLOCK_SQL = f"""with {CLEAN_POINTS_SQL},
b as (select dataset, series, floor(t / 168)::bigint b, avg(value) m from clean
      where value is not null and t >= 0 and t < 8736 and t % 168 < 167 group by all),
w as (select s.dataset, s.series, coalesce(arg_max(b.b, (b.m, -b.b)) filter (where b.m > 0), 0) as block
      from (select distinct dataset, series from clean) s left join b using (dataset, series) group by all)
select dataset, series, block, unnest(range(block * 7, block * 7 + 7)) as period_idx from w"""


def feature_period_union(spark: SparkSession, folder: str) -> DataFrame:
    """Forced days, then per series (by name) peak max, peak min, mean max and mean min periods, without repeats."""
    pts = points(spark, folder, YEAR_HOURS)
    datasets = pts.select("dataset").distinct()
    forced = datasets.select(
        "dataset",
        F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(d).alias("day")) for i, d in enumerate(FORCED_DAYS)]))
        .alias("_f"),
    ).select("dataset", F.col("_f.rank").alias("rank"),
             F.floor((F.col("_f.day") + DAY_TO_INDEX) / 1).cast("bigint").alias("period_idx"))
    cands = X.pick_list(X.peak_periods(pts, YEAR_HOURS), X.mean_periods(pts, YEAR_HOURS), forced)
    return X.first_picks(cands)


def period_unstack(spark: SparkSession, folder: str) -> DataFrame:
    """Each series cut into 24-hour periods, the last one padded from the head."""
    return P.period_unstack(points(spark, folder))


PERIOD_UNSTACK_SQL = f"""with {CLEAN_POINTS_SQL},
c as (select * from clean where t >= 0),
n as (select dataset, max(t) + 1 as n from c group by all),
g as (select dataset, series, n, unnest(range(0, cast(ceil(n / 24.0) * 24 as bigint))) as t
      from (select distinct dataset, series from c) join n using (dataset))
select g.dataset, g.series, floor(g.t / 24)::bigint as period_idx, (g.t % 24)::int as step, c.value,
       g.t >= g.n as is_pad
from g left join c on c.dataset = g.dataset and c.series = g.series
  and c.t = case when g.t >= g.n then g.t - g.n else g.t end"""


def period_sum_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's profile followed by each series' daily sum."""
    cells = P.dense_cells(points(spark, folder, YEAR_HOURS), YEAR_HOURS)
    vectors = P.period_vectors(cells)
    periods = cells.select("dataset", "period_idx").distinct()
    return P.period_sum_features(vectors, periods)


def cluster_averaging(spark: SparkSession, folder: str) -> DataFrame:
    """Days grouped into 16 consecutive equal blocks, the remainder joining the last."""
    pts = points(spark, folder).filter(F.col("t") >= 0)
    periods = pts.groupBy("dataset").agg(F.ceil((F.max("t") + 1) / 24).cast("bigint").alias("n_periods"))
    return averaging(periods, 16)


CLUSTER_AVERAGING_SQL = f"""with {CLEAN_POINTS_SQL},
n as (select dataset, cast(ceil((max(t) + 1) / 24.0) as bigint) as np from clean where t >= 0 group by all),
p as (select dataset, np, least(16, np) as k, unnest(range(0, np)) as period_idx from n)
select dataset, period_idx, cast(least(floor(period_idx / floor(np / k)), k - 1) as int) as cluster from p"""


def ingest_weather_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load deliveries with the declared schema, quarantine bad rows, upsert into the current-values table.

    The delivery is merged twice to show that a replay (a restart after a stop) changes nothing.
    """
    from tessera.sources.tables import table_path
    from tessera.sources.weather import ingest_delivery

    root = fresh_folder(spark, "current_values")
    path = table_path(folder, "weather_points")
    ingest_delivery(spark, path, root)
    ingest_delivery(spark, path, root)
    return versioned.read(spark, root).select("dataset", "series", "ts", "value", "obs_id", "received_at")


INGEST_WEATHER_POINTS_SQL = """with good as (select * from weather_points
  where not (isnan(value) or (variable <> 'temperature' and value < 0) or (variable = 'cloud_cover' and value > 1))
     or value is null)
select dataset, series, ts, w.value, w.obs_id, w.received_at from (
  select dataset, series, ts, arg_max({'value': value, 'obs_id': obs_id, 'received_at': received_at},
                                      (received_at, obs_id)) as w from good group by all)"""
