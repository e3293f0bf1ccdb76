"""Jobs over readings of several weather years (table ``weather_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import ntz, year_start
from tessera.plans.common import STUDY_YEAR, YEAR_HOURS
from tessera.session import stored
from tessera.sources.tables import read_table
from tessera.sources.weather import clean_points

KEY = ["dataset", "series"]


def month_distances(clean: DataFrame) -> DataFrame:
    """(dataset, month, year, distance): how far a year's days of a month are from those of all years, summed over series.

    For each series, the distribution of the year's daily means is compared with that of all years at the year's own
    days; a year without values has distance 1.  ``clean``: (dataset, series, ts, value).
    """
    days = clean.groupBy(*KEY, F.year("ts").alias("year"), F.month("ts").alias("month"), F.to_date("ts").alias("day")).agg(
        F.round(F.avg("value"), 9).alias("mean")).filter("mean is not null")
    month = Window.partitionBy(*KEY, "month").orderBy("mean")  # a month's days over all years
    own = Window.partitionBy(*KEY, "month", "year").orderBy("mean")
    apart = days.select(*KEY, "month", "year", F.abs(F.cume_dist().over(month) - F.cume_dist().over(own)).alias("gap"))
    apart = apart.groupBy(*KEY, "month", "year").agg(F.avg("gap").alias("distance"))
    years = clean.select("dataset", F.year("ts").alias("year")).distinct()
    every = clean.select(*KEY).distinct().join(years, "dataset").withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return every.join(apart, [*KEY, "month", "year"], "left").groupBy("dataset", "month", "year").agg(
        F.sum(F.coalesce("distance", F.lit(1.0))).alias("distance"))


def typical_weather_year(spark: SparkSession, folder: str) -> DataFrame:
    """One year of 365 days per series, each month taken from the year whose days are most like the long-term record.

    All series of a dataset take a month from the same year, the earliest among equals; 29 February is left out.
    """
    clean = clean_points(read_table(spark, folder, "weather_history")).select(*KEY, "ts", "value")
    clean = stored(clean.filter(~((F.month("ts") == 2) & (F.dayofmonth("ts") == 29))), "clean-history")
    distances = stored(month_distances(clean), "month-distances")
    least = distances.groupBy("dataset", "month").agg(F.min("distance").alias("least"))
    chosen = distances.join(least, ["dataset", "month"]).filter(F.col("distance") - F.col("least") < 1e-9).groupBy("dataset", "month").agg(
        F.min("year").alias("year"))
    at = ntz(year_start(STUDY_YEAR)) + F.make_dt_interval(F.lit(0), F.col("t").cast("int"))  # a year without 29 February
    hours = spark.range(YEAR_HOURS).select(F.col("id").alias("t")).withColumn("at", at)
    hours = chosen.join(hours, chosen["month"] == F.month("at")).select("dataset", "t", "year", F.make_timestamp_ntz(
        F.col("year"), F.month("at"), F.dayofmonth("at"), F.hour("at"), F.lit(0), F.lit(0)).alias("ts"))
    return clean.select(*KEY).distinct().join(hours, "dataset").join(clean, [*KEY, "ts"], "left").select(*KEY, "t", "year", "value")


TYPICAL_WEATHER_YEAR_SQL = """with clean as (select dataset, series, ts, case when isnan(w.v) then null else w.v end as value
  from (select dataset, series, ts, arg_max({'v': value}, (received_at, obs_id)) as w from weather_history group by all)
  where not (month(ts) = 2 and day(ts) = 29)),
days as (select dataset, series, year(ts) as y, month(ts) as m, cast(ts as date) as day, round(avg(value), 9) as mean
  from clean group by all having avg(value) is not null),
gaps as (select dataset, series, y, m, abs(cume_dist() over (partition by dataset, series, m order by mean)
  - cume_dist() over (partition by dataset, series, m, y order by mean)) as gap from days),
near as (select dataset, series, y, m, avg(gap) as d from gaps group by all),
every as (select distinct s.dataset, s.series, y.y, m.m from clean s
  join (select distinct dataset, year(ts) as y from clean) y using (dataset) cross join range(1, 13) m(m)),
total as (select dataset, m, y, sum(coalesce(d, 1)) as d from every left join near using (dataset, series, y, m) group by all),
chosen as (select dataset, m, min(y) as y from (select *, min(d) over (partition by dataset, m) as least from total)
  where d - least < 1e-9 group by all),
hours as (select t, timestamp '2018-01-01 00:00:00' + to_hours(t) as at from range(8760) r(t))
select s.dataset, s.series, h.t, c.y as year, clean.value
from (select distinct dataset, series from clean) s join chosen c using (dataset) join hours h on month(h.at) = c.m
left join clean on clean.dataset = s.dataset and clean.series = s.series
  and clean.ts = make_timestamp(c.y, month(h.at), day(h.at), hour(h.at), 0, 0)"""
