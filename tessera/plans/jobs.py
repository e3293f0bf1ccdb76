"""Whole jobs: the reduction with every option, the count sweep, principal components, tables in the layout of
version 3.1, and the end-to-end reduce-and-apply run.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import day_label
from tessera.operators import cluster as C
from tessera.operators import evaluate as EV
from tessera.operators import extremes as X
from tessera.operators import pca as PCA
from tessera.operators import periods as P
from tessera.operators import represent as R
from tessera.operators import segments as SG
from tessera.operators import selection as SL
from tessera.operators import tables as TB
from tessera.operators.precluster import precluster_ward
from tessera.operators.scaling import minmax_normalise, same_mean_normalise, series_weights
from tessera.plans import databases as DB
from tessera.plans.common import DEFAULT_K, YEAR_HOURS, ClusterView, points, view_of, whole_span
from tessera.plans.prepare import DAY_TO_INDEX, VARIABLE_WEIGHTS
from tessera.plans.reduce import MINMAXMEAN_RULES, write_handoff
from tessera.session import cut_lineage, stored, work_root
from tessera.sources.tables import read_table

#: Principal components kept by the shipped reduction, and its final and test period counts.
PCA_COMPONENTS = 6
FINAL_PERIODS = 16
SWEEP_COUNTS = (1, 2, 4, 8, 16, 32)


# ---------------------------------------------------------------------------------------------------------
# Reduction with every option
# ---------------------------------------------------------------------------------------------------------

@dataclass(frozen=True)
class FitOptions:
    """Options of a typical-period fit."""

    k: int = DEFAULT_K
    method: str = "hierarchical"  # averaging, hierarchical, adjacent, kmeans, kmedoids, kmaxoids, predefined
    representation: str = "medoid"  # mean, medoid, maxoid, minmaxmean, distribution, distribution_minmax
    extremes: str = "new_centre"  # none, append, new_centre, replace
    extreme_kinds: tuple[str, ...] = ("peak_max",)
    rescale: bool = True
    segments: int | None = 10
    weights: dict[str, float] = field(default_factory=lambda: dict(VARIABLE_WEIGHTS))
    duration_sorted: bool = False  # compare the sorted values of each day
    period_sums: bool = False  # compare each series' daily sums too
    same_mean: bool = False  # compare series after each is divided by its mean


def _assign(view: ClusterView, opts: FitOptions) -> DataFrame:
    m = opts.method
    if m == "averaging":
        return C.cluster_averaging(view.periods, opts.k)
    if m == "hierarchical":
        return C.cluster_hierarchical(view.distances, opts.k)
    if m == "adjacent":
        return C.cluster_adjacent(view.distances, opts.k)
    if m == "kmeans":
        return C.cluster_kmeans(view.distances, opts.k)
    if m == "kmedoids":
        return C.cluster_kmedoids(view.distances, opts.k).drop("medoid")
    if m == "kmaxoids":
        return C.cluster_kmaxoids(view.distances, opts.k).drop("maxoid")
    raise ValueError(f"unknown clustering method {m!r}")


def _represent(view: ClusterView, a: DataFrame, opts: FitOptions) -> tuple[DataFrame, DataFrame]:
    """(centres (dataset, cluster, series, step, value), chosen member per cluster (dataset, cluster,
    centre_period))."""
    meds = C.medoids(view.pairs, a).select("dataset", "cluster", F.col("medoid").alias("centre_period"))
    r = opts.representation
    if r == "mean":
        return R.represent_mean(view.cells, a), meds
    if r == "medoid":
        return R.represent_period(view.cells, meds, "centre_period"), meds
    if r == "maxoid":
        mx = C.maxoids(view.pairs, a).select("dataset", "cluster", F.col("maxoid").alias("centre_period"))
        return R.represent_period(view.cells, mx, "centre_period"), mx
    if r == "minmaxmean":
        mapping = F.create_map(*[x for k, v in MINMAXMEAN_RULES.items() for x in (F.lit(k), F.lit(v))])
        rules = view.points.select("dataset", "series", "variable").dropDuplicates(["dataset", "series"]).select(
            "dataset", "series", F.coalesce(mapping[F.col("variable")], F.lit("mean")).alias("rule"))
        return R.represent_minmaxmean(view.cells, a, rules), meds
    if r in ("distribution", "distribution_minmax"):
        return R.represent_distribution(view.cells, a, pin_extremes=r.endswith("minmax")), meds
    if r == "distribution_global":
        return R.represent_distribution_global(view.vectors, view.cells, a), meds
    raise ValueError(f"unknown representation {r!r}")


def fit_typical_periods(view: ClusterView, opts: FitOptions, grouping: DataFrame | None = None) -> dict[str, DataFrame]:
    """Cluster (or take ``grouping``: period_idx, cluster, and dataset if it differs between them), represent, add extremes, rescale, weight and segment.  Returns the frames of the fit:
    ``assignment``, ``centres``, ``labels`` (dataset, cluster, period standing for it), ``weights``,
    ``typical`` (segmented when asked)."""
    if (grouping is None) == (opts.method == "predefined"):
        raise ValueError("the method predefined needs a grouping, and only it takes one")
    if grouping is None:
        a = cut_lineage(_assign(view, opts))
    else:
        every = view.vectors.select("dataset", "period_idx").distinct()
        a = cut_lineage(every.join(grouping, [c for c in ("dataset", "period_idx") if c in grouping.columns]).select("dataset", "period_idx", "cluster"))
    centres, chosen = _represent(view, a, opts)
    extreme_clusters = None
    if opts.extremes != "none":
        peaks = X.peak_periods(view.points, None)
        means = X.mean_periods(view.points, None)
        picks = X.first_picks(X.pick_list(peaks, means, None, kinds=opts.extreme_kinds))
        picks = X.drop_centre_equal(picks, view.pairs, chosen)
        k = a.groupBy("dataset").agg((F.max("cluster") + 1).alias("k"))
        ex = X.number_extremes(picks, k)
        if opts.extremes == "replace":
            centres = X.extreme_replace_centre(centres, a, ex, view.cells).drop("replaced")
        else:
            if opts.extremes == "append":
                a = X.extreme_append(a, ex)
            else:
                a = X.extreme_new_centre(a, ex, view.pairs, chosen)
            ex_centres = R.represent_period(view.cells, ex.select("dataset", "cluster", "period_idx"), "period_idx")
            centres = centres.unionByName(ex_centres)
            chosen = chosen.unionByName(ex.select("dataset", "cluster", F.col("period_idx").alias("centre_period")))
            extreme_clusters = ex.select("dataset", "cluster")
            a = cut_lineage(a.select("dataset", "period_idx", "cluster"))
    sizes = R.cluster_sizes(a)
    if opts.rescale:
        originals = view.cells.groupBy("dataset", "series").agg(F.sum("x").alias("total"))
        if opts.same_mean:
            originals = originals.join(same_mean_bounds(view), ["dataset", "series"])
        centres = EV.rescale_to_mean(centres, sizes, originals, extreme_clusters=extreme_clusters).drop("converged")
    centres = cut_lineage(centres)
    hours = view.vectors.groupBy("dataset").agg(F.max(F.col("period_idx") * 24 + F.col("n_real")).alias("n"))
    weights = EV.cluster_weights(a, hours)
    labels = chosen.select("dataset", "cluster", day_label(F.col("centre_period") + 1).alias("season"))
    if opts.segments:
        typical = SG.segment_periods(centres, opts.segments)
    else:
        typical = centres.select("dataset", "cluster", F.col("step").alias("segment"),
                                 F.col("step").alias("start_step"), F.lit(1).alias("duration"), "series", "value")
    return {"assignment": a, "centres": centres, "labels": labels, "weights": weights, "typical": typical}


def same_mean_bounds(view: ClusterView) -> DataFrame:
    """(dataset, series, upper): how far rescaled values may rise when series are compared by their mean.

    The bound is the ratio of a series' raw maximum to its raw mean, times its mean on the scale of 0 to 1.
    """
    raw = view.points.filter("t >= 0").groupBy("dataset", "series").agg(F.avg("value").alias("mean"))
    lo, hi, mean = F.col("lo"), F.col("hi"), F.col("mean")
    return raw.join(view.stats, ["dataset", "series"]).select(
        "dataset", "series", F.coalesce(F.try_divide(hi, mean) * F.try_divide(mean - lo, hi - lo), F.lit(1.0)).alias("upper"))


def typical_periods_fit(spark: SparkSession, folder: str, opts: FitOptions | None = None, grouping: DataFrame | None = None) -> DataFrame:
    """A fit with the given options; by default weighted series, Ward, medoids, peak days as new centres, rescaling
    and 10 segments.  Rows: typical values in original units per (dataset, cluster, segment, series), with the
    cluster's weight and season label.  A last day of fewer than 24 hours weighs its share.

    ``grouping`` (period_idx, cluster, perhaps dataset) replaces the clustering when the method is ``predefined``.
    """
    opts = opts or FitOptions()
    pts = whole_span(spark, folder)
    weights = series_weights(pts.select("dataset", "series", "variable").dropDuplicates(["dataset", "series"]), opts.weights)
    if opts.same_mean:
        means = same_mean_normalise(minmax_normalise(pts.filter("t >= 0"))).groupBy("dataset", "series").agg(F.max("m").alias("m"))
        weights = weights.join(means, ["dataset", "series"]).select("dataset", "series", F.coalesce(F.try_divide("w", "m"), "w").alias("w"))
    view = view_of(pts, None, sort_within_series=opts.duration_sorted, period_sums=opts.period_sums, series_weights=weights)
    fit = fit_typical_periods(view, opts, grouping)
    typ = fit["typical"].join(view.stats, ["dataset", "series"]).withColumn(
        "value", F.col("value") * (F.col("hi") - F.col("lo")) + F.col("lo")
    )
    return typ.join(fit["weights"], ["dataset", "cluster"]).join(fit["labels"], ["dataset", "cluster"]).select(
        "dataset", "cluster", "season", "weight", "segment", "start_step", "duration", "series", "value"
    )


def period_count_sweep(spark: SparkSession, folder: str, counts: tuple[int, ...] = SWEEP_COUNTS) -> DataFrame:
    """Repeats the selection of typical days for each count and scores it on all original series.

    Returns dataset, k and the root mean square over the series of rmse, rmse_duration and mae, on values scaled to 0..1.
    """
    pts = whole_span(spark, folder)
    chosen = stored(select_days(_components(pts), counts)[0], "selections")
    vectors = stored(P.period_profiles(pts), "period-profiles")
    return EV.total_accuracy(SL.selection_accuracy(vectors, chosen), SL.BY)


def pca_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's standardised series projected on their top (up to six) principal components."""
    return PCA.pca_scores(points(spark, folder, YEAR_HOURS), YEAR_HOURS, PCA_COMPONENTS)


def _components(pts: DataFrame, components: int = PCA_COMPONENTS, groups: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Principal components of each dataset's whole span as points (dataset, series, t, value).

    ``groups`` names the variables that are projected together; other variables take no part.  By default all are one group.
    """
    if groups is None:
        scores, name = PCA.pca_scores(pts, None, components), F.format_string("pc%d", F.col("component"))
    else:
        group_of = F.coalesce(*[F.when(F.col("variable").isin(*variables), F.lit(group)) for group, variables in groups.items()])
        members = pts.select("dataset", "series", group_of.alias("group")).filter("group is not null").dropDuplicates(["dataset", "series"])
        scores, name = PCA.pca_scores(pts, None, components, members), F.format_string("%s_pc%d", F.col("group"), F.col("component"))
    return scores.select("dataset", name.alias("series"), "t", F.col("score").alias("value"))


def select_days(features: DataFrame, counts: tuple[int, ...], forced_days: tuple[int, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Ward selections of ``counts`` days each from series of features, min-max scaled, over each dataset's whole span.

    ``forced_days`` (of the year) become centres of their own and use up places of the count.  Returns which day stands for
    each day (dataset, k, period_idx, centre_period), and each dataset's hours (dataset, n).
    """
    view = view_of(features, None)
    room = {count: max(1, count - len(forced_days)) for count in counts}
    cuts = C.cluster_sweep(view.distances, sorted(set(room.values()))).withColumnRenamed("k", "room")
    places = spark_table(features, [(count, clusters) for count, clusters in room.items()], "k int, room int")
    hours = stored(view.points.groupBy("dataset").agg((F.max("t") + 1).alias("n")), "dataset-hours")
    chosen = SL.own_centres(view.pairs, stored(cuts.join(places, "room").drop("room"), "ward-cuts"), hours)
    if forced_days:
        days = spark_table(features, [(i, day + DAY_TO_INDEX) for i, day in enumerate(forced_days)], "priority int, period_idx long")
        inside = view.periods.crossJoin(days).filter(F.col("period_idx").between(0, F.col("n_periods") - 1)).drop("n_periods")
        chosen = SL.with_extremes(stored(chosen, "medoids"), view.pairs, inside)
    return chosen, hours


def spark_table(like: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    return like.sparkSession.createDataFrame(rows, schema)


def _handoff_frames(chosen: DataFrame, hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(weights, sequence) per dataset of a selection, seasons being labelled by their representative day."""
    season = day_label(F.col("centre_period") - DAY_TO_INDEX).alias("season")
    chosen = stored(chosen, "typical-days")
    return SL.season_weights(chosen, hours).select("dataset", season, "weight"), chosen.select("dataset", F.col("period_idx").alias("position"), season)


def select_typical_days(spark: SparkSession, folder: str, count: int = FINAL_PERIODS, forced_days: tuple[int, ...] = (),
                        groups: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The whole reduction over each dataset's whole span: principal components, min-max scaling, Ward into ``count`` days,
    ``forced_days`` among them, weights and day sequence per dataset, written as hand-off tables."""
    chosen = select_days(_components(whole_span(spark, folder), groups=groups), (count,), forced_days)
    return write_handoff(spark, *_handoff_frames(*chosen), f"{work_root(spark)}/typical_days")


# ---------------------------------------------------------------------------------------------------------
# Pre-clustered Ward for very long histories
# ---------------------------------------------------------------------------------------------------------

MICRO_CLUSTERS = 48


def approx_ward_precluster(spark: SparkSession, folder: str, micro_clusters: int = MICRO_CLUSTERS) -> DataFrame:
    """Approximate Ward for datasets with too many periods for the exact pair table.

    Periods are first grouped into ``micro_clusters`` groups by k-means, without a pair table, until no period moves; then
    the group means are merged by Ward with the groups' sizes as weights.
    """
    pts = stored(points(spark, folder).select("dataset", "series", "t", "value"), "clean-points")
    return precluster_ward(stored(P.period_profiles(pts), "period-profiles"), DEFAULT_K, micro_clusters)


# ---------------------------------------------------------------------------------------------------------
# Databases
# ---------------------------------------------------------------------------------------------------------

#: Target 3.1 layout of each table: model table name and its columns with types.
TARGET_3_1 = {
    "model_meta": ("MetaData", {"element": "string", "value": "double", "notes": "string"}),
    "demand_shares": ("DemandSpecificDistribution", {"region": "string", "period": "bigint", "season": "string",
                                                     "tod": "string", "demand_name": "string", "dsd": "double",
                                                     "notes": "string"}),
    "demand_totals": ("Demand", {"region": "string", "period": "bigint", "commodity": "string", "demand": "double",
                                 "units": "string", "notes": "string"}),
    "capacity_factors": ("CapacityFactorTech", {"region": "string", "period": "bigint", "season": "string",
                                                "tod": "string", "tech": "string", "factor": "double",
                                                "notes": "string"}),
    "seasonal_limits": ("SeasonalActivity", {"region": "string", "period": "bigint",
                                                        "season": "string", "tech": "string", "kind": "string",
                                                        "act": "double", "notes": "string"}),
    "model_techs": ("Technology", {"tech": "string", "flag": "string", "sector": "string",
                                   "description": "string", "reference": "string", "unlim_cap": "bigint",
                                   "annual": "bigint", "reserve": "bigint", "curtail": "bigint",
                                   "retire": "bigint", "flex": "bigint", "exchange": "bigint"}),
}
#: Column names of older dialects and their 3.1 names.
RENAMES = {"regions": "region", "periods": "period", "season_name": "season", "time_of_day_name": "tod",
           "dds": "dsd"}
#: Integer flags default to 0 in 3.1.
DEFAULTS = {"unlim_cap": 0, "annual": 0, "reserve": 0, "curtail": 0, "retire": 0, "flex": 0, "exchange": 0}


#: All tables of a 3.1 database, in the order in which they are created.
TABLES_3_1 = """
MetaData MetaDataReal SeasonLabel SectorLabel CapacityCredit CapacityFactorProcess CapacityFactorTech CapacityToActivity Commodity
CommodityType ConstructionInput CostEmission CostFixed CostInvest CostVariable Demand DemandSpecificDistribution EndOfLifeOutput
Efficiency EfficiencyVariable EmissionActivity EmissionEmbodied EmissionEndOfLife ExistingCapacity TechGroup LoanLifetimeProcess
LoanRate LifetimeProcess LifetimeTech Operator OutputDualVariable OutputObjective OutputCurtailment OutputNetCapacity
OutputBuiltCapacity OutputRetiredCapacity OutputFlowIn OutputFlowOut OutputStorageLevel OutputEmission OutputCost
LimitGrowthCapacity LimitDegrowthCapacity LimitGrowthNewCapacity LimitDegrowthNewCapacity LimitGrowthNewCapacityDelta
LimitDegrowthNewCapacityDelta LimitStorageLevelFraction LimitActivity LimitActivityShare LimitAnnualCapacityFactor LimitCapacity
LimitCapacityShare LimitNewCapacity LimitNewCapacityShare LimitResource LimitSeasonalCapacityFactor LimitTechInputSplit
LimitTechInputSplitAnnual LimitTechOutputSplit LimitTechOutputSplitAnnual LimitEmission LinkedTech PlanningReserveMargin
RampDownHourly RampUpHourly Region ReserveCapacityDerate TimeSegmentFraction StorageDuration LifetimeSurvivalCurve TechnologyType
TimeNext TimeOfDay TimePeriod TimeSeason TimeSeasonSequential TimePeriodType RPSRequirement TechGroupMember Technology DataSource
DataQualityCredibility DataQualityGeography DataQualityStructure DataQualityTechnology DataQualityTime DataSet
""".split()
#: Lookup rows that every 3.1 database starts with: code and description.
SEEDED = {
    "CommodityType": {"s": "source commodity", "a": "annual commodity", "p": "physical commodity", "d": "demand commodity",
                      "e": "emissions commodity", "w": "waste commodity", "wa": "waste annual commodity", "wp": "waste physical commodity"},
    "Operator": {"e": "equal to", "le": "less than or equal to", "ge": "greater than or equal to"},
    "TechnologyType": {"p": "production technology", "pb": "baseload production technology", "ps": "storage production technology"},
    "TimePeriodType": {"e": "existing vintages", "f": "future"},
} | {table: {"1": "excellent", "2": "good", "3": "acceptable", "4": "lacking", "5": "unacceptable"} for table in TABLES_3_1 if table.startswith("DataQuality")}
#: The version that a conformed database states, whatever it was before.
TARGET_VERSION = {"DB_MAJOR": 3.0, "DB_MINOR": 1.0}
#: Metadata that a database gets unless it has its own.
DEFAULT_METADATA = {"MetaData": {"days_per_period": 365.0}, "MetaDataReal": {"global_discount_rate": 0.03, "default_loan_rate": 0.03}}


def schema_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Every database in the 3.1 layout: renamed columns resolved, defaults filled, missing columns NULL, all tables there.

    Tables differ in their columns, so ``row`` holds a row's columns as JSON, NULLs included.  Seeded rows have no
    ``row_id``; a table without rows is one line whose ``row`` is NULL.  Seasonal activity limits have no table in 3.1 and
    keep their older names, MinSeasonalActivity and MaxSeasonalActivity.
    """
    tables = DB.read_table_set(spark, folder)
    dbs = stored(TB.all_dbs(*tables.values()), "databases")
    meta = lambda element, value: json.dumps({"element": element, "value": value, "notes": None})
    seeds = [(table, None, json.dumps({"code": code, "description": text})) for table, rows in SEEDED.items() for code, text in rows.items()]
    seeds += [("MetaData", None, meta(element, value)) for element, value in TARGET_VERSION.items()]
    seeds += [(table, element, meta(element, value)) for table, rows in DEFAULT_METADATA.items() for element, value in rows.items()]
    own = tables["model_meta"].select("db", "element").distinct()
    seeded = dbs.crossJoin(spark.createDataFrame(seeds, "table string, element string, row string")).join(own, ["db", "element"], "left_anti")
    out = seeded.select("db", "table", F.lit(None).cast("bigint").alias("row_id"), "row")
    for name, df in tables.items():
        target, cols = TARGET_3_1[name]
        conf = TB.schema_conform(df, {"db": "string", "row_id": "bigint", **cols}, RENAMES, DEFAULTS)
        if name == "model_meta":
            conf = conf.filter(~F.coalesce(F.col("element").isin(*TARGET_VERSION), F.lit(False)))
        table = F.concat(F.initcap("kind"), F.lit(target)) if name == "seasonal_limits" else F.lit(target)
        out = out.unionByName(conf.select("db", table.alias("table"), "row_id", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row")))
    every = dbs.crossJoin(spark.createDataFrame([(table,) for table in TABLES_3_1], "table string"))
    empty = every.join(out.select("db", "table").distinct(), ["db", "table"], "left_anti")
    return out.unionByName(empty, allowMissingColumns=True)


def reduce_and_apply_all(spark: SparkSession, folder: str, dataset: str = "base") -> DataFrame:
    """Select typical days for every dataset, then rewrite every database with the selection of ``dataset`` (the
    national data set by default).  Returns all rewritten rows, read back from the written copies."""
    weights, sequence = (stored(frame, "handoff") for frame in _handoff_frames(*select_days(_components(whole_span(spark, folder)), (FINAL_PERIODS,))))
    write_handoff(spark, weights, sequence, f"{work_root(spark)}/reduce_and_apply/handoff")
    number = F.lit(0).cast("bigint").alias("selection_id")
    mine = F.col("dataset") == dataset
    done = DB.apply_selections(spark, folder, weights.filter(mine).select(number, "season", "weight"),
                               sequence.filter(mine).select(number, "position", "season"), ("3.1", *DB.OLDER))
    parts = [DB.long_rows(tables).withColumn("dialect", F.lit(dialect)) for dialect, tables in done.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
