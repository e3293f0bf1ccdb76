"""Jobs that reduce each dataset's year of hourly series to a few weighted typical days.

Every function takes (spark, folder) and reads ``weather_points`` from ``folder``.  They share one clustering
view (profiles, period distances) and the default Ward clustering into 16 days numbered by earliest
member; the jobs differ in what they derive from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import day_label, season_label
from tessera.operators import cluster as C
from tessera.operators import evaluate as EV
from tessera.operators import extremes as X
from tessera.operators import represent as R
from tessera.operators import segments as SG
from tessera.plans.common import DEFAULT_K, YEAR_HOURS, ClusterView, cluster_view, view_of, ward_assignment
from tessera.session import cut_lineage, stored, work_root
from tessera.sources import versioned
from tessera.sources.tables import read_table

#: Representation rule per variable for the min/max/mean centre.
MINMAXMEAN_RULES = {"load": "max", "temperature": "min"}
#: Segments per typical day when segmenting.
SEGMENTS = 10


def _ward(spark, folder, horizon=YEAR_HOURS) -> tuple[ClusterView, DataFrame]:
    view = cluster_view(spark, folder, horizon)
    return view, ward_assignment(view)


def cluster_hierarchical(spark: SparkSession, folder: str) -> DataFrame:
    """Ward clustering of every dataset's daily profiles into 16 groups."""
    _, a = _ward(spark, folder)
    return a


def cluster_adjacent(spark: SparkSession, folder: str) -> DataFrame:
    """Ward clustering where only runs of consecutive days may merge."""
    view = cluster_view(spark, folder, YEAR_HOURS)
    return C.cluster_adjacent(view.distances, DEFAULT_K)


def cluster_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """k-means clustering into 16 groups (best of 10 seeded restarts)."""
    view = cluster_view(spark, folder, YEAR_HOURS)
    return C.cluster_kmeans(view.distances, DEFAULT_K)


def cluster_kmedoids(spark: SparkSession, folder: str) -> DataFrame:
    """k-medoids clustering into 16 groups around real days."""
    view = cluster_view(spark, folder, YEAR_HOURS)
    return C.cluster_kmedoids(view.distances, DEFAULT_K)


def cluster_kmaxoids(spark: SparkSession, folder: str) -> DataFrame:
    """k-maxoids clustering into 16 groups: centres are members far from the other centres."""
    view = cluster_view(spark, folder, horizon=None)
    return C.cluster_kmaxoids(view.distances, DEFAULT_K)


def cluster_duration_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Ward clustering of profiles sorted within each series and day; the centre of each cluster is the
    (unsorted) member whose sorted profile lies nearest the cluster's sorted mean."""
    view = cluster_view(spark, folder, None, sort_within_series=True)
    a = cut_lineage(C.cluster_hierarchical(view.distances, DEFAULT_K))
    centres = C.nearest_to_mean(view.pairs, a)
    return a.join(centres, ["dataset", "cluster"]).select("dataset", "period_idx", "cluster", "centre_period")


def cluster_predefined(spark: SparkSession, folder: str) -> DataFrame:
    """Stored groupings of days (single-day selections) applied to every dataset, with each group's medoid."""
    from tessera.operators.tables import single_day

    view = cluster_view(spark, folder, YEAR_HOURS)
    sel = single_day(read_table(spark, folder, "day_selection")).select("selection_id").distinct()
    seq = read_table(spark, folder, "day_sequence").join(sel, "selection_id", "left_semi").select(
        "selection_id", (F.col("position") + 1).alias("period_idx"), "season"
    )
    groups = view.periods.select("dataset", "n_periods").crossJoin(seq).filter(
        F.col("period_idx") < F.col("n_periods")
    ).drop("n_periods")
    return C.cluster_predefined(view.pairs, groups)


def represent_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean profile of each Ward cluster."""
    view, a = _ward(spark, folder)
    return R.represent_mean(view.cells, a)


def represent_medoid(spark: SparkSession, folder: str) -> DataFrame:
    """Medoid day and size of each Ward cluster."""
    view, a = _ward(spark, folder)
    return C.medoids(view.pairs, a)


def represent_maxoid(spark: SparkSession, folder: str) -> DataFrame:
    """Maxoid day of each Ward cluster: the member farthest, in sum, from all days."""
    view, a = _ward(spark, folder)
    return C.maxoids(view.pairs, a)


def _rules(view: ClusterView) -> DataFrame:
    mapping = F.create_map(*[x for k, v in MINMAXMEAN_RULES.items() for x in (F.lit(k), F.lit(v))])
    return view.points.select("dataset", "series", "variable").dropDuplicates(["dataset", "series"]).select(
        "dataset", "series", F.coalesce(mapping[F.col("variable")], F.lit("mean")).alias("rule")
    )


def represent_minmaxmean(spark: SparkSession, folder: str) -> DataFrame:
    """Ward centres taking max for load, min for temperature, mean otherwise."""
    view, a = _ward(spark, folder)
    return R.represent_minmaxmean(view.cells, a, _rules(view))


def represent_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution-preserving Ward centres per cluster and series."""
    view, a = _ward(spark, folder)
    return R.represent_distribution(view.cells, a)


def represent_distribution_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution-preserving Ward centres with end bins at the cluster's true minimum and maximum."""
    view, a = _ward(spark, folder, horizon=None)
    return R.represent_distribution(view.cells, a, pin_extremes=True)


def represent_distribution_global(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution-preserving Ward centres over the whole series."""
    view, a = _ward(spark, folder, horizon=None)
    return R.represent_distribution_global(view.vectors, view.cells, a)


def _peak_extremes(view: ClusterView, a: DataFrame, horizon: int | None = YEAR_HOURS) -> tuple[DataFrame, DataFrame]:
    """Each series' max-value period as picks (series by name), less repeats and centre-equal profiles,
    numbered from k; returns (extremes, medoid centres)."""
    meds = stored(C.medoids(view.pairs, a).withColumnRenamed("medoid", "centre_period"), "medoids")
    peaks = X.peak_periods(view.points, horizon)
    picks = X.first_picks(X.pick_list(peaks, None, None, kinds=("peak_max",)))
    picks = X.drop_centre_equal(picks, view.pairs, meds)
    k = a.groupBy("dataset").agg((F.max("cluster") + 1).alias("k"))
    return stored(X.number_extremes(picks, k), "extreme-periods"), meds


def extreme_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ward clusters plus each series' peak day as a cluster of its own."""
    view, a = _ward(spark, folder)
    ex, _ = _peak_extremes(view, a)
    return X.extreme_append(a, ex)


def extreme_new_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Ward clusters plus peak days as new centres attracting closer days (last qualifying extreme wins)."""
    view, a = _ward(spark, folder)
    ex, meds = _peak_extremes(view, a)
    return X.extreme_new_centre(a, ex, view.pairs, meds)


def extreme_replace_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Medoid centres with the triggering series overwritten by each peak day's values."""
    view, a = _ward(spark, folder, horizon=None)
    ex, meds = _peak_extremes(view, a, horizon=None)
    centres = R.represent_period(view.cells, meds, "centre_period")
    return X.extreme_replace_centre(centres, a, ex, view.cells)


def _rescaled(view: ClusterView, a: DataFrame) -> DataFrame:
    centres = R.represent_mean(view.cells, a)
    originals = view.cells.groupBy("dataset", "series").agg(F.sum("x").alias("total"))
    return EV.rescale_to_mean(centres, R.cluster_sizes(a), originals)


def rescale_to_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean centres scaled and clipped until weighted totals match the originals (at most 20 rounds)."""
    view, a = _ward(spark, folder)
    return _rescaled(view, a)


def bounds_check(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose rescaled typical values leave the original range once mapped back."""
    view, a = _ward(spark, folder)
    return EV.bounds_check(_rescaled(view, a), view.stats)


def reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    """Full-length series rebuilt from mean centres, in original units."""
    view, a = _ward(spark, folder)
    centres = R.represent_mean(view.cells, a).join(view.stats, ["dataset", "series"]).withColumn(
        "value", F.col("value") * (F.col("hi") - F.col("lo")) + F.col("lo"))
    return EV.reconstruct(a, centres)


def reconstruct_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Full-length series rebuilt from the raw values of each day's medoid day."""
    view, a = _ward(spark, folder)
    meds = stored(C.medoids(view.pairs, a).select("dataset", "cluster", F.col("medoid").alias("period_idx")), "medoids")
    typical = view.cells.select("dataset", "series", "period_idx", "step", "t").join(meds, ["dataset", "period_idx"])
    raw = view.points.withColumn("period_idx", F.floor(F.col("t") / 24)).join(meds, ["dataset", "period_idx"], "left_semi")
    return EV.reconstruct(a, typical.join(raw.select("dataset", "series", "t", "value"), ["dataset", "series", "t"], "left").drop("t", "period_idx"))


def _accuracy(view: ClusterView, a: DataFrame) -> DataFrame:
    return EV.accuracy_indicators(view.vectors, a, R.represent_mean(view.cells, a))


def accuracy_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, duration-curve RMSE and MAE of the Ward reconstruction per series (normalised values)."""
    view, a = _ward(spark, folder)
    return _accuracy(view, a)


def total_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean square of each accuracy indicator over a dataset's series."""
    view, a = _ward(spark, folder)
    return EV.total_accuracy(_accuracy(view, a))


def _weights(view: ClusterView) -> DataFrame:
    a = ward_assignment(view)
    meds = C.medoids(view.pairs, a)
    n = view.vectors.groupBy("dataset").agg(F.max(F.col("period_idx") * 24 + F.col("n_real")).alias("n"))
    w = EV.cluster_weights(a, n)
    return w.join(meds, ["dataset", "cluster"]).select(
        "dataset", day_label(F.col("medoid") + 1).alias("season"), "weight"
    )


def cluster_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Days per Ward cluster over each dataset's whole span (a partial last day counts its fraction),
    labelled by the medoid day."""
    return _weights(cluster_view(spark, folder, horizon=None))


def _sequence(view: ClusterView) -> DataFrame:
    a = ward_assignment(view)
    meds = C.medoids(view.pairs, a)
    return a.join(meds, ["dataset", "cluster"]).select(
        "dataset", F.col("period_idx").alias("position"), day_label(F.col("medoid") + 1).alias("season")
    )


def period_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Season label standing in for each day, in time order."""
    return _sequence(cluster_view(spark, folder))


HANDOFF_SCHEMA = "kind string, season string, weight double, position bigint, dataset string"


def write_handoff(spark: SparkSession, weights: DataFrame, sequence: DataFrame, root: str) -> DataFrame:
    """Write season weights and day sequence per dataset as the current version; return the read-back."""
    rows = weights.select(
        F.lit("weight").alias("kind"), "dataset", "season", "weight", F.lit(None).cast("bigint").alias("position")
    ).unionByName(sequence.select(
        F.lit("sequence").alias("kind"), "dataset", "season", F.lit(None).cast("double").alias("weight"), "position"
    ))
    versioned.write(spark, rows.repartition("dataset"), root, partition_by=("dataset",))
    back = versioned.read(spark, root, HANDOFF_SCHEMA)
    return back.select("kind", "dataset", "season", "weight", "position")


def reduction_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-off tables (season weights, day sequence) written per dataset, replacing old output."""
    whole = cluster_view(spark, folder, horizon=None)
    year = view_of(whole.points, YEAR_HOURS)
    return write_handoff(spark, _weights(whole), _sequence(year), f"{work_root(spark)}/handoff")


def segment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of each typical (mean) day merged into 10 segments by adjacent Ward merging."""
    view, a = _ward(spark, folder, horizon=None)
    return SG.segment_periods(R.represent_mean(view.cells, a), SEGMENTS)


def index_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each original hour, padding included, mapped to its cluster, step and segment."""
    view = cluster_view(spark, folder, horizon=None)
    a = ward_assignment(view)
    steps = SG.step_segments_of(R.represent_mean(view.cells, a), SEGMENTS)
    return a.join(steps, ["dataset", "cluster"]).select(
        "dataset", (F.col("period_idx") * 24 + F.col("step")).alias("t"), "cluster", "step", "segment"
    )


def segment_reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    """Full-length series rebuilt from typical (mean) days of 10 segments, with each series' loss.

    Rows: x (normalised) and value (original units, NULL for a series without values) per hour; rmse, rmse_duration
    and mae repeat on every row of a series.
    """
    key = ["dataset", "series"]
    view, a = _ward(spark, folder, horizon=None)
    centres = stored(R.represent_mean(view.cells, a), "centres")
    steps = stored(SG.step_segments_of(centres, SEGMENTS), "segments")
    flat = centres.join(steps, ["dataset", "cluster", "step"])
    means = flat.groupBy(*key, "cluster", "segment").agg(F.avg("value").alias("mean"))
    typical = stored(flat.join(means, [*key, "cluster", "segment"]).select(*key, "cluster", "step", F.col("mean").alias("value")), "typical-days")
    loss = EV.accuracy_indicators(view.vectors, a, typical)
    days = typical.join(view.stats, key).join(loss, key).withColumn("x", F.col("value"))
    hours = view.vectors.groupBy("dataset").agg(F.max(F.col("period_idx") * 24 + F.col("n_real")).alias("n"))
    t, value = F.col("period_idx") * 24 + F.col("step"), F.col("x") * (F.col("hi") - F.col("lo")) + F.col("lo")
    return a.join(hours, "dataset").join(days, ["dataset", "cluster"]).filter(t < F.col("n")).select(
        *key, t.alias("t"), "x", value.alias("value"), "rmse", "rmse_duration", "mae")


WEEK_DAYS, WEEK_HOURS = 7, 168
#: Representative weeks per dataset, the week of peak load included.
TYPICAL_WEEKS = 12


def select_typical_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 12 representative weeks per dataset with weights and the sequence of weeks, written as hand-off tables.

    Medoids of Ward clusters stand for their weeks.  The week that holds the hour of greatest total load becomes a
    further centre and takes over the weeks that are closer to it.  Datasets without load get one more cluster instead.
    """
    view = cluster_view(spark, folder, horizon=None, steps=WEEK_HOURS)
    load = view.points.filter((F.col("variable") == "load") & F.col("value").isNotNull() & (F.col("t") >= 0)).groupBy("dataset", "t").agg(
        F.sum("value").alias("load"))
    peak = cut_lineage(load.groupBy("dataset").agg(F.max_by("t", F.struct(F.col("load"), -F.col("t"))).alias("t")).select(
        "dataset", F.floor(F.col("t") / WEEK_HOURS).alias("period_idx")))
    cuts = C.cluster_sweep(view.distances, [TYPICAL_WEEKS - 1, TYPICAL_WEEKS])
    room = F.when(F.col("peak").isNull(), TYPICAL_WEEKS).otherwise(TYPICAL_WEEKS - 1)
    a = cut_lineage(cuts.join(peak.withColumnRenamed("period_idx", "peak"), "dataset", "left").filter(F.col("k") == room).select(
        "dataset", "period_idx", "cluster"))
    meds = cut_lineage(C.medoids(view.pairs, a).select("dataset", "cluster", F.col("medoid").alias("centre_period")))
    extra = X.drop_centre_equal(peak.withColumn("priority", F.lit(0)), view.pairs, meds)
    extra = cut_lineage(X.number_extremes(extra, a.groupBy("dataset").agg((F.max("cluster") + 1).alias("k"))))
    a = cut_lineage(X.extreme_new_centre(a, extra, view.pairs, meds))
    centres = meds.unionByName(extra.select("dataset", "cluster", F.col("period_idx").alias("centre_period")))
    labels = centres.select("dataset", "cluster", "centre_period", season_label(F.col("centre_period") * WEEK_DAYS + 1, WEEK_DAYS).alias("season"))
    n = view.vectors.groupBy("dataset").agg(F.max(F.col("period_idx") * WEEK_HOURS + F.col("n_real")).alias("n"))
    weights = EV.cluster_weights(a, n, WEEK_HOURS).join(labels, ["dataset", "cluster"]).select("dataset", "season", "weight")
    sequence = a.join(labels, ["dataset", "cluster"]).select("dataset", F.col("period_idx").alias("position"), "season")
    written = write_handoff(spark, weights, sequence, f"{work_root(spark)}/typical_weeks")
    at_peak = peak.select("dataset", season_label(F.col("period_idx") * WEEK_DAYS + 1, WEEK_DAYS).alias("peak_season"))
    return (
        written.filter("kind = 'sequence'").select("dataset", "position", "season")
        .join(written.filter("kind = 'weight'").select("dataset", "season", "weight"), ["dataset", "season"])
        .join(at_peak, "dataset", "left")
        .select("dataset", "position", "season", "weight", F.coalesce(F.col("season") == F.col("peak_season"), F.lit(False)).alias("is_peak"))
    )
