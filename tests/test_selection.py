"""Selections of typical days, their scores and the options of a fit, against NumPy versions built from the raw table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import linkage
from tessera.plans import jobs as J
from tessera.plans import prepare as P
from tessera.plans import reduce as RD
from tessera.plans.common import view_of

from test_clustering import _clean, _padded_matrices, _year_matrices
from test_series import _filled

DAY = 24


def _components(folder: str) -> dict[str, np.ndarray]:
    """Per dataset, scores (hour x component) of its gap-filled series over its whole span."""
    pdf = _clean(folder)
    pdf = pdf[pdf["t"] >= 0]
    out = {}
    for dataset, g in pdf.groupby("dataset", observed=True):
        columns = []
        for _, s in g.groupby("series", observed=True):
            f = _filled(s, 0, int(g["t"].max()))
            if not f.isna().any():
                columns.append((f - f.mean()) / (f.std(ddof=0) or 1.0))
        z = np.column_stack(columns)
        values, vectors = np.linalg.eigh(z.T @ z)
        out[dataset] = z @ vectors[:, np.argsort(-values)[:6]]
    return out


def _centre_of_each_day(scores: np.ndarray, count: int) -> np.ndarray:
    """Ward on min-max scaled components, the last day completed from the head; medoids are whole days where there are any."""
    x = (scores - scores.min(0)) / (scores.max(0) - scores.min(0))
    days = -(-len(x) // DAY)
    profiles = np.concatenate([x, x[:days * DAY - len(x)]]).reshape(days, -1)
    d2 = ((profiles[:, None, :] - profiles[None, :, :]) ** 2).sum(-1)
    labels, centres = linkage.ward(d2, count), np.zeros(days, int)
    for c in np.unique(labels):
        members = np.flatnonzero(labels == c)
        total = np.sqrt(d2[np.ix_(members, members)]).sum(1)
        centres[members] = min(zip((members + 1) * DAY > len(x), total, members))[-1]
    return centres


def test_typical_days_of_the_whole_span(spark, small_dir):
    got = J.select_typical_days(spark, small_dir).toPandas()
    for dataset, scores in _components(small_dir).items():
        centres = _centre_of_each_day(scores, 16)
        share = np.minimum(1, (len(scores) - np.arange(len(centres)) * DAY) / DAY)
        mine = got[got["dataset"] == dataset]
        weights = mine[mine["kind"] == "weight"].set_index("season")["weight"].to_dict()
        assert weights == pytest.approx({f"D{c + 1:03d}": share[centres == c].sum() for c in np.unique(centres)}), dataset
        sequence = mine[mine["kind"] == "sequence"].sort_values("position")["season"].tolist()
        assert sequence == [f"D{c + 1:03d}" for c in centres]


def test_sweep_scores_each_selection(spark, small_dir):
    counts = (2, 5)
    got = J.period_count_sweep(spark, small_dir, counts).toPandas().set_index(["dataset", "k"])
    assert len(got) == 2 * len(_components(small_dir))
    originals = _padded_matrices(small_dir)
    for dataset, scores in _components(small_dir).items():
        profiles, n = originals[dataset]
        series = profiles.reshape(len(profiles), -1, DAY).transpose(1, 0, 2)
        for count in counts:
            rebuilt = series[:, _centre_of_each_day(scores, count)]
            o, p = (x.reshape(len(series), -1)[:, :n] for x in (series, rebuilt))
            want = [np.sqrt(((o - p) ** 2).mean(1)), np.sqrt(((np.sort(o) - np.sort(p)) ** 2).mean(1)), np.abs(o - p).mean(1)]
            assert got.loc[(dataset, count), ["rmse", "rmse_duration", "mae"]].tolist() == pytest.approx([np.sqrt((w ** 2).mean()) for w in want])


def test_forced_days_attract_their_neighbours(spark):
    """Made-up days with one value each, so that distances are plain to see."""
    level = [0, 0, 0, 1, 9, 10, 10, 10, 4, 5]
    rows = [("d", "s", 24 * day + h, float(v)) for day, v in enumerate(level) for h in range(24)]
    chosen, _ = J.select_days(spark.createDataFrame(rows, "dataset string, series string, t long, value double"), (3,), forced_days=(9,))
    got = [r["centre_period"] for r in chosen.orderBy("period_idx").collect()]
    # Days 4 to 7 are nearer to their own medoid than to the forced day 8; day 9 is not.
    assert got[:4] == [0] * 4 and len(set(got[4:8])) == 1 and got[8:] == [8, 8]


def test_groups_have_components_of_their_own(spark):
    hours = spark.range(48).select(F.lit("d").alias("dataset"), F.col("id").alias("t"))
    parts = [hours.select("dataset", F.lit(name).alias("series"), F.lit(variable).alias("variable"), "t", F.sin(F.col("t") * f).alias("value"))
             for name, variable, f in [("a", "wind", 0.3), ("b", "wind", 0.7), ("c", "load", 0.2), ("d", "other", 0.1)]]
    points = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    found = J._components(points, 6, {"air": ("wind",), "use": ("load",)})
    assert {r["series"] for r in found.select("series").distinct().collect()} == {"air_pc1", "air_pc2", "use_pc1"}


def test_bounds_of_series_compared_by_their_mean(spark, small_dir):
    view = view_of(P.points(spark, small_dir), None)
    got = J.same_mean_bounds(view).toPandas().set_index(["dataset", "series"])["upper"]
    for key, s in _clean(small_dir).query("t >= 0").groupby(["dataset", "series"], observed=True)["value"]:
        lo, hi, mean = s.min(), s.max(), s.mean()
        assert got[key] == pytest.approx(hi / mean * (mean - lo) / (hi - lo) if hi > lo else 1.0)


def test_fit_with_a_given_grouping(spark, small_dir):
    opts = J.FitOptions(method="predefined", representation="mean", extremes="none", rescale=False, segments=None)
    grouping = spark.range(366).select(F.col("id").alias("period_idx"), (F.col("id") % 3).cast("int").alias("cluster"))
    got = J.typical_periods_fit(spark, small_dir, opts, grouping).toPandas()
    for dataset, (profiles, n) in _padded_matrices(small_dir).items():
        mine = got[got["dataset"] == dataset]
        share = np.minimum(1, (n - np.arange(len(profiles)) * DAY) / DAY)
        weights = mine.drop_duplicates("cluster").set_index("cluster")["weight"].to_dict()
        assert weights == pytest.approx({c: share[c::3].sum() for c in range(3)})
        clean = _clean(small_dir).query("dataset == @dataset and t >= 0")
        for j, (name, s) in enumerate(sorted(clean.groupby("series", observed=True)["value"], key=lambda x: x[0].encode())):
            for c in range(3):
                values = mine[(mine["series"] == name) & (mine["cluster"] == c)].sort_values("segment")["value"]
                want = profiles[c::3, j * DAY:(j + 1) * DAY].mean(0) * (s.max() - s.min()) + s.min()
                np.testing.assert_allclose(values, want, rtol=1e-9)
    with pytest.raises(ValueError):
        J.typical_periods_fit(spark, small_dir, opts)


def test_handoff_holds_weights_and_sequence(spark, small_dir):
    got = RD.reduction_sink(spark, small_dir).toPandas()
    rows = lambda pdf, *columns: sorted(map(tuple, pdf[list(columns)].itertuples(index=False)))
    weights, sequence = RD.cluster_weights(spark, small_dir).toPandas(), RD.period_sequence(spark, small_dir).toPandas()
    assert rows(got[got["kind"] == "weight"], "dataset", "season", "weight") == rows(weights, "dataset", "season", "weight")
    assert rows(got[got["kind"] == "sequence"], "dataset", "position", "season") == rows(sequence, "dataset", "position", "season")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_profiles_with_daily_sums(spark, request, which):
    folder = request.getfixturevalue(f"{which}_dir")
    got = P.period_sum_features(spark, folder).toPandas()
    for dataset, profiles in _year_matrices(folder).items():
        mine = np.stack(got[got["dataset"] == dataset].sort_values("period_idx")["vec"])
        np.testing.assert_allclose(mine, np.c_[profiles, profiles.reshape(len(profiles), -1, DAY).sum(-1)], atol=1e-9)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pick_list(spark, request, which):
    folder = request.getfixturevalue(f"{which}_dir")
    pdf = _clean(folder).query("0 <= t < 8760").dropna(subset="value").sort_values("t")
    got = P.feature_period_union(spark, folder).toPandas()
    for dataset, g in pdf.groupby("dataset", observed=True):
        picks = [(171, "forced", None), (354, "forced", None)]
        for name, s in sorted(g.groupby("series", observed=True), key=lambda x: x[0].encode()):
            values, means = s.set_index("t")["value"], s.groupby(s["t"] // DAY)["value"].mean()
            picks += [(values.idxmax() // DAY, "peak_max", name), (values.idxmin() // DAY, "peak_min", name),
                      (means.idxmax(), "mean_max", name), (means.idxmin(), "mean_min", name)]
        first = {}
        for period, kind, name in picks:
            first.setdefault(period, (kind, name))
        mine = got[got["dataset"] == dataset].sort_values("priority")
        assert mine["priority"].tolist() == list(range(len(first)))
        assert [(r.period_idx, (r.kind, r.series)) for r in mine.itertuples()] == list(first.items())


def test_medoids_of_stored_groups(spark, small_dir):
    got = RD.cluster_predefined(spark, small_dir).toPandas().set_index(["dataset", "selection_id", "season"])
    sequence = pd.read_parquet(f"{small_dir}/day_sequence.parquet")
    sequence = sequence[~sequence["season"].str.contains("-")]
    wanted = 0
    for dataset, profiles in _year_matrices(small_dir).items():
        d = np.sqrt(((profiles[:, None, :] - profiles[None, :, :]) ** 2).sum(-1))
        for (selection, season), g in sequence.groupby(["selection_id", "season"]):
            members = np.sort(g["position"].to_numpy() + 1)
            row = got.loc[(dataset, selection, season)]
            assert (row["medoid_period"], row["members"]) == (members[np.argmin(d[np.ix_(members, members)].sum(1).round(9))], len(members))
            wanted += 1
    assert wanted == len(got)
