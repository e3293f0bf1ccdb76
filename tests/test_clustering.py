"""Clustering jobs on the small tables against profiles built independently with pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
import pandas as pd

from tessera.operators import linkage
from tessera.plans import reduce as RD
from tessera.plans.common import view_of, ward_assignment

YEAR_HOURS = 8760


def _clean(folder: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{folder}/weather_points.parquet")
    pdf = pdf.sort_values(["received_at", "obs_id"]).drop_duplicates(["dataset", "series", "ts"], keep="last")
    pdf["t"] = ((pdf["ts"] - pd.Timestamp("2018-01-01")) // pd.Timedelta(hours=1)).astype(np.int64)
    pdf["value"] = pdf["value"].where(~np.isnan(pdf["value"].astype(float)), None).astype(float)
    return pdf


def _year_matrices(folder: str) -> dict[str, np.ndarray]:
    """Per dataset, 365 x (series * 24) min-max profiles: series by name, then hour; missing hours are 0."""
    pdf = _clean(folder)
    pdf = pdf[(pdf["t"] >= 0) & (pdf["t"] < YEAR_HOURS)]
    out = {}
    for ds, g in pdf.groupby("dataset"):
        names = sorted(g["series"].unique(), key=lambda s: s.encode())
        mat = np.zeros((YEAR_HOURS // 24, len(names) * 24))
        for j, name in enumerate(names):
            s = g[g["series"] == name]
            v = s["value"]
            lo, hi = v.min(), v.max()
            x = ((v - lo) / (hi - lo)) if hi > lo else v * 0.0
            x = x.fillna(0.0).to_numpy()
            t = s["t"].to_numpy()
            mat[t // 24, j * 24 + t % 24] = x
        out[ds] = mat
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_ward_on_spark_distances_matches_numpy_profiles(spark, request, which):
    folder = request.getfixturevalue(f"{which}_dir")
    got = RD.cluster_hierarchical(spark, folder).toPandas()
    for ds, mat in _year_matrices(folder).items():
        d2 = ((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1)
        want = linkage.ward(d2, 16)
        mine = got[got["dataset"] == ds].sort_values("period_idx")["cluster"].to_numpy()
        assert np.array_equal(mine, want), ds


def test_weights_cover_every_period(spark, small_dir):
    w = RD.cluster_weights(spark, small_dir).toPandas()
    pdf = _clean(small_dir)
    n = pdf.groupby("dataset")["t"].max() + 1
    totals = w.groupby("dataset")["weight"].sum()
    for ds, total in totals.items():
        assert abs(total - n[ds] / 24.0) < 1e-9, (ds, total, n[ds])


def _padded_matrices(folder: str, steps: int = 24) -> dict[str, tuple[np.ndarray, int]]:
    """Per dataset, N x (series * steps) profiles over the dataset's whole span, the last period padded with the
    first hours of each series; also n, the number of hours."""
    pdf = _clean(folder)
    pdf = pdf[pdf["t"] >= 0]
    out = {}
    for ds, g in pdf.groupby("dataset"):
        n = int(g["t"].max()) + 1
        periods = -(-n // steps)
        names = sorted(g["series"].unique(), key=lambda s: s.encode())
        mat = np.zeros((periods, len(names) * steps))
        for j, name in enumerate(names):
            s = g[g["series"] == name]
            v = s["value"]
            lo, hi = v.min(), v.max()
            x = np.zeros(periods * steps)
            vals = (((v - lo) / (hi - lo)) if hi > lo else v * 0.0).fillna(0.0).to_numpy()
            x[s["t"].to_numpy()] = vals
            x[n:] = x[: periods * steps - n]
            mat[:, j * steps:(j + 1) * steps] = x.reshape(periods, steps)
        out[ds] = (mat, n)
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weights_and_labels_match_numpy(spark, request, which):
    folder = request.getfixturevalue(f"{which}_dir")
    got = RD.cluster_weights(spark, folder).toPandas()
    for ds, (mat, n) in _padded_matrices(folder).items():
        d = np.sqrt(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1))
        labels = linkage.ward(d ** 2, 16)
        weight = np.ones(len(mat))
        if n % 24:
            weight[-1] = (n % 24) / 24.0
        want = {}
        for c in np.unique(labels):
            members = np.flatnonzero(labels == c)
            medoid = members[np.argmin(d[np.ix_(members, members)].sum(1))]
            want[f"D{medoid + 1:03d}"] = weight[members].sum()
        mine = got[got["dataset"] == ds]
        assert dict(zip(mine["season"], mine["weight"])) == pytest.approx(want), ds


def _year_profiles(folder: str):
    """Per dataset: series names, 365 x (series * 24) min-max profiles, and each series' (lo, hi)."""
    pdf = _clean(folder)
    pdf = pdf[(pdf["t"] >= 0) & (pdf["t"] < YEAR_HOURS)]
    for ds, g in pdf.groupby("dataset"):
        names = sorted(g["series"].unique(), key=lambda s: s.encode())
        mat = np.zeros((YEAR_HOURS // 24, len(names) * 24))
        bounds = {}
        for j, name in enumerate(names):
            s = g[g["series"] == name]
            v = s["value"]
            lo, hi = v.min(), v.max()
            bounds[name] = (lo, hi)
            x = (((v - lo) / (hi - lo)) if hi > lo else v * 0.0).fillna(0.0).to_numpy()
            t = s["t"].to_numpy()
            mat[t // 24, j * 24 + t % 24] = x
        yield ds, names, mat, bounds


def _mean_prediction(mat: np.ndarray) -> np.ndarray:
    labels = linkage.ward(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1), 16)
    centres = np.stack([mat[labels == c].mean(0) for c in range(labels.max() + 1)])
    return centres[labels]


def test_reconstruction_and_accuracy_match_numpy(spark, small_dir):
    rec = RD.reconstruct(spark, small_dir).toPandas().set_index(["dataset", "series", "t"]).sort_index()
    acc = RD.accuracy_indicators(spark, small_dir).toPandas().set_index(["dataset", "series"])
    for ds, names, mat, bounds in _year_profiles(small_dir):
        pred = _mean_prediction(mat)
        for j, name in enumerate(names):
            o = mat[:, j * 24:(j + 1) * 24].ravel()
            p = pred[:, j * 24:(j + 1) * 24].ravel()
            lo, hi = bounds[name]
            want_values = p * ((hi - lo) if hi > lo else 0.0) + lo
            np.testing.assert_allclose(rec.loc[(ds, name)]["value"].to_numpy(), want_values, rtol=1e-9, atol=1e-9)
            row = acc.loc[(ds, name)]
            assert row["rmse"] == pytest.approx(np.sqrt(np.mean((o - p) ** 2)), rel=1e-9, abs=1e-12)
            assert row["mae"] == pytest.approx(np.mean(np.abs(o - p)), rel=1e-9, abs=1e-12)
            dur = np.sqrt(np.mean((np.sort(o)[::-1] - np.sort(p)[::-1]) ** 2))
            assert row["rmse_duration"] == pytest.approx(dur, rel=1e-9, abs=1e-12)


def test_medoids_maxoids_and_sequence_match_numpy(spark, small_dir):
    med = RD.represent_medoid(spark, small_dir).toPandas().set_index(["dataset", "cluster"])
    mx = RD.represent_maxoid(spark, small_dir).toPandas().set_index(["dataset", "cluster"])
    seq = RD.period_sequence(spark, small_dir).toPandas().set_index(["dataset", "position"])
    for ds, _names, mat, _bounds in _year_profiles(small_dir):
        d = np.sqrt(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1))
        labels = linkage.ward(d ** 2, 16)
        for c in np.unique(labels):
            members = np.flatnonzero(labels == c)
            medoid = members[np.argmin(d[np.ix_(members, members)].sum(1))]  # argmin keeps the lowest on ties
            maxoid = members[np.argmax(d[members].sum(1))]
            assert med.loc[(ds, c)]["medoid"] == medoid
            assert med.loc[(ds, c)]["size"] == len(members)
            assert mx.loc[(ds, c)]["maxoid"] == maxoid
            for p in members:
                assert seq.loc[(ds, p)]["season"] == f"D{medoid + 1:03d}"


def test_mean_and_minmaxmean_centres_match_numpy(spark, small_dir):
    mean = RD.represent_mean(spark, small_dir).toPandas().set_index(["dataset", "cluster", "series", "step"])
    mmm = RD.represent_minmaxmean(spark, small_dir).toPandas().set_index(["dataset", "cluster", "series", "step"])
    variables = _clean(small_dir).groupby(["dataset", "series"])["variable"].first()
    rules = {"load": np.max, "temperature": np.min}
    for ds, names, mat, _bounds in _year_profiles(small_dir):
        labels = linkage.ward(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1), 16)
        for c in np.unique(labels):
            block = mat[labels == c]
            for j, name in enumerate(names):
                cols = block[:, j * 24:(j + 1) * 24]
                pick = rules.get(variables[(ds, name)], np.mean)
                for step in range(24):
                    assert mean.loc[(ds, c, name, step)]["value"] == pytest.approx(cols[:, step].mean(), abs=1e-12)
                    assert mmm.loc[(ds, c, name, step)]["value"] == pytest.approx(pick(cols[:, step]), abs=1e-12)


def test_rescaled_centres_match_numpy(spark, small_dir):
    got = RD.rescale_to_mean(spark, small_dir).toPandas().set_index(["dataset", "cluster", "series", "step"])
    for ds, names, mat, _bounds in _year_profiles(small_dir):
        labels = linkage.ward(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1), 16)
        k = labels.max() + 1
        sizes = np.bincount(labels, minlength=k).astype(float)
        centres = np.stack([mat[labels == c].mean(0) for c in range(k)])
        for j, name in enumerate(names):
            cs = centres[:, j * 24:(j + 1) * 24].copy()
            total = mat[:, j * 24:(j + 1) * 24].sum()
            weighted = (sizes[:, None] * cs).sum()
            rounds = 0
            while abs(total - weighted) > 1e-6 * total and rounds < 20:
                if weighted > 0:
                    cs = cs * total / weighted
                cs = np.nan_to_num(np.clip(cs, 0.0, 1.0))
                weighted = (sizes[:, None] * cs).sum()
                rounds += 1
            converged = abs(total - weighted) <= 1e-6 * total
            for c in range(k):
                for step in range(24):
                    row = got.loc[(ds, c, name, step)]
                    assert row["value"] == pytest.approx(cs[c, step], rel=1e-9, abs=1e-12)
                    assert bool(row["converged"]) == converged


def _ward_with_extremes(pdf: pd.DataFrame, ds: str, names: list[str], mat: np.ndarray):
    """Ward labels, medoids, squared distances and the surviving peak periods of one dataset."""
    d2 = ((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1)
    d = np.sqrt(d2)
    labels = linkage.ward(d2, 16)
    k = labels.max() + 1
    medoids = []
    for c in range(k):
        members = np.flatnonzero(labels == c)
        medoids.append(members[np.argmin(d[np.ix_(members, members)].sum(1))])
    picks = []
    g = pdf[pdf["dataset"] == ds]
    for name in names:
        s = g[g["series"] == name].sort_values("t")
        if s.empty:
            continue
        p = int(s["t"].to_numpy()[np.argmax(s["value"].to_numpy())]) // 24
        if p in picks or any(np.array_equal(mat[p], mat[m]) for m in medoids):
            continue
        picks.append(p)
    return labels, medoids, d2, picks


def _non_null_year(folder: str) -> pd.DataFrame:
    pdf = _clean(folder)
    return pdf[(pdf["t"] >= 0) & (pdf["t"] < YEAR_HOURS) & pdf["value"].notna()]


def test_appended_extremes_match_numpy(spark, small_dir):
    got = RD.extreme_append(spark, small_dir).toPandas().set_index(["dataset", "period_idx"])
    pdf = _non_null_year(small_dir)
    for ds, names, mat, _bounds in _year_profiles(small_dir):
        labels, _medoids, _d2, picks = _ward_with_extremes(pdf, ds, names, mat)
        k = labels.max() + 1
        want = labels.copy()
        for i, p in enumerate(picks):
            want[p] = k + i
        mine = got.loc[ds].sort_index()
        assert np.array_equal(mine["cluster"].to_numpy(), want), ds
        assert set(np.flatnonzero(mine["is_extreme"].to_numpy())) == set(picks), ds


def test_extremes_as_new_centres_match_numpy(spark, small_dir):
    got = RD.extreme_new_centre(spark, small_dir).toPandas().set_index(["dataset", "period_idx"])
    pdf = _non_null_year(small_dir)
    for ds, names, mat, _bounds in _year_profiles(small_dir):
        labels, medoids, d2, picks = _ward_with_extremes(pdf, ds, names, mat)
        k = labels.max() + 1
        want = labels.copy()
        for q in range(len(mat)):
            if q in picks:
                continue
            own = d2[q, medoids[labels[q]]]
            for i, p in enumerate(picks):
                if d2[q, p] < own:
                    want[q] = k + i  # the last qualifying extreme wins
        for i, p in enumerate(picks):
            want[p] = k + i
        mine = got.loc[ds].sort_index()
        assert np.array_equal(mine["cluster"].to_numpy(), want), ds
        assert set(np.flatnonzero(mine["is_extreme"].to_numpy())) == set(picks), ds


def _brute_adjacent(mat: np.ndarray, k: int) -> np.ndarray:
    """Merge the cheapest pair of neighbouring runs by explicit centroids until k runs remain."""
    sums = [row.copy() for row in mat]
    sizes = [1.0] * len(mat)
    starts = list(range(len(mat)))
    while len(starts) > k:
        cent = np.stack(sums) / np.array(sizes)[:, None]
        na, nb = np.array(sizes[:-1]), np.array(sizes[1:])
        cost = na * nb / (na + nb) * ((cent[:-1] - cent[1:]) ** 2).sum(1)
        j = int(np.flatnonzero(cost <= cost.min() + 1e-9 * abs(cost.min()))[0])
        sums[j] = sums[j] + sums[j + 1]
        sizes[j] += sizes[j + 1]
        del sums[j + 1], sizes[j + 1], starts[j + 1]
    labels = np.zeros(len(mat), dtype=int)
    for c, s in enumerate(starts):
        labels[s:] = c
    return labels


def test_adjacent_clusters_match_brute_force(spark, small_dir):
    got = RD.cluster_adjacent(spark, small_dir).toPandas()
    for ds, _names, mat, _bounds in _year_profiles(small_dir):
        mine = got[got["dataset"] == ds].sort_values("period_idx")["cluster"].to_numpy()
        assert np.array_equal(mine, _brute_adjacent(mat, 16)), ds


def test_distribution_centres_match_numpy(spark, small_dir):
    got = RD.represent_distribution(spark, small_dir).toPandas().set_index(["dataset", "cluster", "series", "step"])
    for ds, names, mat, _bounds in _year_profiles(small_dir):
        labels = linkage.ward(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1), 16)
        for c in np.unique(labels):
            block = mat[labels == c]
            n = len(block)
            for j, name in enumerate(names):
                cols = block[:, j * 24:(j + 1) * 24]
                bins = np.sort(cols.ravel()).reshape(24, n).mean(1)
                ranks = np.argsort(cols.mean(0), kind="stable")
                for r, step in enumerate(ranks):
                    assert got.loc[(ds, c, name, step)]["value"] == pytest.approx(bins[r], abs=1e-12)


def test_copies_from_representative_days_match_pandas(spark, small_dir):
    got = RD.reconstruct_from_source(spark, small_dir).toPandas().set_index(["dataset", "series", "t"]).sort_index()
    clean = _clean(small_dir).set_index(["dataset", "series", "t"])["value"]
    for ds, names, mat, _bounds in _year_profiles(small_dir):
        d = np.sqrt(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1))
        labels = linkage.ward(d ** 2, 16)
        rep = np.zeros(len(mat), dtype=int)
        for c in np.unique(labels):
            members = np.flatnonzero(labels == c)
            rep[members] = members[np.argmin(d[np.ix_(members, members)].sum(1))]
        t = np.arange(YEAR_HOURS)
        source = 24 * rep[t // 24] + t % 24
        for name in names:
            raw = clean.loc[(ds, name)].reindex(source).to_numpy(dtype=float)
            mine = got.loc[(ds, name)]["value"].to_numpy(dtype=float)
            np.testing.assert_allclose(mine, raw, rtol=0, atol=0, equal_nan=True)


def _numbered_by_earliest(labels: np.ndarray) -> bool:
    return np.array_equal(labels, linkage.renumber(labels))


def test_kmeans_is_a_good_fixed_point(spark, small_dir):
    got = RD.cluster_kmeans(spark, small_dir).toPandas()
    for ds, _names, mat, _bounds in _year_profiles(small_dir):
        labels = got[got["dataset"] == ds].sort_values("period_idx")["cluster"].to_numpy()
        assert len(labels) == len(mat) and len(np.unique(labels)) == 16 and _numbered_by_earliest(labels)
        means = np.stack([mat[labels == c].mean(0) for c in range(16)])
        dist = ((mat[:, None, :] - means[None]) ** 2).sum(-1)
        assert np.all(dist[np.arange(len(mat)), labels] <= dist.min(1) + 1e-9)
        sse = dist[np.arange(len(mat)), labels].sum()
        d2 = ((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1)
        other = linkage.kmeans_sse(d2, linkage.kmeans(d2, 16, restarts=10, seed=1000))
        assert sse <= 1.05 * other + 1e-9


def test_kmedoids_is_a_swap_local_optimum(spark, small_dir):
    got = RD.cluster_kmedoids(spark, small_dir).toPandas()
    for ds, _names, mat, _bounds in _year_profiles(small_dir):
        mine = got[got["dataset"] == ds].sort_values("period_idx")
        labels, medoid_of = mine["cluster"].to_numpy(), mine["medoid"].to_numpy()
        d = np.sqrt(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1))
        meds = sorted(set(medoid_of.tolist()))
        assert len(meds) == 16
        nearest = np.array(meds)[np.argmin(d[:, meds], axis=1)]  # lowest medoid on ties
        assert np.array_equal(medoid_of, nearest)
        assert len(np.unique(labels)) == 16
        cost = d[:, meds].min(1).sum()
        for i in range(len(meds)):
            trial = np.array(meds)
            rest = np.delete(trial, i)
            best_without = d[:, rest].min(1)
            swapped = np.minimum(best_without[None, :], d).sum(1)  # swap medoid i for each period h
            swapped[meds] = np.inf
            assert swapped.min() >= cost - 1e-9 * cost


def test_total_accuracy_is_rms_of_series_indicators(spark, small_dir):
    per_series = RD.accuracy_indicators(spark, small_dir).toPandas()
    total = RD.total_accuracy(spark, small_dir).toPandas().set_index("dataset")
    for ds, g in per_series.groupby("dataset"):
        for col in ("rmse", "rmse_duration", "mae"):
            assert total.loc[ds][col] == pytest.approx(np.sqrt(np.mean(g[col] ** 2)), rel=1e-9, abs=1e-12)
    assert set(total.index) == set(per_series["dataset"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_typical_weeks_match_numpy(spark, request, which):
    folder = request.getfixturevalue(f"{which}_dir")
    got = RD.select_typical_weeks(spark, folder).toPandas()
    clean = _clean(folder)
    for ds, (mat, n) in _padded_matrices(folder, 168).items():
        d2 = ((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1)
        load = clean[(clean["dataset"] == ds) & (clean["variable"] == "load") & clean["value"].notna() & (clean["t"] >= 0)]
        peak = None if load.empty else int(load.groupby("t")["value"].sum().idxmax()) // 168
        labels = linkage.ward(d2, 12 if peak is None else 11)
        medoid = {c: min(np.flatnonzero(labels == c), key=lambda p: (np.sqrt(d2[p, labels == c]).sum(), p)) for c in np.unique(labels)}
        centre = np.array([medoid[c] for c in labels])
        if peak is not None and all(d2[peak, m] > 0 for m in medoid.values()):
            centre[(d2[:, peak] < d2[np.arange(len(mat)), centre]) | (np.arange(len(mat)) == peak)] = peak
        one = np.ones(len(mat))
        one[-1] = (n % 168 or 168) / 168
        mine = got[got["dataset"] == ds].sort_values("position")
        assert mine["season"].tolist() == [f"D{7 * c + 1:03d}-D{7 * c + 7:03d}" for c in centre], ds
        assert mine["weight"].tolist() == pytest.approx([one[centre == c].sum() for c in centre])
        assert mine["is_peak"].tolist() == [c == peak for c in centre]


def test_segmented_reconstruction_matches_numpy(spark, small_dir):
    got = RD.segment_reconstruct(spark, small_dir).toPandas()
    for ds, (mat, n) in _padded_matrices(small_dir).items():
        labels = linkage.ward(((mat[:, None, :] - mat[None, :, :]) ** 2).sum(-1), 16)
        profiles = mat.reshape(len(mat), -1, 24)  # day, series, hour
        rebuilt = np.empty_like(profiles)
        for c in np.unique(labels):
            day = profiles[labels == c].mean(0)
            parts = [[h] for h in range(24)]
            while len(parts) > 10:
                centres = [day[:, p].mean(1) for p in parts]
                cost = np.array([len(p) * len(q) / (len(p) + len(q)) * ((x - y) ** 2).sum()
                                 for p, q, x, y in zip(parts, parts[1:], centres, centres[1:])])
                i = int(np.argmax(cost <= cost.min() * (1 + 1e-9)))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            for p in parts:
                rebuilt[np.ix_(np.flatnonzero(labels == c), range(day.shape[0]), p)] = day[:, p].mean(1)[None, :, None]
        names = sorted(got[got["dataset"] == ds]["series"].unique(), key=lambda s: s.encode())
        for j, name in enumerate(names):
            mine = got[(got["dataset"] == ds) & (got["series"] == name)].sort_values("t")
            x, was = rebuilt[:, j].ravel()[:n], profiles[:, j].ravel()[:n]
            assert mine["t"].tolist() == list(range(n))
            assert np.allclose(mine["x"], x)
            assert mine["rmse"].iloc[0] == pytest.approx(np.sqrt(((x - was) ** 2).mean()))
            assert mine["rmse_duration"].iloc[0] == pytest.approx(np.sqrt(((np.sort(x) - np.sort(was)) ** 2).mean()))
            assert mine["mae"].iloc[0] == pytest.approx(np.abs(x - was).mean())


def test_fit_options_change_the_distances(spark):
    """Two made-up series over four days: days 0 and 1 hold the same values in another order."""
    days = np.zeros((4, 24))
    days[0, 3], days[1, 20], days[2, :], days[3, :6] = 1.0, 1.0, 0.5, 0.4
    rows = [("d", "s", "load", 24 * d + h, float(v)) for d, day in enumerate(days) for h, v in enumerate(day)]
    pts = spark.createDataFrame(rows, "dataset string, series string, variable string, t long, value double")
    distance = lambda **options: {(r["p"], r["q"]): r["d2"] for r in view_of(pts, None, **options).pairs.collect()}
    plain, by_curve, with_sums = distance(), distance(sort_within_series=True), distance(period_sums=True)
    assert plain[0, 1] == pytest.approx(2.0) and by_curve[0, 1] == pytest.approx(0.0)
    assert with_sums[0, 2] == pytest.approx(plain[0, 2] + (1 - 12) ** 2)


def test_second_year_counts(spark):
    """Made-up readings over two years: the second year's days differ from the first's and get clusters of their own."""
    rows = [("d", "s", "load", 24 * d + h, float(h if d < 365 else 24 - h)) for d in range(730) for h in range(24)]
    view = view_of(spark.createDataFrame(rows, "dataset string, series string, variable string, t long, value double"), None)
    found = ward_assignment(view, 2).toPandas().sort_values("period_idx")["cluster"].tolist()
    assert found == [0] * 365 + [1] * 365
