"""Gap filling and principal components against pandas and NumPy versions built from the raw table."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from tessera.operators import periods
from tessera.plans import jobs as J
from tessera.plans import prepare as P
from tessera.sources import weather

from test_clustering import _clean

YEAR_HOURS = 8760


def _filled(g: pd.DataFrame, lo: int, hi: int) -> pd.Series:
    s = g.set_index("t")["value"].reindex(range(lo, hi + 1))
    return s.interpolate(method="index", limit_area="inside").ffill().where(
        s.index >= (s.first_valid_index() if s.first_valid_index() is not None else hi + 1))


def test_interpolation_matches_pandas(spark, small_dir):
    got = P.interpolate_linear(spark, small_dir).toPandas()
    got = got.set_index(["dataset", "series", "t"]).sort_index()
    for (ds, name), g in _clean(small_dir).groupby(["dataset", "series"]):
        want = _filled(g, int(g["t"].min()), int(g["t"].max()))
        mine = got.loc[(ds, name)]["value"]
        assert len(mine) == len(want), (ds, name)
        np.testing.assert_allclose(mine.to_numpy(dtype=float), want.to_numpy(dtype=float), rtol=1e-9, atol=1e-9)


def test_component_scores_match_numpy(spark, small_dir):
    got = J.pca_scores(spark, small_dir).toPandas()
    pdf = _clean(small_dir)
    pdf = pdf[(pdf["t"] >= 0) & (pdf["t"] < YEAR_HOURS)]
    for ds, g in pdf.groupby("dataset"):
        cols = {}
        for name, s in g.groupby("series"):
            f = _filled(s, 0, YEAR_HOURS - 1)
            if f.isna().any():
                continue
            sd = f.std(ddof=0)
            cols[name] = (f - f.mean()) / (sd if sd > 0 else 1.0)
        names = sorted(cols)
        z = np.column_stack([cols[n].to_numpy() for n in names])
        vals, vecs = np.linalg.eigh(z.T @ z)
        order = np.argsort(-vals, kind="stable")[: min(6, len(names))]
        mine = got[got["dataset"] == ds]
        for c, k in enumerate(order, start=1):
            v = vecs[:, k] if vecs[:, k].sum() >= 0 else -vecs[:, k]
            want = z @ v
            m = mine[mine["component"] == c].sort_values("t")["score"].to_numpy()
            if abs(vecs[:, k].sum()) < 1e-9:  # loadings summing to 0: the sign rule cannot decide
                want = want if np.dot(m, want) >= 0 else -want
            np.testing.assert_allclose(m, want, rtol=1e-6, atol=1e-6 * np.abs(want).max())


@pytest.mark.parametrize("horizon,steps", [(None, 24), (60, 24), (None, 7)])
def test_profiles_equal_those_of_single_hours(spark, horizon, steps):
    rows = [("a", s, t, None if t % 11 == 0 else float(t * t % 17)) for s in "xy" for t in range(-3, 75) if not (s == "y" and t < 50)] + [("b", "c", 3, 2.0), ("b", "n", 4, None)]
    points = spark.createDataFrame(rows, "dataset string, series string, t long, value double")
    table = lambda df: {tuple(r[:3]): (r["vec"], r["n_real"]) for r in df.collect()}
    want = table(periods.period_vectors(periods.dense_cells(points, horizon, steps), steps))
    assert table(periods.period_profiles(points, horizon, steps)) == want


def test_many_readings_are_merged_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(weather, "READINGS_PER_TASK", 50)
    rows = [(i, "d", f"s{i % 40}", "z", "load", datetime.datetime(2018, 1, 1, i // 40), float(i), datetime.datetime(2018, 1, 2)) for i in range(800)]
    readings = spark.createDataFrame(rows, "obs_id long, dataset string, series string, zone string, variable string, ts timestamp_ntz, value double, received_at timestamp_ntz")
    clean = weather.clean_points(readings)
    assert clean.rdd.getNumPartitions() == 16
    assert {(r["series"], r["t"], r["value"]) for r in clean.collect()} == {(f"s{i % 40}", i // 40, float(i)) for i in range(800)}
