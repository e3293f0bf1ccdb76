"""Pre-clustered Ward against plain NumPy rounds on random profiles."""

from __future__ import annotations

import numpy as np

from tessera.operators.linkage import ward
from tessera.operators.precluster import precluster_ward


def plain(x: np.ndarray, k: int, m: int) -> list[int]:
    """Labels of the periods of ``x`` (period, feature)."""
    means, groups = {i: x[i * len(x) // m] for i in range(m)}, None
    while True:
        near = [min(means, key=lambda i: (((row - means[i]) ** 2).sum(), i)) for row in x]
        if near == groups:
            break
        groups = near
        means = {i: x[np.array(groups) == i].mean(axis=0) for i in set(groups)}
    ids = sorted(means, key=groups.index)
    centres = np.stack([means[i] for i in ids])
    label = ward(((centres[:, None] - centres) ** 2).sum(axis=2), k, sizes=np.array([groups.count(i) for i in ids], float))
    return [int(label[ids.index(i)]) for i in groups]


def test_groups_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    data = {"many": rng.random((7, 60, 4)), "short": rng.random((1, 5, 4)), "alone": rng.random((2, 1, 4))}
    rows = [(name, f"s{s}", p, vec.tolist()) for name, x in data.items() for s, series in enumerate(x) for p, vec in enumerate(series)]
    vectors = spark.createDataFrame(rows, "dataset string, series string, period_idx long, vec array<double>").repartition(5)
    got = {(r["dataset"], r["period_idx"]): r["cluster"] for r in precluster_ward(vectors, 4, 12).collect()}
    for name, x in data.items():
        assert [got[name, p] for p in range(x.shape[1])] == plain(x.transpose(1, 0, 2).reshape(x.shape[1], -1), 4, 12)
    assert len(got) == 66
