"""The per-dataset clustering kernels against brute-force versions on small random matrices."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import linkage


def _points(seed: int, n: int = 24, dim: int = 5) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, dim)) + rng.integers(0, 3, size=(n, 1)) * 3.0


def _d2(x: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)


def _brute_ward(x: np.ndarray, k: int) -> np.ndarray:
    """Sequential Ward from explicit centroids: merge the pair with least na*nb/(na+nb)*|ca-cb|^2."""
    groups = [[i] for i in range(len(x))]
    while len(groups) > k:
        best, pair = np.inf, None
        for a in range(len(groups)):
            for b in range(a + 1, len(groups)):
                ca, cb = x[groups[a]].mean(0), x[groups[b]].mean(0)
                na, nb = len(groups[a]), len(groups[b])
                cost = na * nb / (na + nb) * ((ca - cb) ** 2).sum()
                if cost < best - 1e-12:
                    best, pair = cost, (a, b)
        a, b = pair
        groups[a] = groups[a] + groups[b]
        del groups[b]
    labels = np.empty(len(x), dtype=int)
    for g, members in enumerate(groups):
        labels[members] = g
    return linkage.renumber(labels)


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize("k", [1, 3, 7])
def test_ward_matches_brute_force(seed, k):
    x = _points(seed)
    assert np.array_equal(linkage.ward(_d2(x), k), _brute_ward(x, k))


def test_ward_k_equals_n_keeps_every_period():
    x = _points(1, n=10)
    assert np.array_equal(linkage.ward(_d2(x), 10), np.arange(10))


def test_tree_cuts_equal_separate_fits():
    x = _points(3, n=30)
    cuts = linkage.merge_tree_cuts(_d2(x), [1, 2, 4, 8, 16, 32])
    for k, labels in cuts.items():
        assert np.array_equal(labels, linkage.ward(_d2(x), k))


@pytest.mark.parametrize("seed", range(4))
def test_adjacent_clusters_are_runs(seed):
    labels = linkage.ward_adjacent(_d2(_points(seed, n=40)), 6)
    assert len(set(labels)) == 6
    assert np.all(np.diff(labels) >= 0)


@pytest.mark.parametrize("seed", range(4))
def test_kmeans_is_a_fixed_point(seed):
    x = _points(seed, n=40)
    labels = linkage.kmeans(_d2(x), 5)
    means = np.stack([x[labels == c].mean(0) for c in range(5)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(1) + 1e-9)


@pytest.mark.parametrize("seed", range(4))
def test_pam_no_single_swap_improves(seed):
    x = _points(seed, n=30)
    dist = np.sqrt(_d2(x))
    labels, meds = linkage.pam(_d2(x), 4)
    assert all(labels[m] == i for i, m in enumerate(meds))  # a medoid belongs to its own cluster
    cost = dist[:, meds].min(1).sum()
    for i in range(len(meds)):
        for h in range(len(x)):
            if h in meds:
                continue
            trial = list(meds)
            trial[i] = h
            assert dist[:, trial].min(1).sum() >= cost - 1e-9


def test_kmaxoids_centres_are_members():
    x = _points(2, n=30)
    labels, cents = linkage.kmaxoids(_d2(x), 4)
    assert all(labels[c] == i for i, c in enumerate(cents))
