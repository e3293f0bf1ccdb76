"""NumPy kernels that run inside Spark tasks on one dataset's period-distance matrix.

Spark computes the squared distances between all periods of a dataset (an N x N matrix, N <= 366 for a
year of days, independent of how many series or rows the dataset has) and hands each dataset's matrix to
one task.  These functions turn that bounded matrix into cluster labels.  They never see raw readings.

All functions take ``d2``, a symmetric matrix of squared Euclidean distances, and return ``labels`` with
clusters numbered 0.. by their earliest member.
"""

from __future__ import annotations

import numpy as np

REL_TIE = 1e-9


def renumber(labels: np.ndarray) -> np.ndarray:
    """Number clusters 0.. in the order of their earliest member."""
    out = np.empty_like(labels)
    mapping: dict[int, int] = {}
    for i, lab in enumerate(labels):
        if lab not in mapping:
            mapping[lab] = len(mapping)
        out[i] = mapping[lab]
    return out


def ward(d2: np.ndarray, k: int, rel_tie: float = REL_TIE, sizes: np.ndarray | None = None) -> np.ndarray:
    """Agglomerative Ward clustering into ``k`` clusters.

    Merges the pair with the least ``na*nb/(na+nb) * |ca - cb|^2``; costs within ``rel_tie`` of the least
    are ties, won by the pair whose smallest members are lowest.  Costs are kept up to date with the
    Lance-Williams recurrence, which is exact for Ward, so centroids are never formed.  ``sizes`` gives
    the starting weight of each item (pre-clustered groups); ``d2`` then holds distances of group means.
    """
    n = d2.shape[0]
    k = max(1, min(k, n))
    size = np.ones(n) if sizes is None else np.asarray(sizes, dtype=float).copy()
    cost = (size[:, None] * size[None, :] / (size[:, None] + size[None, :])) * np.asarray(d2, dtype=float)
    np.fill_diagonal(cost, np.inf)
    owner = np.arange(n)  # cluster id (its smallest member) per period
    alive = np.ones(n, dtype=bool)
    for _ in range(n - k):
        m = cost.min()
        tied = np.argwhere(cost <= m + rel_tie * abs(m))
        a, b = tied[0]
        if a > b:
            a, b = b, a
        na, nb = size[a], size[b]
        nk = size
        tot = na + nb + nk
        new = ((na + nk) * cost[:, a] + (nb + nk) * cost[:, b] - nk * cost[a, b]) / tot
        new[~alive] = np.inf
        new[a] = np.inf
        new[b] = np.inf
        cost[a, :] = new
        cost[:, a] = new
        cost[b, :] = np.inf
        cost[:, b] = np.inf
        size[a] = na + nb
        alive[b] = False
        owner[owner == b] = a
    return renumber(owner)


def ward_adjacent(d2: np.ndarray, k: int, rel_tie: float = REL_TIE) -> np.ndarray:
    """Ward clustering where only clusters that are neighbours in time may merge (ties: earliest pair)."""
    n = d2.shape[0]
    k = max(1, min(k, n))
    cost = 0.5 * np.asarray(d2, dtype=float).copy()
    size = np.ones(n)
    heads = list(range(n))  # clusters as runs, identified by their first member, in time order
    owner = np.arange(n)
    while len(heads) > k:
        h = np.array(heads)
        c = cost[h[:-1], h[1:]]
        m = c.min()
        j = int(np.argmax(c <= m + rel_tie * abs(m)))
        a, b = heads[j], heads[j + 1]
        na, nb = size[a], size[b]
        nk = size
        new = ((na + nk) * cost[:, a] + (nb + nk) * cost[:, b] - nk * cost[a, b]) / (na + nb + nk)
        cost[a, :] = new
        cost[:, a] = new
        size[a] = na + nb
        owner[owner == b] = a
        del heads[j + 1]
    return renumber(owner)


def _centre_d2(d2: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Squared distance of every point to every cluster mean, from pairwise distances only."""
    n = d2.shape[0]
    onehot = np.zeros((n, k))
    onehot[np.arange(n), labels] = 1.0
    counts = onehot.sum(0)
    safe = np.where(counts > 0, counts, 1.0)
    to_members = d2 @ onehot / safe  # mean squared distance to members
    within = np.einsum("ik,ij,jk->k", onehot, d2, onehot) / (2.0 * safe * safe)
    out = to_members - within
    out[:, counts == 0] = np.inf
    return out


def kmeans_sse(d2: np.ndarray, labels: np.ndarray) -> float:
    total = 0.0
    for c in np.unique(labels):
        idx = np.flatnonzero(labels == c)
        total += d2[np.ix_(idx, idx)].sum() / (2.0 * len(idx))
    return float(total)


def _kmeanspp(d2: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    n = d2.shape[0]
    seeds = [int(rng.integers(n))]
    closest = d2[seeds[0]].copy()
    for _ in range(1, k):
        total = closest.sum()
        if total <= 0:
            rest = np.setdiff1d(np.arange(n), seeds)
            seeds.append(int(rest[0]))
        else:
            seeds.append(int(rng.choice(n, p=closest / total)))
        closest = np.minimum(closest, d2[seeds[-1]])
    return np.argmin(d2[:, seeds], axis=1)


def kmeans(d2: np.ndarray, k: int, restarts: int = 10, seed: int = 0) -> np.ndarray:
    """Lloyd's k-means on a distance matrix (means are implicit), best of seeded k-means++ restarts.

    Every returned assignment is a fixed point: each period is at least as close to its own cluster mean as
    to any other, and no cluster is empty.
    """
    n = d2.shape[0]
    k = max(1, min(k, n))
    best, best_sse = None, np.inf
    for r in range(restarts):
        rng = np.random.default_rng(seed + r)
        labels = _kmeanspp(d2, k, rng)
        seen: set[bytes] = set()
        while labels.tobytes() not in seen:  # refilling empty clusters could lead back to an earlier assignment
            seen.add(labels.tobytes())
            cd = _centre_d2(d2, labels, k)
            own = cd[np.arange(n), labels]
            nearest = np.argmin(cd, axis=1)
            better = cd[np.arange(n), nearest] < own - 1e-12 * np.maximum(own, 1.0)
            new = np.where(better, nearest, labels)
            counts = np.bincount(new, minlength=k)
            for empty in np.flatnonzero(counts == 0):
                far = int(np.argmax(cd[np.arange(n), new] * (counts[new] > 1)))
                counts[new[far]] -= 1
                new[far] = empty
                counts[empty] = 1
            labels = new
        sse = kmeans_sse(d2, labels)
        if sse < best_sse:
            best, best_sse = labels.copy(), sse
    return renumber(best)


def pam(d2: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """k-medoids by greedy build and best-improvement swaps on unsquared distances.

    Returns (labels, medoid period per label).  Stops at a local optimum: no single swap of a medoid for a
    non-medoid lowers the summed distance.  Points go to the nearest medoid, the lowest medoid on ties.
    """
    dist = np.sqrt(np.maximum(np.asarray(d2, dtype=float), 0.0))
    n = dist.shape[0]
    k = max(1, min(k, n))
    medoids = [int(np.argmin(dist.sum(1)))]
    closest = dist[medoids[0]].copy()
    for _ in range(1, k):
        gain = np.maximum(closest[None, :] - dist, 0.0).sum(1)
        gain[medoids] = -1.0
        medoids.append(int(np.argmax(gain)))
        closest = np.minimum(closest, dist[medoids[-1]])
    medoids = sorted(medoids)

    def total(meds):
        return dist[:, meds].min(1).sum()

    current = total(medoids)
    while True:  # every swap lowers the total
        best_val, best_swap = current, None
        dm = dist[:, medoids]
        order = np.sort(dm, axis=1)
        first = order[:, 0]
        second = order[:, 1] if k > 1 else np.full(n, np.inf)
        nearest = np.argmin(dm, axis=1)
        for i in range(k):
            without = np.where(nearest == i, second, first)
            cand = np.minimum(without[None, :], dist).sum(1)  # swapping medoid i for each h
            cand[medoids] = np.inf
            h = int(np.argmin(cand))
            if cand[h] < best_val - 1e-12 * max(best_val, 1.0):
                best_val, best_swap = cand[h], (i, h)
        if best_swap is None:
            break
        i, h = best_swap
        medoids[i] = h
        medoids = sorted(medoids)
        current = total(medoids)
    labels = np.argmin(dist[:, medoids], axis=1)
    return labels, np.array(medoids)


def kmaxoids(d2: np.ndarray, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """k-maxoids: each centre moves to the member farthest from the other centres.

    Starts from the k-maxoid seeding of the literature (first centre random, each next one the point
    farthest from those chosen) and goes on until the centres are stable or return to an earlier
    state.  Returns (labels, maxoid period per label).
    """
    dist = np.sqrt(np.maximum(np.asarray(d2, dtype=float), 0.0))
    n = dist.shape[0]
    k = max(1, min(k, n))
    rng = np.random.default_rng(seed)
    cents = [int(rng.integers(n))]
    for _ in range(1, k):
        far = dist[:, cents].min(1)
        far[cents] = -1.0
        cents.append(int(np.argmax(far)))
    cents = np.array(cents)
    seen: set[bytes] = set()
    while cents.tobytes() not in seen:
        seen.add(cents.tobytes())
        labels = np.argmin(dist[:, cents], axis=1)
        new = cents.copy()
        for c in range(k):
            members = np.flatnonzero(labels == c)
            if len(members) == 0:
                continue
            others = np.delete(cents, c)
            score = dist[np.ix_(members, others)].sum(1) if len(others) else dist[members].sum(1)
            new[c] = members[int(np.argmax(score))]
        cents = new
    labels = np.argmin(dist[:, cents], axis=1)
    return labels, cents


def merge_tree_cuts(d2: np.ndarray, counts: list[int]) -> dict[int, np.ndarray]:
    """Ward labels for several cluster counts from one merge sequence (one tree, cut many times)."""
    n = d2.shape[0]
    cost = 0.5 * np.asarray(d2, dtype=float).copy()
    np.fill_diagonal(cost, np.inf)
    size = np.ones(n)
    owner = np.arange(n)
    alive = np.ones(n, dtype=bool)
    wanted = {max(1, min(c, n)) for c in counts}
    out: dict[int, np.ndarray] = {}
    if n in wanted:
        out[n] = renumber(owner.copy())
    for step in range(n - 1):
        m = cost.min()
        a, b = np.argwhere(cost <= m + REL_TIE * abs(m))[0]
        if a > b:
            a, b = b, a
        na, nb, nk = size[a], size[b], size
        new = ((na + nk) * cost[:, a] + (nb + nk) * cost[:, b] - nk * cost[a, b]) / (na + nb + nk)
        new[~alive] = np.inf
        new[a] = np.inf
        new[b] = np.inf
        cost[a, :] = new
        cost[:, a] = new
        cost[b, :] = np.inf
        cost[:, b] = np.inf
        size[a] = na + nb
        alive[b] = False
        owner[owner == b] = a
        if n - step - 1 in wanted:
            out[n - step - 1] = renumber(owner.copy())
    return {c: out[max(1, min(c, n))] for c in counts}
