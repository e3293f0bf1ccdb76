"""Near-duplicates by SimHash: fingerprints a few bits apart, found by joining binary tries with themselves.

With a budget of b differing bits and a fingerprint cut into b + 3 blocks, two linked fingerprints agree on at least
three whole blocks.  Fingerprints are dealt by the value of every three blocks, which leaves few in one place however
large the corpus is: the bits that remain bound a bucket's size.  In each bucket a trie is joined with itself: pairs of
nodes go down together, add up differing bits, and are dropped once these exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: Blocks that linked fingerprints share, and pairs of trie nodes that are followed at a time.
SHARED_BLOCKS = 3
FRONTIER = 500_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's shingles of words, lower-cased in ASCII; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(len(words) - shingle + 1, 1)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    ends = starts[min(shingle, len(words)):] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), ends.tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 10_000):
        ones += np.unpackbits(hashes[i:i + 10_000].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, simhash) for every row of ``docs`` (doc_id, text)."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             names=["doc_id", "simhash"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "doc_id long, simhash long")


def block_masks(bits: int) -> list[int]:
    """Masks of the blocks that a fingerprint is cut into for a budget of ``bits`` differing bits."""
    edges = np.linspace(0, 64, bits + SHARED_BLOCKS + 1).astype(int).tolist()
    return [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]


def trie_pairs(values: np.ndarray, bucket: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``values`` of one bucket at most ``bits`` differing bits apart, in parts.

    ``values`` must be distinct within a bucket and sorted by (bucket, value).  A node is a range of positions that share
    their leading bits.  The join starts with each bucket's root paired with itself.
    """
    n = len(values)
    new = np.r_[True, bucket[1:] != bucket[:-1]]
    lo = np.flatnonzero(new)
    hi = np.r_[lo[1:], n]
    more = hi - lo > 1
    lo, hi = lo[more], hi[more]
    # ones[b] counts set bits among values before a position, so a node splits at its number of zeros.
    stack = [(63, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, a, b, c, d, off = stack.pop()
        if not len(a):
            continue
        if bit < 0:
            apart = a != c
            yield a[apart], c[apart]
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(bit, *(x[s] for x in (a, b, c, d, off))) for s in (slice(half), slice(half, None))]
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)]
        s = ones[bit]
        m, k = b - (s[b] - s[a]), d - (s[d] - s[c])
        same = (a == c) & (b == d)
        parts = [  # a node paired with itself gives its mixed pair once
            (a, m, c, k, off), (m, b, k, d, off), (a, m, k, d, off + 1),
            *([tuple(x[~same] for x in (m, b, c, k, off + 1))] if not same.all() else []),
        ]
        a, b, c, d, off = (np.concatenate(x) for x in zip(*parts))
        keep = (b > a) & (d > c) & (off <= bits) & ~((a == c) & (b == d) & (b - a == 1))
        stack.append((bit - 1, a[keep], b[keep], c[keep], d[keep], off[keep]))


def _join_tries(bits: int):
    masks = np.array(block_masks(bits), np.uint64)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        value, node, combo = (table.column(c).to_numpy() for c in ("simhash", "node", "blocks"))
        value = value.view(np.uint64)
        key = value & np.bitwise_or.reduce(np.where((combo[:, None] >> np.arange(len(masks))) & 1, masks, np.uint64(0)), axis=1)
        order = np.lexsort((value, key, combo))
        value, node, key, combo = value[order], node[order], key[order], combo[order]
        bucket = np.cumsum(np.r_[True, (key[1:] != key[:-1]) | (combo[1:] != combo[:-1])])
        root, links = np.arange(len(value)), np.zeros(len(value), np.int64)
        for a, b in trie_pairs(value, bucket, bits):
            # A pair may agree on more than three blocks; it counts where its first three were dealt.
            same = ((value[a] ^ value[b])[:, None] & masks) == 0
            first = same & (np.cumsum(same, axis=1) <= SHARED_BLOCKS)
            here = (first << np.arange(len(masks))).sum(axis=1) == combo[a]
            a, b = a[here], b[here]
            links += np.bincount(a, minlength=len(value)) + np.bincount(b, minlength=len(value))
            root = _united(root, a, b)
        linked = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked])],
                                         names=["node", "root", "links"])
    return task


def _united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after joining the sets of a[i] and b[i]; a root is its own root."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root[np.maximum(ra, rb)] = np.minimum(ra, rb)
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``edges`` (a, b), for every node that has an edge.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones, are linked to the
    smallest node around it.  The number of edges never grows, and each round is written to the shared folder.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def step(e: DataFrame, larger: bool) -> DataFrame:
        around = both(e) if larger else e  # edges run from the larger node a to the smaller b
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = around.join(least, "a")
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger else (
            joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))))
        return moved.filter("a != b").distinct()

    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    before, now = None, state(edges)
    while now != before:
        edges = stored(step(step(edges, True), False), "component-edges")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``bits`` differing bits.

    Returns doc_id, simhash (signed), n_links (other fingerprints within reach) and component_id (smallest doc_id of the
    group).  Documents with one fingerprint are one node, so copies are never paired with each other.  Texts without words,
    null ones included, have fingerprint 0.  Rows without a doc_id are grouped, but name no group.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")).filter("node is not null"), "fingerprint-nodes")
    combos = [sum(1 << i for i in c) for c in combinations(range(bits + SHARED_BLOCKS), SHARED_BLOCKS)]
    masks = block_masks(bits)
    of = {c: sum(m for i, m in enumerate(masks) if c >> i & 1) for c in combos}
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    dealt = nodes.select("simhash", "node", F.explode(F.array(*[
        F.struct(F.lit(c).alias("blocks"), F.col("simhash").bitwiseAND(F.lit(signed(m))).alias("key")) for c, m in of.items()
    ])).alias("d")).select("simhash", "node", "d.blocks", "d.key").repartition("blocks", "key").drop("key")
    linked = stored(dealt.mapInArrow(_join_tries(bits), "node long, root long, links long"), "fingerprint-links")
    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("n_links"))
    named = stored(nodes.join(groups, "node", "left").join(links, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "fingerprint-groups")
    return prints.join(named, "simhash", "left").select("doc_id", "simhash", "n_links", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without those that a group's first document, by doc_id, stands for."""
    again = near_duplicates(docs, shingle, bits).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(stored(again, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)
