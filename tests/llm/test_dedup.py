"""Deduplication operators against brute-force versions on small invented tables with odd rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import exact, passages, repeats, simhash

SCHEMA = "doc_id long, text string, digest string"


def invented(seed: int = 3) -> list[tuple]:
    """Made-up texts that share passages, shifted, edited and nested, next to null, empty, very long and repeated ones."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("ab") * rng.randint(1, 2) + str(rng.randint(0, 400)) for _ in range(n)]
    common = words(160)
    texts: list[str | None] = [None, "", " \n ", "x" * 500, "x" * 130, "é" * 90]
    for _ in range(40):
        a, b = sorted(rng.sample(range(161), 2))
        part = common[a:b]
        if part and rng.random() < 0.5:
            part[rng.randrange(len(part))] = "edited"
        texts.append(" ".join(words(rng.randint(0, 30)) + part + words(rng.randint(0, 30))))
    texts += [" ".join(common)] * 5 + [" ".join(words(30_000))]
    rng.shuffle(texts)
    return [(i * 3, t, "clash") for i, t in enumerate(texts)] + [(None, "no identifier " * 30, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(5)


@pytest.mark.parametrize("largest_group", [repeats.LARGEST_GROUP, 1])
def test_repeated_strings_match_brute_force(docs, largest_group):
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs, 100, largest_group).collect()}
    seen: set[bytes] = set()
    for doc, text, _ in sorted(invented()[:-1], key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            window = raw[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        assert (got[doc]["n_bytes"], got[doc]["n_removed"], got[doc]["n_spans"], bytes(got[doc]["kept"])) == (len(raw), sum(gone), runs, kept)
    assert got[None]["n_removed"] == 0


def test_repeat_groups_list_all_occurrences(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(140))
    rows = [(i, f"{i}{i * 7}" * 9 + passage + f"{i * 13}" * 9) for i in range(4)]
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 100)
    groups = found.groupBy("grp").agg(F.countDistinct("doc_id").alias("docs"), F.sum(F.col("first").cast("int")).alias("first")).collect()
    assert groups and all(g["docs"] == 4 and g["first"] == 1 for g in groups)
    assert {r["length"] for r in found.collect()} <= set(range(100, 141))


def test_repeated_passages_match_brute_force(docs):
    got = {r["doc_id"]: r for r in passages.remove_passages(docs, 50).collect()}
    seen: dict[tuple, int] = {}
    for doc, text, _ in sorted(invented()[:-1], key=lambda r: r[0]):
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), doc) < doc:
                gone[i:i + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (got[doc]["n_words"], got[doc]["n_removed"], got[doc]["kept"]) == (len(words), sum(gone), kept)


def test_covers_hold_every_shift():
    for m, cover in passages.COVERS.items():
        assert {(a - b) % m for a in cover for b in cover} == set(range(m))


@pytest.mark.parametrize("digest", [exact.text_digest, lambda text: F.substring(exact.text_digest(text), 1, 1)])
def test_copies_are_told_apart_by_text(docs, digest):
    got = {r["doc_id"]: r for r in exact.copy_groups(docs, digest=digest).collect()}
    rows = invented()
    for doc, text, _ in rows:
        same = [d for d, t, _ in rows if (t or "") == (text or "")]
        keep = max((d for d in same if d is not None), default=None)
        assert (got[doc]["keep_id"], got[doc]["group_size"], got[doc]["kept"]) == (keep, len(same), doc == keep)


def test_drop_copies_keeps_whole_rows(docs):
    twice = docs.unionByName(docs)
    got = exact.drop_copies(twice)
    assert got.columns == docs.columns
    kept = [tuple(r) for r in got.collect()]
    assert len(kept) == len({t or "" for _, t, _ in invented()}) and set(kept) <= set(invented())


def test_fingerprints_and_groups_match_brute_force(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 3, 2).collect()}
    prints = {}
    for doc, text, _ in invented()[:-1]:
        words = (text or "").lower().encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    for doc in prints:
        assert (got[doc]["simhash"] % 2**64, got[doc]["component_id"]) == (prints[doc], group[doc])


def test_trie_join_finds_all_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 30, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64)) for _ in range(6))]))
    pairs = {tuple(sorted((int(a), int(b)))) for x, y in simhash.trie_pairs(values, np.zeros(len(values)), 2) for a, b in zip(x, y)}
    assert pairs == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 2}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(none).count() == passages.remove_passages(none).count() == 0
    assert exact.copy_groups(none).count() == exact.drop_copies(none).count() == simhash.near_duplicates(none).count() == 0


def test_digest_of_text(spark):
    assert spark.createDataFrame([("é",)], "t string").select(exact.text_digest(F.col("t"))).first()[0] == sha256("é".encode()).hexdigest()


def test_copies_keep_clashing_columns(spark):
    rows = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "x", 7)], "doc_id long, text string, _null int").withColumn("rest", F.lit("clash"))
    assert {tuple(r) for r in exact.drop_copies(rows).collect()} == {(2, "", 6, "clash"), (3, "x", 7, "clash")}
