"""Repeated passages of words across documents, found from hashes at difference-cover positions.

A difference cover modulo m is a small set of residues in which every shift between two texts occurs as a difference.  So
if two documents share a passage of ``window`` words, some position in it has a covered residue in both, however the
passage is shifted, and the ``window - m + 1`` words from there on hash alike.  Only windows at covered positions are
hashed and compared.

From such an anchor a match is extended as far as the anchor's reach.  Documents whose reach is equal word for word are
settled at once; where it differs, each full window within reach is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays as A
from tessera.session import stored

#: Perfect difference covers: residues whose pairwise differences give every shift modulo m exactly once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (1, 5, 11, 24, 25, 27)}
ANCHOR = {"key": np.uint64, "text": np.uint64, "doc": np.int64, "start": np.int32, "length": np.int32, "settled": np.uint8}
SPAN = "doc_id long, start long, length long, settled boolean"


def period_for(window: int) -> int:
    """The longest period that leaves anchors of at least a third of the window."""
    return max(m for m in COVERS if m == 1 or window - m + 1 >= max(window / 3, 2))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, offsets = A.words(texts)
    coded = flat.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(flat) else np.empty(0, np.uint64), offsets


def anchors(words: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Anchors with a reach of at least a window: key (hash of the anchor), text (of its reach), doc (number), start, length."""
    m = period_for(window)
    size = window - m + 1
    covered = np.isin(np.arange(m), COVERS[m])
    step = A.BLOCK - 2 * (window + m)
    found: list[tuple[np.ndarray, ...]] = []
    for x in range(0, len(words), step):
        at = np.arange(x, min(x + step, len(words)))
        doc = np.searchsorted(offsets, at, "right") - 1
        lo, hi = offsets[doc], offsets[doc + 1]
        use = covered[(at - lo) % m] & (at + size <= hi)
        at, doc, lo, hi = at[use], doc[use], lo[use], hi[use]
        start, end = np.maximum(at - m + 1, lo), np.minimum(at + window, hi)
        long = end - start >= window
        at, doc, lo, start, end = at[long], doc[long], lo[long], start[long], end[long]
        base = max(x - m, 0)
        prefix = A.prefix_hash(words[base:x + step + window])
        text = A.range_hash(prefix, start - base, end - base) + (at - start).astype(np.uint64) * np.uint64(A.BASE)
        found.append((A.range_hash(prefix, at - base, at + size - base), text, doc, start - lo, end - start))
    if not found:
        found = [tuple(np.empty(0, k) for k in (np.uint64, np.uint64, np.int64, np.int64, np.int64))]
    return dict(zip(("key", "text", "doc", "start", "length"), (np.concatenate(c) for c in zip(*found))))


def windows(words: np.ndarray, offsets: np.ndarray, window: int, doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> dict[str, np.ndarray]:
    """Every window within the given spans of texts, once, named by 128 bits of hash."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, offsets[doc] + start, 1)
    np.add.at(edge, offsets[doc] + start + length - window + 1, -1)
    at = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    keys = []
    for codes in (words, A.mix(words)):
        key = np.empty(len(at), np.uint64)
        for x in range(0, len(words), A.BLOCK - window):
            i, j = np.searchsorted(at, (x, x + A.BLOCK - window))
            if j > i:
                prefix = A.prefix_hash(codes[x:x + A.BLOCK])
                key[i:j] = A.range_hash(prefix, at[i:j] - x, at[i:j] - x + window)
        keys.append(key)
    text = np.searchsorted(offsets, at, "right") - 1
    return {"key": keys[0], "text": keys[1], "doc": text, "start": at - offsets[text], "length": np.full(len(at), window)}


def merged_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of each document as one."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    number = np.cumsum(np.r_[0, doc[1:] != doc[:-1]])
    wide = int(end.max()) + 1
    reach = np.maximum.accumulate(end + number * wide) - number * wide  # furthest end so far within the document
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])])
    return doc[new], start[new], reach[np.r_[new[1:], len(doc)] - 1]


def _by_text(found: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Rows by (key, text, document), and which stand in the smallest document that holds their text."""
    order = np.lexsort((found["doc"], found["text"], found["key"]))
    found = {k: v[order] for k, v in found.items()}
    new = np.r_[True, (found["key"][1:] != found["key"][:-1]) | (found["text"][1:] != found["text"][:-1])] if len(order) else np.empty(0, bool)
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return found, found["doc"] == found["doc"][head]


def _deal(found: dict[str, np.ndarray], n_buckets: int) -> pa.RecordBatch:
    """Pack a task's rows by key.  What a smaller document of the task holds too is settled, and spread evenly instead."""
    found, first = _by_text(found)
    doc, start, end = merged_spans(*(x[~first] for x in (found["doc"], found["start"], found["start"] + found["length"])))
    rest = {k: v[first] for k, v in found.items()}
    blank = np.zeros(len(doc), np.uint64)
    joined = {"key": np.r_[A.mix(doc.astype(np.uint64) + start.astype(np.uint64)), rest["key"]], "text": np.r_[blank, rest["text"]],
              "doc": np.r_[doc, rest["doc"]], "start": np.r_[start, rest["start"]], "length": np.r_[end - start, rest["length"]],
              "settled": np.r_[np.ones(len(doc)), np.zeros(len(rest["doc"]))]}
    return A.packed((joined["key"] % np.uint64(n_buckets)).astype(np.int64), {k: joined[k].astype(t) for k, t in ANCHOR.items()})


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that a smaller document holds too (settled), and those whose anchor has other surroundings elsewhere."""
    found = A.unpacked(batches, ANCHOR)
    if found is None:
        return
    done = found["settled"] == 1
    rest, first = _by_text({k: v[~done] for k, v in found.items()})
    key = rest["key"]
    new_key = np.r_[True, key[1:] != key[:-1]][:len(key)]
    number = np.cumsum(new_key) - 1
    texts = np.bincount(number, np.r_[True, (key[1:] != key[:-1]) | (rest["text"][1:] != rest["text"][:-1])][:len(key)])
    several = first & (texts[number] > 1) if len(key) else first
    for rows, keep, settled in ((found, done, True), (rest, ~first, True), (rest, several, False)):
        yield from A.in_slices(pa.RecordBatch.from_arrays(
            [pa.array(rows["doc"][keep]), pa.array(rows["start"][keep].astype(np.int64)), pa.array(rows["length"][keep].astype(np.int64)),
             pa.array(np.full(int(keep.sum()), settled))], names=["doc_id", "start", "length", "settled"]))


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Spans of words (doc_id, start, length) of ``docs`` (doc_id, text) covered by windows that also start in a document
    with a smaller doc_id.

    Spans may overlap.  Null texts have no words; rows without a doc_id are left out; rows that repeat a doc_id are taken
    for one document.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    n_buckets = A.buckets(docs)

    def hash_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.portions(batches):
            found = anchors(*_word_hashes(batch.column("text")), window)
            found["doc"] = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[found["doc"]]
            yield _deal(found, n_buckets)

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.portions(batches):
            words, offsets = _word_hashes(batch.column("text"))
            spans = batch.column("spans")
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(spans).to_numpy(zero_copy_only=False))
            flat = pc.list_flatten(spans)
            start, length = (pc.struct_field(flat, c).to_numpy(zero_copy_only=False) for c in ("start", "length"))
            inside = start + length <= np.diff(offsets)[doc]  # else the span is of another text with this doc_id
            found = windows(words, offsets, window, doc[inside], start[inside], length[inside])
            found["doc"] = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[found["doc"]]
            yield _deal(found, n_buckets)

    near = stored(docs.mapInArrow(hash_anchors, A.packed_schema(ANCHOR)).repartition("bucket").mapInArrow(_settle, SPAN), "passage-anchors")
    reach = near.filter("not settled").groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    compared = docs.join(reach, "doc_id").mapInArrow(hash_windows, A.packed_schema(ANCHOR)).repartition("bucket").mapInArrow(_settle, SPAN)
    return near.filter("settled").unionByName(compared.filter("settled")).drop("settled")


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            keep, at = [], 0
            for start, end in sorted((s["start"], s["start"] + s["length"]) for s in spans or ()):
                if end > at:
                    keep += words[at:start]
                    at = end
            keep += words[at:]
            n_words.append(len(words)), n_removed.append(len(words) - len(keep)), kept.append(b" ".join(keep))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                          pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document of ``docs`` without the passages that a document with a smaller doc_id holds too.

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by single spaces.  Rows without a doc_id stay
    whole; see ``repeated_passages`` for other odd rows.
    """
    spans = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    return docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_words long, n_removed long, kept string")
