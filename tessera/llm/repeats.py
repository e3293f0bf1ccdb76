"""Repeated byte strings across a corpus, by enhanced suffix arrays over content-dealt pieces.

Every window of ``width`` bytes is named by the smallest hash among its 16-byte grams, its anchor.  Equal windows have
equal anchors at equal offsets, so consecutive windows with one anchor form a piece, and pieces dealt by anchor hash
bring all occurrences of a repeated string together, on any number of tasks.

Pieces that are equal as a whole are one entry with many occurrences.  Where an anchor has different pieces, the texts
to the right of the anchor are sorted into a suffix array; scanning its common-prefix lengths with a stack gives the
interval tree, and within each interval the texts to the left, scanned alike, part the occurrences into groups that
nothing extends to the left.  A group lists all its occurrences, not just neighbours in the array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays as A
from tessera.session import stored

GRAM = 16
#: Anchors with more different pieces than this are dealt again, window by window.
LARGEST_GROUP = 20_000
RUN = {"h": np.uint64, "piece": np.uint64, "doc": np.int64, "start": np.int64, "size": np.uint8, "left": np.uint8, "state": np.uint8}
SINGLE, FIRST, REPEAT = 0, 1, 2
FOUND = "grp long, doc_id long, start long, length int, kind byte, left int"
OCCURRENCE = "grp long, doc_id long, start long, length int, first boolean"
#: Kinds of rows that come out of the first pass: occurrences, and pieces that need a suffix array.
K_REPEAT, K_FIRST, K_OPEN, K_CROWDED = 0, 1, 2, 3


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: text number, start in the text, number of windows, anchor's offset, hashes."""
    grams = width - GRAM + 1
    codes, codes2 = A.byte_codes(1), A.byte_codes(2)
    ends = offsets[1:]
    closed = np.zeros(len(data) + 1, np.int32)  # window starts from which a window would leave its text
    np.add.at(closed, np.maximum(offsets[:-1], ends - width + 1), 1)
    np.add.at(closed, ends, -1)
    inside = np.cumsum(closed[:-1], dtype=np.int32) == 0
    step = A.BLOCK - 2 * width
    low = np.uint64(A.BLOCK - 1)
    found: list[tuple[np.ndarray, ...]] = []
    for x in range(0, max(len(data) - width + 1, 0), step):
        part = data[x:x + step + width - 1]
        h = A.window_hash(codes[part], GRAM)
        m = A.sliding_min((h & ~low) | np.arange(len(h), dtype=np.uint64), grams)
        ok = inside[x:x + len(m)]
        new = np.r_[True, (m[1:] != m[:-1]) | ~ok[:-1]] & ok
        last = np.r_[(m[1:] != m[:-1]) | ~ok[1:], True] & ok
        s, e = np.flatnonzero(new), np.flatnonzero(last) + 1
        left = (m[s] & low).astype(np.int64) - s
        prefix = A.prefix_hash(codes2[part])
        piece = A.range_hash(prefix, s, e + width - 1) + left.astype(np.uint64) * np.uint64(A.BASE)
        found.append((m[s] >> np.uint64(20), piece, s + x, e - s, left))
    if not found:
        found = [tuple(np.empty(0, k) for k in (np.uint64, np.uint64, np.int64, np.int64, np.int64))]
    h, piece, start, size, left = (np.concatenate(c) for c in zip(*found))
    text = np.searchsorted(offsets, start, "right") - 1
    return {"h": h, "piece": piece, "text": text, "start": start - offsets[text], "size": size, "left": left}


def _earliest(run: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Runs by (anchor, piece, document, start); the number of each piece; which runs are its earliest occurrence."""
    order = np.lexsort((run["start"], run["doc"], run["piece"], run["h"]))
    run = {k: v[order] for k, v in run.items()}
    new = np.r_[True, (run["h"][1:] != run["h"][:-1]) | (run["piece"][1:] != run["piece"][:-1])]
    number = np.cumsum(new) - 1
    head = np.flatnonzero(new)[number]
    return run, number, (run["doc"] == run["doc"][head]) & (run["start"] == run["start"][head])


def _deal_runs(width: int, n_buckets: int):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.portions(batches):
            data, offsets = A.text_bytes(batch.column("text"))
            run = anchored_runs(data, offsets, width)
            if not len(run["h"]):
                continue
            run["doc"] = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[run.pop("text")]
            run, number, first = _earliest(run)
            # Later occurrences within the task are settled: they need no common bucket and are spread evenly.
            run["state"] = np.where(first, np.where(np.bincount(number)[number] > 1, FIRST, SINGLE), REPEAT)
            key = np.where(first, run["h"], A.mix(run["start"].astype(np.uint64) ^ run["piece"]))
            yield A.packed((key % np.uint64(n_buckets)).astype(np.int64), {k: run[k].astype(t) for k, t in RUN.items()})
    return task


def _settle_runs(width: int, largest: int):
    def rows(run, keep, kind) -> pa.RecordBatch:
        group = run["h"] if kind >= K_OPEN else run["piece"]
        windows = run["size"][keep].astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(group[keep].view(np.int64)), pa.array(run["doc"][keep]), pa.array(run["start"][keep]),
            pa.array(windows + np.int32(width - 1)), pa.array(np.full(len(windows), kind, np.int8)),
            pa.array(run["left"][keep].astype(np.int32)),
        ], names=["grp", "doc_id", "start", "length", "kind", "left"])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = A.unpacked(batches, RUN)
        if run is None:
            return
        settled = run["state"] == REPEAT
        yield from A.in_slices(rows(run, np.flatnonzero(settled), K_REPEAT))
        run, number, first = _earliest({k: v[~settled] for k, v in run.items()})
        if not len(number):
            return
        yield from A.in_slices(rows(run, np.flatnonzero(~first), K_REPEAT))
        head = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
        often = (np.bincount(number) > 1) | (np.bincount(number, run["state"] == FIRST) > 0)
        yield from A.in_slices(rows(run, head[often], K_FIRST))
        h = run["h"][head]
        anchor = np.cumsum(np.r_[True, h[1:] != h[:-1]]) - 1
        pieces = np.bincount(anchor)[anchor]
        yield from A.in_slices(rows(run, head[(pieces > 1) & (pieces <= largest)], K_OPEN))
        yield from A.in_slices(rows(run, head[pieces > largest], K_CROWDED))
    return task


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    x = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (x.bit_length() + 7) // 8


def prefix_intervals(texts: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
    """Interval tree of sorted ``texts``: (length, lo, hi) where texts[lo:hi], and no neighbour, share that prefix.

    One pass with a stack over the common-prefix lengths of neighbours; only lengths of at least ``least`` are output.
    """
    stack: list[tuple[int, int]] = []
    for i in range(1, len(texts) + 1):
        shared = common_prefix(texts[i - 1], texts[i]) if i < len(texts) else -1
        lo = i - 1
        while stack and stack[-1][0] > shared:
            length, lo = stack.pop()
            yield length, lo, i
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, lo))


def repeat_groups(pieces: list[tuple[int, int, bytes, bytes]], width: int) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats around one anchor: (bytes left of it, bytes from it on, piece numbers), at least ``width`` long.

    ``pieces`` hold document, anchor position, reversed text before the anchor and text from the anchor on.
    """
    by_right = sorted(range(len(pieces)), key=lambda i: pieces[i][3])
    for right, lo, hi in prefix_intervals([pieces[i][3] for i in by_right], 1):
        by_left = sorted(by_right[lo:hi], key=lambda i: pieces[i][2])
        for left, first, last in prefix_intervals([pieces[i][2] for i in by_left], max(width - right, 0)):
            group = by_left[first:last]
            after = {pieces[i][3][right:right + 1] for i in group}
            if len(after) > 1 or after == {b""}:  # else a longer repeat holds the same occurrences
                yield left, right, group


def _cut_pieces(width: int):
    """Texts with their open pieces -> rows of (key, doc_id, anchor, left, right); a null key marks a settled repeat."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            seen: dict[bytes, tuple[int, int]] = {}
            crowded: list[tuple[int, int, bytes]] = []
            for doc, text, pieces in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("pieces").to_pylist()):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                for p in pieces:
                    s, a, e = p["start"], p["start"] + p["left"], p["start"] + p["length"]
                    if p["kind"] == K_OPEN:
                        out.append((p["grp"], doc, a, raw[s:a][::-1], raw[a:e]))
                    else:
                        crowded += [(doc, i, raw[i:i + width]) for i in range(s, e - width + 1)]
            for doc, i, window in sorted(crowded):
                if seen.setdefault(window, (doc, i)) == (doc, i):
                    out.append((hash_bytes(window), doc, i, b"", window))
                else:
                    out.append((None, doc, i, b"", b""))
            for i in range(0, len(out), 20_000):
                keys, docs, at, left, right = zip(*out[i:i + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(docs, pa.int64()), pa.array(at, pa.int64()),
                                                  pa.array(left, pa.binary()), pa.array(right, pa.binary())],
                                                 names=["grp", "doc_id", "anchor", "left", "right"])
    return task


def hash_bytes(text: bytes) -> int:
    codes = A.byte_codes(3)[np.frombuffer(text, np.uint8)]
    return int(A.range_hash(A.prefix_hash(codes), np.array([0]), np.array([len(text)])).view(np.int64)[0])


def _all_occurrences(key: int, pieces: list, width: int) -> Iterator[tuple]:
    """Every occurrence of every maximal repeat around one anchor."""
    for n, (left, right, group) in enumerate(repeat_groups(pieces, width)):
        name = (key + n * 0x5851F42D4C957F2D + 2**63) % 2**64 - 2**63
        earliest = min(pieces[i][:2] for i in group)
        for i in group:
            yield name, pieces[i][0], pieces[i][1] - left, left + right, pieces[i][:2] == earliest


def _later_occurrences(key: int, pieces: list, width: int) -> Iterator[tuple]:
    """For each piece the bytes that belong to repeats with an earlier occurrence.

    All repeats around an anchor hold it, so those of one piece join up to a single span.
    """
    reach: dict[int, tuple[int, int]] = {}
    for left, right, group in repeat_groups(pieces, width):
        earliest = min(pieces[i][:2] for i in group)
        for i in group:
            if pieces[i][:2] != earliest:
                before = reach.get(i, (0, 0))
                reach[i] = max(before[0], left), max(before[1], right)
    for i, (left, right) in reach.items():
        yield key, pieces[i][0], pieces[i][1] - left, left + right, False


def _scan_pieces(width: int, found):
    """Sorted rows of pieces -> what ``found`` says of the pieces of each anchor."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          names=["grp", "doc_id", "start", "length", "first"])

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        key, pieces = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("grp", "doc_id", "anchor", "left", "right"))):
                if row[0] is None:
                    out.append((None, row[1], row[2], width, False))
                    continue
                if row[0] != key:
                    out += found(key, pieces, width) if len(pieces) > 1 else ()
                    key, pieces = row[0], []
                pieces.append(row[1:])
                if len(out) > 20_000:
                    yield table(out)
                    out = []
        out += found(key, pieces, width) if len(pieces) > 1 else ()
        if out:
            yield table(out)
    return task


def find_repeats(docs: DataFrame, width: int = 100, largest_group: int = LARGEST_GROUP, later_only: bool = False) -> DataFrame:
    """Occurrences of all byte strings of at least ``width`` bytes that repeat in ``docs`` (doc_id, text).

    Returns grp, doc_id, start, length (bytes) and first: whether no earlier occurrence of the group exists, by doc_id
    and then by start.  A long repeat is reported in overlapping parts, one for each anchor.  With ``later_only``, first
    occurrences are left out and a place's repeats around one anchor are joined, so the result cannot outgrow the text.
    Null texts count as empty; rows without a doc_id are left out; rows that repeat a doc_id are taken for one document.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    runs = docs.mapInArrow(_deal_runs(width, A.buckets(docs)), A.packed_schema(RUN)).repartition("bucket")
    found = stored(runs.mapInArrow(_settle_runs(width, largest_group), FOUND), "repeat-pieces")
    whole = found.filter(F.col("kind") == K_REPEAT if later_only else F.col("kind") < K_OPEN).select(
        "grp", "doc_id", "start", "length", (F.col("kind") == K_FIRST).alias("first"))
    waiting = found.filter(F.col("kind") >= K_OPEN).groupBy("doc_id").agg(
        F.collect_list(F.struct("grp", "start", "length", "left", "kind")).alias("pieces"))
    pieces = docs.join(waiting, "doc_id").mapInArrow(_cut_pieces(width), "grp long, doc_id long, anchor long, left binary, right binary")
    spread = F.coalesce("grp", F.xxhash64("doc_id", "anchor"))
    scan = _scan_pieces(width, _later_occurrences if later_only else _all_occurrences)
    return whole.unionByName(pieces.repartition(spread).sortWithinPartitions("grp").mapInArrow(scan, OCCURRENCE))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            keep, at, removed, runs, open_at = [], 0, 0, 0, -1
            for s in sorted((s["start"], s["start"] + s["length"]) for s in spans or ()):
                start, end = max(s[0], at), min(s[1], len(raw))
                if end <= start:
                    continue
                runs += start > open_at
                keep.append(raw[at:start])
                removed += end - start
                at = open_at = end
            keep.append(raw[at:])
            n_bytes.append(len(raw)), n_removed.append(removed), n_spans.append(runs), kept.append(b"".join(keep))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, width: int = 100, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Every document of ``docs`` without the bytes that an earlier occurrence of a repeated string already holds.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the remaining bytes; cut at any byte, so they
    need not be valid UTF-8).  See ``find_repeats`` for null and repeated rows; rows without a doc_id stay whole.
    """
    again = find_repeats(docs, width, largest_group, later_only=True)
    spans = again.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    return docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
