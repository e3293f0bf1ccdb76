"""Scoring texts by a probabilistic suffix tree over words.

A word's probability is that after the longest context that the tree keeps.  A context is kept only if what follows it
foretells words better than the context without its earliest word does, each word being judged by the others alone.

Counts and kept contexts are tables that grow with the corpus.  A text's score is a sum of weights of its sequences: a word
weighs its log probability without context, a kept context the share it leaves to words not stored after it, and a sequence
after a kept context what it adds to both.  Weights of common sequences are added where the text is read; the others,
which no text or source can make frequent, are joined.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import arrays as A
from tessera.session import stored

#: The token that ends every text; no word holds white space.
END = "\n"
#: Share of the training tokens from which a sequence is scored without a join.  At most 1 / share sequences of each length
#: reach it, whatever the corpus, so their list may go to every task.
COMMON = 1e-6
#: Times a sequence must occur to be stored, at any size of corpus.
LEAST_COUNT = 2
#: The gain in nats over the training tokens that keeps a context.  A token does not count towards its own probability, or
#: chance repeats after a context would pass for a pattern and lower the scores of new texts.
LEAST_GAIN = 20.0
#: A sketch has 2 ** SKETCH bits at most.  A fuller one lets more sequences through to the exact join and changes no result.
SKETCH = 28
#: Bytes of text that a task holds as words at once; each word takes up some twenty numbers.
PORTION = 4 << 20
WORD_CODES = A.byte_codes(11)


def _tokens(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Code of each token, the tokens that codes stand for, and the offsets between texts; every text ends with END.

    Words are lower-cased once they are apart: Arrow's ascii_lower misreads a column that is part of a longer one.
    """
    flat, offsets = A.words(column)
    coded = flat.dictionary_encode()
    codes = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), offsets[1:], len(coded.dictionary))
    return codes, pa.concat_arrays([pc.ascii_lower(coded.dictionary), pa.array([END], pa.large_string())]), offsets + np.arange(len(offsets))


def _word_ids(tokens: pa.Array) -> np.ndarray:
    data, offsets = A.text_bytes(tokens)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return A.mix(np.add.reduceat(WORD_CODES[data] * A.powers()[0][place % A.BLOCK], offsets[:-1]))


def _pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The same numbers as Spark's xxhash64(first, second)."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, bits: (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))
    h = np.full(len(first), 42, np.uint64)
    for value in (first, second):
        h = (h + p5 + np.uint64(8)) ^ (turn(value * p2, 31) * p1)
        h = turn(h, 27) * p1 + p4
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        h ^= h >> np.uint64(32)
    return h


def _sequences(words: np.ndarray, starts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 2: ids of the sequences that end at each word, of their contexts, and whether one fits in its text.

    The end of the text before, which is alike for all, counts as a text's first context.
    """
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    sequence = words
    for length in range(2, longest + 1):
        context = np.r_[words[-1:], sequence[:-1]]
        sequence = _pair_ids(context, sequence)
        yield sequence, context, place >= length - 2


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in A.portions(batches, most_bytes=PORTION):
        codes, distinct, _ = _tokens(batch.column("text"))
        n = np.bincount(codes, minlength=len(distinct))
        yield from A.in_slices(pa.RecordBatch.from_arrays([pa.array(_word_ids(distinct).view(np.int64)), pa.array(n.astype(np.int64))], names=["id", "n"]))


def _sketch(ids: DataFrame) -> np.ndarray:
    """Bits that are set for every id of the table, and by chance for some others: eight or more for each id if they may be as many."""
    log = min(max((8 * ids.count()).bit_length(), 16), SKETCH)
    bit = F.shiftrightunsigned("id", 64 - log) + 1  # Spark numbers bits from 1, in buckets of some thousands
    rows = ids.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("at")).groupBy("bucket").agg(
        F.bitmap_construct_agg("at").alias("bits"))
    out = np.zeros((1 << log) // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        out[start:start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out


def _may_hold(sketch: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = ids >> np.uint64(62 - len(sketch).bit_length())  # a sketch has 8 * len(sketch) bits, a power of two
    return (sketch[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _count_sequences(length: int, stored_ones, kept_ones=None):
    """Counts of sequences of ``length`` words, leaving out those with a shorter part that is surely not stored.

    ``suffix`` is the context without its earliest word; it must perhaps be one of ``kept_ones``.
    """
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in A.portions(batches, most_bytes=PORTION):
            codes, distinct, starts = _tokens(batch.column("text"))
            sequence = context = _word_ids(distinct)[codes]
            for longer, before, fits in _sequences(sequence, starts, length):
                last, suffix, sequence, context = sequence, context, longer, before
            if kept_ones is not None:
                fits = fits & _may_hold(kept_ones.value, suffix)
            at = np.flatnonzero(fits)
            at = at[_may_hold(stored_ones.value, context[at]) & _may_hold(stored_ones.value, last[at])]
            _, first, n = np.unique(sequence[at], return_index=True, return_counts=True)
            at = at[first]
            ids = [pa.array(x[at].view(np.int64)) for x in (context, last, suffix)]
            yield from A.in_slices(pa.RecordBatch.from_arrays([*ids, pa.array(n.astype(np.int64))], names=["context", "shorter", "suffix", "n"]))
    return task


def fit_tree(texts: DataFrame, words: DataFrame) -> tuple[list[DataFrame], int]:
    """Weights (id, n, weight) of the sequences and contexts that the tree of ``texts`` (text) keeps, and its longest context.

    ``words`` holds the id, count n and log10 probability p of each word.  The tree grows from its root until the test of
    gain keeps no context: of longer sequences, only those are stored whose middle, without both end words, is a kept context
    and whose two parts without one end word are stored.
    """
    weights, kept, share = [], None, texts.sparkSession.sparkContext.broadcast
    level = words.filter(F.col("n") >= LEAST_COUNT)
    for length in itertools.count(2):
        sketches = [share(_sketch(ids)) for ids in (level, kept and kept.select(F.col("context").alias("id"))) if ids]
        counted = texts.mapInArrow(_count_sequences(length, *sketches), "context long, shorter long, suffix long, n long").groupBy(
            "context", "shorter").agg(F.first("suffix").alias("suffix"), F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)
        if kept:
            counted = counted.join(kept.select(F.col("context").alias("suffix")), "suffix", "left_semi")
        counted = stored(counted.join(level.select(F.col("id").alias("context"), F.col("n").alias("total")), "context").join(
            level.select(F.col("id").alias("shorter"), F.col("p").alias("shorter_p")), "shorter"), "sequences")
        for sketch in sketches:
            sketch.destroy()
        n, total, seen, kinds, size, rest = (F.col(c) for c in ("n", "total", "seen", "kinds", "size", "rest"))
        alike = Window.partitionBy("context")
        sized = counted.withColumns({"seen": F.sum("n").over(alike), "kinds": F.count("*").over(alike) + 1}).withColumns(
            {"size": total + kinds, "rest": (total - seen + kinds) / (total + kinds)})
        others = F.when(n > LEAST_COUNT, (n - 1) / (size * F.pow(F.lit(10.0), "shorter_p"))).otherwise(0.0)
        gain = F.sum(n * F.log(others + rest)) + F.first(total - seen) * F.log(F.first("rest"))
        kept = stored(sized.groupBy("context").agg(F.first("size").alias("size"), F.first("rest").alias("rest"), gain.alias("gain")).filter(
            F.col("gain") >= LEAST_GAIN).drop("gain"), "contexts")
        if kept.isEmpty():
            return weights, length - 2
        p = F.log10(n / size + rest * F.pow(F.lit(10.0), "shorter_p"))
        level = stored(counted.join(kept, "context", "left").select(
            F.xxhash64("context", "shorter").alias("id"), "n", F.coalesce(p, "shorter_p").alias("p"), (p - F.col("shorter_p") - F.log10("rest")).alias("weight")), "tree-level")
        weights += [level.filter("weight is not null").select("id", "n", "weight"),
                    kept.select(F.col("context").alias("id"), F.col("size").alias("n"), F.log10("rest").alias("weight"))]


def score_texts(docs: DataFrame) -> DataFrame:
    """log10 probability of every text of ``docs`` (doc_id, text, learn), learning from rows where ``learn`` is true.

    Returns doc_id, learn, n_tokens, n_known (tokens that the training texts hold), train_tokens, base_score (smoothed
    word counts alone) and score.  Null texts count as empty: they hold the end token alone.  Every row is scored by
    itself, also where a doc_id repeats.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    texts = docs.filter("learn").select("text")
    counts = stored(texts.mapInArrow(_count_words, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).filter("n > 0"), "words")
    known = counts.agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
    n_all, kinds = int(known["n"] or 0), int(known["kinds"])
    unseen = math.log10(0.5 / (n_all + 0.5 * (kinds + 1)))
    words = counts.withColumn("p", F.log10((F.col("n") + 0.5) / (n_all + 0.5 * (kinds + 1))))

    # Every token starts from the probability of an unseen one.
    above = F.col("p") - unseen
    weights = words.select("id", "n", F.lit(1).alias("known"), above.alias("base"), above.alias("weight"))
    parts, depth = fit_tree(texts, words)
    for part in parts:
        weights = weights.unionByName(part.select("id", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "weight"))
    weights = stored(weights.groupBy("id").agg(F.max("n").alias("n"), *[F.sum(c).alias(c) for c in ("known", "base", "weight")]), "weights")
    is_common = F.col("n") >= max(COMMON * n_all, 1)
    common = weights.filter(is_common).toPandas()
    ids = common["id"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ids)
    model = spark.sparkContext.broadcast((_sketch(weights), ids[order], *(common[c].to_numpy(float)[order] for c in ("known", "base", "weight"))))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every text a row of sums over common sequences, and a row for each other sequence that may have a weight."""
        sketch, ids, *values = model.value
        row = itertools.count(TaskContext.get().partitionId() << 40)
        for batch in A.portions(batches, most_bytes=PORTION):
            codes, distinct, starts = _tokens(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            rows = np.fromiter(row, np.int64, batch.num_rows)
            words = _word_ids(distinct)[codes]
            sums, rare = np.zeros((3, batch.num_rows)), []
            for sequence, fits in [(words, np.ones(len(words), bool)), *((s, f) for s, _, f in _sequences(words, starts, depth + 1))]:
                at = np.flatnonzero(fits & _may_hold(sketch, sequence))
                place, found = _find(ids, sequence[at])
                for total, value in zip(sums, values):
                    total += np.bincount(text[at[found]], value[place[found]], minlength=batch.num_rows)
                rare.append((rows[text[at[~found]]], sequence[at[~found]].view(np.int64)))
            n_tokens = np.diff(starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), batch.column("doc_id"), batch.column("learn"), pa.nulls(batch.num_rows, pa.int64()), pa.array(n_tokens),
                pa.array(sums[0].astype(np.int64)), pa.array(sums[1] + n_tokens * unseen), pa.array(sums[2] + n_tokens * unseen),
            ], names=["row", "doc_id", "learn", "id", "n_tokens", "n_known", "base", "score"])
            for of_row, sequence in rare:
                none = lambda kind: pa.nulls(len(of_row), kind)
                yield from A.in_slices(pa.RecordBatch.from_arrays([
                    pa.array(of_row), none(pa.int64()), none(pa.bool_()), pa.array(sequence), none(pa.int64()), none(pa.int64()), none(pa.float64()), none(pa.float64()),
                ], names=["row", "doc_id", "learn", "id", "n_tokens", "n_known", "base", "score"]))

    parts = stored(docs.mapInArrow(read, "row long, doc_id long, learn boolean, id long, n_tokens long, n_known long, base double, score double"),
                   "text-scores")
    rare = parts.filter("id is not null").select("row", "id").join(weights.filter(~is_common), "id").groupBy("row").agg(
        F.sum("known").alias("rare_known"), F.sum(F.col("base")).alias("rare_base"), F.sum("weight").alias("rare_score"))
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return parts.filter("id is null").join(rare, "row", "left").select(
        "doc_id", "learn", "n_tokens", add("n_known", "rare_known").alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        add("base", "rare_base").alias("base_score"), add("score", "rare_score").alias("score"))
