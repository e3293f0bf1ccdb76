"""Finding benchmark passages in training documents by spaced seeds.

A spaced seed hashes two short blocks of tokens and ignores what stands between them.  A passage cut into two more
blocks than it may have replaced words keeps at least two blocks whole, wherever the replaced words are, so the seed of
those two always hits.  Hits between benchmark and document are then verified by counting equal tokens along the aligned
texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: Tokens of the shortest items that are found in spite of replaced words; shorter ones must occur word for word.
SHORTEST = 12
#: Items of fewer tokens are ordinary phrases, whose occurrence tells nothing.
FEWEST = 5
#: Seeds of benchmarks up to this many rows are sent to every executor (about 30 bytes each); more are joined by shuffle.
BROADCAST_SEEDS = 1_000_000


def tokens(text: Column) -> Column:
    """Lower-case words between ASCII white space; none for null."""
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def seed_blocks(window: int, least_equal: float) -> tuple[int, list[int]]:
    """Width of a block, and distances between the starts of two blocks, that find every match.

    They serve passages of ``window`` tokens and whole items of SHORTEST tokens or more.
    """
    blocks = {n: n - math.ceil(least_equal * n) + 2 for n in range(min(SHORTEST, window), window + 1)}
    width = min(n // k for n, k in blocks.items())
    if width < 1:
        raise ValueError("least_equal is too low for seeds")
    return width, [width * i for i in range(1, max(blocks.values()))]


def _block_seeds(place: Column, width: int, distances: list[int]) -> Column:
    """Hashes of the pairs of blocks that start at a position of ``tokens``; null where one does not fit."""
    block = lambda start: [F.get("tokens", place + start + i) for i in range(width)]
    return F.array(*[F.when(place + d + width <= F.size("tokens"), F.xxhash64(F.lit(d), *block(0), *block(d))) for d in distances])


def _phrase_seeds(place: Column, lengths: list[int]) -> Column:
    """Hashes of the phrases of these lengths that start at a position of ``tokens``."""
    words = lambda n: [F.get("tokens", place + i) for i in range(n)]
    hashes = [F.when(place + n <= F.size("tokens"), F.xxhash64(F.lit(-n), *words(n))) for n in lengths]
    return F.array(*hashes) if hashes else F.array().cast("array<bigint>")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 15, least_equal: float = 0.8) -> DataFrame:
    """Documents (doc_id, text) that hold passages of ``benchmark`` (item_id, text).

    A document matches an item if some ``window`` consecutive tokens of the item, or the whole item if it is shorter,
    equal the aligned document tokens in a share of at least ``least_equal``.  Items of fewer than SHORTEST tokens match where
    they occur unchanged, those of fewer than FEWEST never.  Returns one row per pair: doc_id, item_id, start (token position in
    the document of the item's first token) and n_equal (equal tokens over the whole item), for the best alignment.  Rows
    without a doc_id count as one document.
    """
    width, distances = seed_blocks(window, least_equal)
    items = benchmark.select("item_id", tokens(F.col("text")).alias("tokens")).filter(F.size("tokens") >= FEWEST).distinct()
    n_item = F.size("tokens")
    short = sorted(r[0] for r in items.filter(n_item < SHORTEST).select(n_item).distinct().collect())  # a few numbers at most
    at = F.col("item_at")
    long_seeds = items.filter(n_item >= SHORTEST).withColumn("item_at", F.explode(F.sequence(F.lit(0), n_item - width - distances[0]))).select(
        "item_id", "item_at", n_item.alias("n_item"), F.explode(_block_seeds(at, width, distances)).alias("seed"))
    short_seeds = items.filter(n_item < SHORTEST).withColumn("item_at", F.lit(0)).select(
        "item_id", "item_at", n_item.alias("n_item"), F.element_at(F.filter(_phrase_seeds(at, short), lambda s: s.isNotNull()), -1).alias("seed"))
    known = stored(long_seeds.filter("seed is not null").unionByName(short_seeds), "benchmark-seeds")
    if known.count() <= BROADCAST_SEEDS:
        known = F.broadcast(known)

    least = min([width + distances[0], *short])
    words = docs.select("doc_id", tokens(F.col("text")).alias("tokens")).filter(F.size("tokens") >= least)
    place = F.col("doc_at")
    seeds = words.withColumn("doc_at", F.explode(F.sequence(F.lit(0), F.size("tokens") - least))).select(
        "doc_id", "tokens", "doc_at", F.explode(F.concat(_block_seeds(place, width, distances), _phrase_seeds(place, short))).alias("seed")).filter("seed is not null")
    # A hit carries the document's tokens beside the item, so that no document is looked up again, and no more of them: Spark
    # holds all hits of a document at once, and there may be as many as it has tokens.
    start = F.col("doc_at") - F.col("item_at")
    before, after = F.greatest(-start, F.lit(0)), F.greatest(start + F.col("n_item") - F.size("tokens"), F.lit(0))
    nothing = lambda n: F.array_repeat(F.lit(None).cast("string"), n)
    beside = F.concat(nothing(before), F.slice("tokens", start + before + 1, F.col("n_item") - before - after), nothing(after))
    hits = stored(seeds.join(known, "seed").select("doc_id", "item_id", start.alias("start"), beside.alias("beside")).distinct(), "seed-hits")

    near = hits.join(items.withColumnRenamed("tokens", "item"), "item_id").filter(F.size("item") == F.size("beside"))
    same = F.zip_with("item", "beside", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    span = F.least(F.size("same"), F.lit(window))
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("same") - span + 1), lambda i: total(F.slice("same", i, span))))
    found = near.withColumn("same", same).filter(best >= least_equal * span)
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct(total(F.col("same")).alias("n"), (-F.col("start")).alias("s"))).alias("b")).select(
        "doc_id", "item_id", (-F.col("b.s")).alias("start"), F.col("b.n").alias("n_equal"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; rows without a doc_id cannot be matched and stay."""
    return docs.join(stored(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)
