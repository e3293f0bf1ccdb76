"""Mixing sources to target weights by Poisson replication.

A document is repeated as often as a Poisson variable says whose mean is its source's target repetition rate.  The
variable is read off a uniform number hashed from the seed and doc_id, so a rerun, or a task that runs again after an
executor is lost, repeats the same documents; no source is gathered, sorted or counted beyond one sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: A larger mean is drawn as the sum of several variables, so that exp(-mean) stays far from zero.
LARGEST_MEAN = 64.0


def poisson_table(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, up to where the rest is below a double's precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto"))
    step = lambda s, k: F.struct((s["p"] * mean / k).alias("p"), F.concat(
        s["upto"], F.array(F.element_at(s["upto"], -1) + s["p"] * mean / k)).alias("upto"))
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["upto"])


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends on the seed and keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) * F.lit(2.0**-53)


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5,
                     budget: float = 1.0) -> DataFrame:
    """How often each source's documents repeat on average: source, size, target (share), rate.

    ``weights`` (source, weight) names the target weights; a source that it lacks gets none.  Without it, a source's
    weight is its size to the power ``flatten``.  Sizes are characters; the mix holds ``budget`` times the corpus.
    Documents without a source form a source of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        named = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["weight"])
    sizes = stored(sizes, "source-sizes")
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    target = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return sizes.crossJoin(total).select("source", "size", target.alias("target"),
                                         (target * budget * F.col("all_size") / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5, budget: float = 1.0,
                seed: int = 7) -> DataFrame:
    """The columns of ``docs`` and ``copy`` (from 1), every document repeated to its source's rate, in random order.

    Rows are dealt to partitions, and sorted within each, by a hash of seed, doc_id and copy.  Rows that repeat a doc_id
    repeat alike.  An input column named ``copy`` is replaced.
    """
    rates = repetition_rates(docs, weights, flatten, budget)
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = stored(rates.select("source", parts.alias("parts"), poisson_table(F.col("rate") / parts).alias("upto")), "repetition-rates")
    draws = lambda a, i: a + F.size(F.filter("upto", lambda p: p <= uniform(seed, F.col("row.doc_id"), i)))
    times = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), draws)
    kept = docs.drop("copy")
    mixed = (
        kept.select(F.struct("*").alias("row")).join(rates, F.col("row.source").eqNullSafe(F.col("source")))
        .withColumn("times", times).filter("times > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy"))
    )
    return mixed.repartition("place").sortWithinPartitions("place").select("row.*", "copy")
