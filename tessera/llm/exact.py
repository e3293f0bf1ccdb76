"""Exact deduplication that stays balanced when one text fills a large part of the corpus.

Equal texts are combined in three steps, each of which compares the whole text and not only its digest: within a
task (partial aggregation), within a salted digest group, and across the salts.  However often a text repeats, a
task sends one row per salt, so no task receives a whole group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: Parts that a group of copies is split into before its parts are combined.
SALTS = 32


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def _combine(rows: DataFrame, salts: int, first: list[Column], again: list[Column]) -> DataFrame:
    """One row per distinct text: ``first`` aggregates rows within a salt, ``again`` aggregates across salts."""
    salted = rows.groupBy("digest", "text", F.pmod(F.xxhash64("salt_by"), F.lit(salts)).alias("salt")).agg(*first)
    return salted.groupBy("digest", "text").agg(*again)


def copy_groups(docs: DataFrame, salts: int = SALTS, digest=text_digest) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) the copy that stays.

    Returns doc_id, keep_id (largest doc_id with the same text), group_size, kept and digest.  A null text counts as
    empty.  Rows that repeat a doc_id and its text count one by one in group_size and share the same ``kept``.  Where
    two texts share a digest, their rows are told apart by the text itself.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    texts = _combine(
        rows.withColumn("salt_by", F.col("doc_id")), salts,
        [F.max("doc_id").alias("keep_id"), F.count("*").alias("n")],
        [F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")],
    )
    digests = stored(texts.groupBy("digest").agg(
        F.count("*").alias("n_texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"),
    ), "copy-groups")
    found = rows.drop("text").join(digests.filter("n_texts = 1").drop("n_texts"), "digest")
    shared = digests.filter("n_texts > 1").select("digest")
    if not shared.isEmpty():
        apart = rows.join(shared, "digest").join(texts, ["digest", "text"]).select(found.columns)
        found = found.unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "digest")


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One whole row of ``docs`` per distinct text, that with the largest doc_id; null and empty texts are equal.

    Of rows that repeat both doc_id and text, one stays.  The columns are those of ``docs``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(text.alias("text"), text_digest(text).alias("digest"), F.col("doc_id").alias("salt_by"),
                       F.struct(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("rest"), docs["text"].isNull().alias("no_text")).alias("row"))
    # max_by skips rows whose ordering is null, so a missing doc_id orders below every other.
    order = F.coalesce(F.col("salt_by").cast("long"), F.lit(-(2**63)))
    best = _combine(
        rows.withColumn("order", order), salts,
        [F.max_by("row", "order").alias("row"), F.max("order").alias("order")],
        [F.max_by("row", "order").alias("row")],
    )
    return best.select(*[F.when(~F.col("row.no_text"), F.col("text")).alias("text") if c == "text"
                         else F.col("row.rest").getField(c).alias(c) for c in docs.columns])
