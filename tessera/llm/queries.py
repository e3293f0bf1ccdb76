"""Corpus jobs over a folder of tables: each takes (spark, folder) and applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import align, byte_bpe, decontaminate, exact, hosts, language_model, mixing, passages, quality, repeats, simhash
from tessera.session import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without byte strings of 100 or more that occur earlier in the corpus."""
    left = repeats.remove_repeats(table(spark, folder, "documents"), width=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def removed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 50 or more words that an earlier document holds."""
    left = passages.remove_passages(table(spark, folder, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy of its text that stays."""
    return exact.copy_groups(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


#: (verdict, host, path) of pages that are always taken or never.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by rule or by the reputation that labelled documents give their host.

    The last number in a page's path names the document that was taken from it; the page counts as bad if that document
    is labelled as toxic or of low quality.
    """
    pages = table(spark, folder, "pages").select("page_id", "url")
    number = F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)[^/0-9?#]*/?([?#].*)?$', 1) as bigint)")
    labels = table(spark, folder, "labels")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    outcomes = pages.select("page_id", number.alias("doc_id")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return hosts.judge_urls(pages, outcomes, URL_RULES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, and which."""
    return decontaminate.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with each source repeated or thinned to the square root of its size, in random order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id", "n_links")


def _fold(parts: int):
    """The part that a document's identifier falls into, for holding documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, folder: str, accept: float = 0.7) -> DataFrame:
    """Quality of each document, learnt from labelled documents of which one part in four is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"),
                       quality.quality_score(F.col("text"), fit_on_labels(spark, folder)).alias("score")).withColumn(
        "predicted", (F.col("score") >= accept).cast("int"))


def fit_on_labels(spark: SparkSession, folder: str, per_label: int = 10_000, learn: Column | None = None) -> quality.QualityModel:
    """The quality model of the folder's labelled documents for which ``learn`` holds, by default those outside the held-out part.

    At most about ``per_label`` documents of either label are read, chosen by a hash of doc_id, so their list is small
    enough to send to every executor and no text is shuffled.
    """
    labels = table(spark, folder, "labels").filter(_fold(4) != 2 if learn is None else learn).select("doc_id", F.col("quality").alias("label"))
    sizes = {r["label"]: r["n"] for r in labels.filter("label is not null").groupBy("label").agg(F.count("*").alias("n")).collect()}
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0**-53)
    chosen = labels.filter(F.coalesce(*[F.when(F.col("label") == label, place < per_label / n) for label, n in sizes.items()], F.lit(False)))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.fit_quality(stored(docs.join(F.broadcast(chosen), "doc_id"), "labelled-texts"))


def quality_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of documents of each source and language that the quality classifier rejects, and how often it is right.

    It learns from labelled documents but for every fifth doc_id, on which it is measured.
    """
    apart = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    model = fit_on_labels(spark, folder, learn=~apart)
    judged = table(spark, folder, "documents").select("doc_id", "source", "lang", (quality.quality_score(F.col("text"), model) < 0.5).alias("bad"))
    labels = table(spark, folder, "labels").filter(apart & F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") == 0).alias("labelled_bad"))
    return judged.join(labels, "doc_id", "left").groupBy("source", "lang").agg(
        F.count("*").alias("documents"), F.count_if("bad").alias("rejected"), (F.count_if("bad") / F.count("*")).alias("rejected_share"),
        F.count("labelled_bad").alias("held_out"), F.count_if(F.col("bad") == F.col("labelled_bad")).alias("held_out_right"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under models learnt from four documents in five, and from those without a doc_id."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(_fold(5) != 1, F.lit(True)).alias("learn"))
    return language_model.score_texts(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                                   "base_score", "score")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.read_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encoded_texts(spark: SparkSession, folder: str, ranks: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Number and digest of each document's tokens, and of the bytes that they decode to."""
    coded = table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), vocabulary(ranks)).alias("coded"))
    ids = F.array_join(F.col("coded.tokens").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("coded.tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """How two tokenizers' tokens group in each document, and how usual its links between tokens are in the whole corpus."""
    found = align.align_texts(table(spark, folder, "documents"), byte_bpe.ranks_of_json(vocabulary(a)), vocabulary(b))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), "aligned-texts")
    links = found.select("row", F.explode("links").alias("link")).join(F.broadcast(stored(align.link_counts(found), "link-counts")), "link")
    scores = links.groupBy("row").agg(F.count_if(F.col("n") == F.col("most")).alias("n_best"), F.sum("n").alias("count_sum"))
    counts = found.select("row", "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_links"), "groups_sha256")
    none = F.lit(0).cast("long")
    return counts.join(scores, "row", "left").select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", none).alias("n_best"),
                                                     F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
