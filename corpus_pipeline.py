"""From raw documents to a training mix, stage by stage.

Every stage works on all documents that the stage before it kept.  ``run`` writes each stage's result to the shared
folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.exact import drop_copies
from tessera.llm.mixing import mix_sources
from tessera.llm.quality import quality_score
from tessera.llm.queries import fit_on_labels, table
from tessera.llm.simhash import drop_near_duplicates
from tessera.session import stored

#: Score below which a document is rejected: it is then likelier bad than good.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than bad by their text, a model learnt from the folder's labels judging; empty ones as well."""
    return docs.filter(quality_score(F.col("text"), fit_on_labels(spark, sf_dir)) >= LEAST_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the largest doc_id."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by two differing bits at most."""
    return drop_near_duplicates(docs, shingle=3, bits=2)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has a share like the square root of its size, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the columns of ``documents`` and ``copy``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
