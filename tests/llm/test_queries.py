"""Corpus jobs over small invented tables, each against what its docstring promises."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import queries

WORDS = {1: ["river", "stone", "under", "light", "morning", "the", "of", "quiet", "harbour"], 0: ["WIN!!", "$$$", "click|", "###", "FREE!!", "&&&"]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """400 made-up documents of two sources, good and bad; 300 are labelled.  Some hold a benchmark item, some are copies."""
    rng = random.Random(8)
    item = " ".join(f"question{i}" for i in range(20))
    rows = []
    for i in range(400):
        good = int(rng.random() < 0.6)
        text = " ".join(rng.choice(WORDS[good]) + (str(rng.randrange(999)) if good else "") for _ in range(rng.randrange(40, 120)))
        rows.append((i, text + (f" {item} the end" if good and i % 40 == 7 else ""), "en", "big" if i % 4 else None, len(text), good))
    copies = [(400 + i, *row[1:]) for i, row in enumerate(rows[:30])]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([*rows, *copies], "doc_id long, text string, lang string, source string, n_chars long, good int")
    docs.drop("good").withColumn("copies", F.lit("clash")).write.parquet(f"{path}/documents.parquet")
    docs.filter("doc_id < 300").select("doc_id", F.col("good").alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, {r[0]: r for r in [*rows, *copies]}


def test_rejected_share_of_each_source(spark, folder):
    path, docs = folder
    got = {(r.source, r.lang): r for r in queries.quality_by_source(spark, path).collect()}
    assert set(got) == {("big", "en"), (None, "en")}
    for (source, _), row in got.items():
        own = [d for d in docs.values() if d[3] == source]
        assert (row.documents, row.held_out) == (len(own), sum(d[0] % 5 == 0 and d[0] < 300 for d in own))
        assert row.rejected == pytest.approx(sum(1 - d[5] for d in own), rel=0.1) and row.rejected_share == row.rejected / row.documents
        assert row.held_out_right >= 0.9 * row.held_out


def test_quality_is_held_out(spark, folder):
    path, docs = folder
    rows = queries.quality_scores(spark, path).collect()
    assert len(rows) == len(docs) and all(r.predicted == int(r.score >= 0.7) for r in rows)
    assert sum(r.predicted == docs[r.doc_id][5] for r in rows if r.held_out) >= 0.9 * sum(r.held_out for r in rows)


def test_leaks_and_copies(spark, folder):
    path, docs = folder
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, path).collect()}
    assert leaks == {i for i, d in docs.items() if "question0 question1" in d[1]}
    kept = {r.doc_id: r.keep_id for r in queries.exact_copies(spark, path).collect()}
    assert all(kept[i] == (400 + i if i < 30 else i) for i in docs)


def test_pipeline_keeps_good_documents_once(spark, folder):
    path, docs = folder
    kept = {r.doc_id for r in corpus_pipeline.run(spark, path).select("doc_id").distinct().collect()}
    clean = {i for i, d in docs.items() if d[5] and "question0" not in d[1] and i >= 30}
    assert not [i for i in kept if not docs[i][5] or "question0" in docs[i][1] or i < 30]
    # Mixing thins the larger source, so not every clean document appears.
    assert len(kept & clean) > 0.4 * len(clean)
