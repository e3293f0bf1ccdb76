"""Byte-level BPE and the alignment of two tokenizers, against the tokenizers' own libraries."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from tessera.llm import align, byte_bpe, queries

#: Made up: pieces that split oddly, other scripts, control strings and white space.
BITS = ["a", "bc", "inter", "national", "the", " ", "  ", "\n", "'s", "1", "é", "日本", "!", "ing", "　", "\t", "<s>", "<|endoftext|>", "\U0001f600"]


def sha(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def invented(rng: random.Random, most: int) -> str:
    return "".join(rng.choice(BITS) for _ in range(rng.randrange(most)))


@pytest.fixture(scope="module")
def pairs():
    return byte_bpe.byte_pairs(queries.vocabulary("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


def test_encoding_equals_the_library(pairs, library):
    rng = random.Random(1)
    for text in ["", "x" * 5000, "=" * 300 + " " * 300, *(invented(rng, 60) for _ in range(500))]:
        assert pairs.encode(text).tolist() == library.encode_ordinary(text)
        assert pairs.decode(pairs.encode(text)) == text.encode()


def test_appends_and_edits_give_the_encoding_of_the_new_text(pairs, library):
    rng = random.Random(2)
    for _ in range(300):
        edited = byte_bpe.EditedText(pairs, invented(rng, 40))
        for _ in range(5):
            start = rng.randrange(len(edited.text) + 1)
            edited.replace(start, min(start + rng.randrange(6), len(edited.text)), invented(rng, 4))
            edited.append(invented(rng, 3))
            assert edited.tokens() == library.encode_ordinary(edited.text)


def test_json_and_rank_files_agree(pairs):
    assert byte_bpe.byte_pairs(byte_bpe.ranks_of_json(queries.vocabulary("byte_bpe_50k.json"))).ranks == pairs.ranks


#: One row is there twice, one has no doc_id.
def odd_documents(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a▁b", "plain words here", *(invented(rng, 50) for _ in range(40)), " ".join(invented(rng, 9) for _ in range(3000)), "x" * 90_000]
    return spark.createDataFrame([*enumerate(texts), (4, texts[4]), (None, "no id")], "doc_id long, text string").withColumn("tokens", F.lit("clash")).withColumn("row", F.lit("clash"))


def test_encoded_documents(spark, tmp_path, library):
    docs = odd_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = Counter()
    for row in docs.collect():
        tokens = library.encode_ordinary(row.text or "")
        want[row.doc_id, len(tokens), sha(" ".join(map(str, tokens))), sha(row.text or "")] += 1
    assert Counter(map(tuple, queries.encoded_texts(spark, str(tmp_path)).collect())) == want


def test_columns_of_tokens(spark, library):
    docs, ranks = odd_documents(spark), queries.vocabulary("byte_bpe_50k.tiktoken")
    rows = docs.select("text", byte_bpe.encode_text(F.col("text"), ranks).alias("coded")).select(
        "text", "coded", byte_bpe.decode_tokens(F.col("coded"), ranks).alias("back")).collect()
    assert all(r.coded == library.encode_ordinary(r.text or "") and bytes(r.back).decode() == (r.text or "") for r in rows)


def groups(text: str | None, a: tokenizers.Tokenizer, b: sentencepiece.SentencePieceProcessor, a_bytes: dict[int, bytes]) -> list[tuple[list[int], list[int]]]:
    """Walks along both encodings of a text and closes a group wherever both have come equally far."""
    if not text:
        return []
    pending = [[(t, a_bytes[t]) for t in a.encode(" " + text, add_special_tokens=False).ids],
               [(t, bytes([int(b.id_to_piece(t)[1:-1], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()) for t in b.encode(text)]]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in pending):
        return []
    out, open_ids, reach = [], ([], []), [0, 0]
    while any(pending):
        side = 0 if reach[0] <= reach[1] and pending[0] else 1
        token, data = pending[side].pop(0)
        open_ids[side].append(token)
        reach[side] += len(data)
        if reach[0] == reach[1] and all(open_ids):
            out.append(open_ids)
            open_ids = ([], [])
    return out


@pytest.fixture(scope="module")
def both(pairs):
    a = tokenizers.Tokenizer.from_str(queries.vocabulary("byte_bpe_50k.json").decode())
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_proto=queries.vocabulary("piece_bpe_32k.model")), pairs.tokens


def as_text(found) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)


def test_fragments_join_in_any_order(both):
    rng = random.Random(5)
    aligner = align.Aligner(queries.vocabulary("byte_bpe_50k.tiktoken"), queries.vocabulary("piece_bpe_32k.model"))
    for _ in range(500):
        text = " " + (invented(rng, 40) or "x")
        whole = aligner.align(text)
        assert aligner.read(whole)[2][:-1] == as_text(groups(text[1:], *both))
        parts = [aligner.align(**r) for r in align.byte_ranges(text, rng.randrange(1, 20), rng.choice([2, 8, 1000]))]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [align.join(parts[i:i + 2])]
        assert parts == [whole]


@pytest.mark.parametrize("size", [400, align.RANGE])
def test_aligned_documents(spark, both, size):
    docs = odd_documents(spark)
    found = align.align_texts(docs, queries.vocabulary("byte_bpe_50k.tiktoken"), queries.vocabulary("piece_bpe_32k.model"), size)
    want = Counter()
    for row in docs.collect():
        one = groups(row.text, *both)
        want[row.doc_id, sum(len(a) for a, _ in one), sum(len(b) for _, b in one), as_text(one), tuple(a[-1] << 32 | b[-1] for a, b in one)] += 1
    assert Counter((*r[:4], tuple(r[4])) for r in found.collect()) == want


def test_usual_links(spark, tmp_path, both):
    docs = odd_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = [(row.doc_id, groups(row.text, *both)) for row in docs.collect()]
    counts = Counter((a[-1], b[-1]) for _, one in found for a, b in one)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = Counter()
    for doc_id, one in found:
        links = [counts[a[-1], b[-1]] for a, b in one]
        best = sum(n == most[b[-1]] for n, (_, b) in zip(links, one))
        want[doc_id, len(one), len(one), best, sum(links), sha(as_text(one)) if one else ""] += 1
    got = queries.aligned_tokenizers(spark, str(tmp_path)).drop("n_a", "n_b").collect()
    assert Counter(map(tuple, got)) == want


def test_empty_tables(spark, tmp_path):
    odd_documents(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.encoded_texts(spark, str(tmp_path)).count() == queries.aligned_tokenizers(spark, str(tmp_path)).count() == 0
