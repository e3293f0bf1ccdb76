"""The Merkle manifest against trees of plain lists."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle
from tessera.llm.hosts import ascii_lower


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands left and right of it and its ancestors in their runs of 16."""
    paths, level, width = [[] for _ in leaves], leaves, 1
    while len(level) > 1:
        for i, path in enumerate(paths):
            at = i // width
            run = at // 16 * 16
            path.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        level, width = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)], width * 16
    return level[0], paths


def test_positions_fill_the_layout():
    for fan, levels in [(2, 1), (2, 5), (3, 4), (16, 2), (16, 3)]:
        places = [merkle.position(levels, depth, i, fan) for depth in range(levels) for i in range(fan**depth)]
        assert sorted(places) == list(range(len(places))) and places[0] == 0
    # Of four binary levels, the upper two come first, then the four lower subtrees.
    assert [merkle.position(4, 3, i, 2) for i in range(8)] == [4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize("n", [1, 2, 16, 17, 255, 256])
def test_blocks(n):
    leaves = [digest(str(i)) for i in range(n)]
    levels = sum(n > 16**i for i in range(merkle.LEVELS))
    root, nodes = merkle.build_block([bytes.fromhex(x) for x in leaves], levels)
    want, paths = tree(leaves)
    assert root.hex() == want
    for i, path in enumerate(paths):
        assert merkle.leaf_and_siblings(nodes.hex(), want, n, levels, i) == {"leaf": leaves[i], "path": [{"left": a, "right": b} for a, b in path]}


def rows(sizes: dict[str | None, int]) -> list[tuple]:
    """Every seventh text is null, every fifth lower case already; doc_ids of a source are scattered."""
    out, doc_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc_id += 7919
            out.append((doc_id % 1_000_003, None if doc_id % 7 == 0 else "Ünder THE text" if doc_id % 5 else "lower", None if doc_id % 3 else "en", source, doc_id % 100))
    return out


@pytest.mark.parametrize("sizes", [{"only": 1}, {None: 300, "": 1, "b": 17, "é": 16, "a": 2}, {"hot": 70_000, "cold": 3}, {f"s{i}": 1 for i in range(300)}])
def test_verified_documents(spark, sizes):
    docs = rows(sizes)
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    now = F.when(F.col("doc_id") % 5 == 0, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    table = table.withColumns({"tree": F.lit("clash"), "place": F.lit(0), "text_now": now})
    got = {r.doc_id: tuple(r) for r in merkle.verify_documents(table).collect()}

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda doc, text: digest("".join(map(field, (doc[0], doc[3], doc[2], doc[4], text))))
    lower = lambda text: text and "".join(c.lower() if c.isascii() else c for c in text)
    by_source = {}
    for doc in sorted(docs):
        by_source.setdefault(doc[3], []).append(doc)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    below = {name: tree([leaf(doc, doc[1]) for doc in by_source[name]]) for name in names}
    root, above = tree([below[name][0] for name in names])
    for name, rest in zip(names, above):
        for doc, path in zip(by_source[name], below[name][1]):
            folded = leaf(doc, lower(doc[1]) if doc[0] % 5 == 0 else doc[1])
            for left, right in path + rest:
                folded = digest(left + folded + right)
            proof = digest("".join(a + b for a, b in path + rest))
            assert got.pop(doc[0]) == (doc[0], leaf(doc, doc[1]), below[name][0], root, proof, folded, folded == root)
    assert not got


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "x", None, None, None), (None, "x", None, None, None), (1, None, "a", "b", 2)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table = table.withColumn("text_now", F.col("text"))
    found = merkle.verify_documents(table).collect()
    assert len(found) == 3 and all(r.verified for r in found)
    assert merkle.verify_documents(table.limit(0)).count() == 0
