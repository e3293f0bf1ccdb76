"""Merkle manifest of a dataset: one root digest for all documents, and a short proof for each.

Documents form a tree for each source, and the sources' roots form one above.  Every 16 consecutive digests, a run, are
hashed into one.  A table row holds an aligned subtree of 256 digests and the run above them; roots of such blocks are the
digests of the next tier.  Runs in a block, and blocks in a tree, are laid out recursively: the upper half of the levels
first, then each subtree below it.  So whatever size storage reads at once, a path from a document to the root lies in few
pieces, and a run's place follows from its level and index alone.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored

#: Digests in a run, levels of runs in a block, and digests that a block reduces to one.
RUN, LEVELS = 16, 2
BLOCK = RUN**LEVELS
BYTES = 32
#: The tree over the sources; those of sources are named SOURCE, for none, or SOURCE=name.
TOP, SOURCE = "top", "source"
#: A node's siblings left and right of it, joined, for each run from a leaf's to the root's.
PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


@lru_cache(1 << 16)
def position(levels: int, depth: int, index: int, fan: int) -> int:
    """Place of a node in a complete tree that is stored split at half height: the upper half, then the subtrees below it.

    ``index`` counts the nodes of ``depth`` from the left; the root has depth 0.
    """
    if levels == 1:
        return 0
    upper = levels // 2
    if depth < upper:
        return position(upper, depth, index, fan)
    size = lambda n: (fan**n - 1) // (fan - 1)
    subtree, inside = divmod(index, fan ** (depth - upper))
    return size(upper) + subtree * size(levels - upper) + position(levels - upper, depth - upper, inside, fan)


def build_block(digests: list[bytes], levels: int) -> tuple[bytes, bytes]:
    """Root of up to RUN ** levels digests, and all digests below it in the order of ``position``."""
    nodes = bytearray()
    for depth in reversed(range(levels)):
        runs = [b"".join(digests[i:i + RUN]) for i in range(0, len(digests), RUN)]
        for i, run in enumerate(runs):
            at = position(levels, depth, i, RUN) * RUN * BYTES
            nodes.extend(bytes(max(at + len(run) - len(nodes), 0)))
            nodes[at:at + len(run)] = run
        digests = [sha256(run.hex().encode()).digest() for run in runs]
    return digests[0], bytes(nodes)


def leaf_and_siblings(nodes: str, root: str, width: int, levels: int, leaf: int) -> dict:
    """A leaf's digest, and what stands left and right of it, and of each node above it, in its run; all in hex."""
    path, size, own = [], 2 * BYTES, root
    for depth in reversed(range(levels)):
        run, place = divmod(leaf, RUN)
        start = position(levels, depth, run, RUN) * RUN
        end, at = start + min(RUN, width - run * RUN), start + place
        own = own if path else nodes[at * size:(at + 1) * size]
        path.append({"left": nodes[start * size:at * size], "right": nodes[(at + 1) * size:end * size]})
        leaf, width = run, -(-width // RUN)
    return {"leaf": own, "path": path}


def row_digest(*columns: Column) -> Column:
    """Digest in hex of a row: each value as its length in bytes, a colon and its text; null as a hyphen."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's ``place`` within its ``tree`` and the tree's size ``n``, without gathering a tree in one task.

    Rows are sorted across tasks; a row's place is its number in its task and the rows of its tree in the tasks before.
    """
    sort = ["tree", *order]
    rows = stored(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("place", F.monotonically_increasing_id()), "sorted-leaves")
    task = F.shiftright("place", 33).alias("task")
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = rows.groupBy("tree", task).agg(F.count("*").alias("rows"), F.min("place").alias("first")).select(
        "tree", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return rows.withColumn("task", task).join(counts, ["tree", "task"]).withColumn("place", F.col("place") + F.col("shift")).drop("task", "shift")


def _blocks(nodes: DataFrame, tier: int) -> DataFrame:
    """One row per BLOCK digests of ``nodes`` (tree, n, tiers, place, digest, about, name)."""
    @F.arrow_udf("struct<root:binary,nodes:binary,address:bigint>")
    def built(digests: pa.Array, levels: pa.Array, tiers: pa.Array, block: pa.Array) -> pa.Array:
        rows = []
        for leaves, height, all_tiers, i in zip(*(c.to_pylist() for c in (digests, levels, tiers, block))):
            root, below = build_block(leaves, height)
            rows.append({"root": root, "nodes": below, "address": position(all_tiers, all_tiers - 1 - tier, i, BLOCK)})
        return pa.array(rows, pa.struct([("root", pa.binary()), ("nodes", pa.binary()), ("address", pa.int64())]))

    levels = sum((F.col("n") > RUN**i).cast("int") for i in range(LEVELS))
    grouped = nodes.groupBy("tree", "n", "tiers", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "about", "name"))).alias("members")).withColumn("levels", levels)
    made = grouped.withColumn("built", built(F.col("members.digest"), "levels", "tiers", "block"))
    return made.select("tree", F.lit(tier).alias("tier"), "block", "built.address", "n", "tiers", "levels", "built.root", "built.nodes",
                       "members.about", F.col("members.name").alias("names"))


def _build_trees(leaves: DataFrame, *order: str) -> DataFrame:
    nodes = _numbered(leaves, *order)
    tiers = F.lit(1) + sum((F.col("n") > BLOCK**i).cast("int") for i in range(1, 7))
    nodes = nodes.select("tree", "n", tiers.alias("tiers"), "place", "digest", "about", "name")
    about = nodes.schema["about"].dataType
    made, more = [], True
    while more:
        made.append(stored(_blocks(nodes, len(made)), "merkle-blocks"))
        above = made[-1].filter(F.col("n") > BLOCK)
        nodes = above.select("tree", F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"), "tiers", F.col("block").alias("place"),
                             F.col("root").alias("digest"), F.lit(None).cast(about).alias("about"), F.lit(None).cast("string").alias("name"))
        more = not above.isEmpty()
    out = made[0]
    for tier in made[1:]:
        out = out.unionByName(tier)
    return out


def build_manifest(rows: DataFrame, digest: Column, source: Column, order: Column, *about: Column) -> DataFrame:
    """The blocks of all trees over ``rows``, whose ``digest`` (hex) becomes a leaf, ascending by ``order`` in its source.

    Nulls come first, of sources and in the order; rows equal in it are ordered by digest.  ``about`` are columns kept for
    each leaf.  Returns tree, tier, block (its index in the tier), address (its place in the tree's layout), n (digests in
    the whole tier), tiers, levels (of runs), root, nodes, about and names (of the sources below the top tree).  Sort by tree and address to store it.
    """
    tree = F.concat(F.lit(SOURCE), F.coalesce(F.concat(F.lit("="), source), F.lit("")))
    leaves = stored(rows.select(tree.alias("tree"), order.alias("order"), F.unhex(digest).alias("digest"), F.struct(*about).alias("about"),
                                F.lit(None).cast("string").alias("name")), "leaves")
    sources = _build_trees(leaves, "order", "digest")
    roots = sources.filter(F.col("n") <= BLOCK).select(
        F.lit(TOP).alias("tree"), F.col("root").alias("digest"), F.lit(None).cast(leaves.schema["about"].dataType).alias("about"), F.col("tree").alias("name"))
    return sources.unionByName(_build_trees(roots, "name"))


def root_of(manifest: DataFrame) -> str | None:
    """The digest of the whole dataset in hex; None without documents."""
    found = manifest.filter((F.col("tree") == TOP) & (F.col("n") <= BLOCK)).select(F.lower(F.hex("root"))).first()
    return found and found[0]


def _leaves(*block: str) -> Column:
    """Leaf and path to the block's root of every digest in a block (nodes, root, width, levels)."""
    @F.arrow_udf("array<struct<leaf:string,path:array<struct<left:string,right:string>>>>")
    def found(nodes: pa.Array, root: pa.Array, width: pa.Array, levels: pa.Array) -> pa.Array:
        blocks = zip((n.as_py().hex() for n in nodes), (r.as_py().hex() for r in root), width.to_pylist(), levels.to_pylist())
        return pa.array([[leaf_and_siblings(below, top, size, height, i) for i in range(size)] for below, top, size, height in blocks],
                        pa.list_(pa.struct([("leaf", pa.string()), ("path", PATH)])))
    return found(*block)


def _descend(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """(subroot, leaf, path, about, name) of all leaves, from the path of each tree's root in ``roots`` (tree, tiers, subroot, path)."""
    known, highest = None, blocks.agg(F.max("tier")).first()[0] or 0
    for tier in range(highest, -1, -1):
        starts = roots.filter(F.col("tiers") == tier + 1).select("tree", F.lit(0).cast("long").alias("block"), "subroot", F.col("path").alias("above"))
        known = starts.unionByName(known) if known else starts
        here = blocks.filter(F.col("tier") == tier).select("tree", "block", "nodes", "root", "levels", "about", "names").join(known, ["tree", "block"])
        found = here.withColumn("found", _leaves("nodes", "root", F.size("about"), "levels")).select(
            "tree", "block", "subroot", "above", F.posexplode(F.arrays_zip("found", "about", "names")).alias("at", "one"))
        path = F.concat("one.found.path", "above")
        known = found.select("tree", (F.col("block") * BLOCK + F.col("at")).alias("block"), "subroot", path.alias("above"))
    return found.select("subroot", "one.found.leaf", path.alias("path"), "one.about", F.col("one.names").alias("name"))


def leaf_paths(manifest: DataFrame) -> DataFrame:
    """For every document: leaf and subroot (its source's root) in hex, about, and the path to the dataset's root.

    A path lists, from the leaf upwards, the digests left and right of each node in its run, joined as hex text.  Paths are
    made from the root down and joined by block, so documents themselves are not shuffled.
    """
    is_top, is_root = F.col("tree") == TOP, F.col("n") <= BLOCK
    top, sources = manifest.filter(is_top), manifest.filter(~is_top)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    above = _descend(top, top.filter(is_root).select("tree", "tiers", F.lit("").alias("subroot"), no_path.alias("path")))
    roots = sources.filter(is_root).select("tree", "tiers", F.lower(F.hex("root")).alias("subroot")).join(
        above.select(F.col("name").alias("tree"), "path"), "tree")
    return _descend(sources, roots).drop("name")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to, in hex."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def verify_documents(docs: DataFrame) -> DataFrame:
    """Proof of each document against the Merkle root of all, and whether its text of today still leads there.

    ``docs`` has doc_id, source, lang, n_chars, text, of which the manifest is made, and text_now.  Returns doc_id, leaf, subroot
    (its source's root), root, proof_sha256 (digest of all siblings from the leaf up), folded_root (what the document of today and
    the siblings lead to) and verified.  Rows without a doc_id come first in their source; repeated rows are leaves of their own.
    """
    digest = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.col(text))
    now = F.when(~F.col("text_now").eqNullSafe(F.col("text")), digest("text_now"))
    manifest = build_manifest(docs, digest("text"), F.col("source"), F.col("doc_id"), F.col("doc_id"), now.alias("now"))
    root, both = F.lit(root_of(manifest)).cast("string"), lambda step: F.concat(step["left"], step["right"])
    found = leaf_paths(manifest).withColumn("folded_root", fold(F.coalesce("about.now", "leaf"), F.col("path")))
    return found.select("about.doc_id", "leaf", "subroot", root.alias("root"), F.sha2(F.array_join(F.transform("path", both), ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == root).alias("verified"))
