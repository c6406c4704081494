"""Merkle manifest of a dataset: one digest for all of it, and a proof for every record.

A record's leaf is the digest of its fields. The leaves of a source, in order of
doc_id, are joined by threes into digests of digests until one is left; the
sources' digests are joined in the same way into the root. Long rows of leaves
are cut into superblocks, whole subtrees that a task can hold. First each
superblock is reduced to its top node, and the few tops again, up to the root.
Then the nodes beside the way to the root go back down: each superblock's leaves
meet them in one task, which finishes the proofs and folds the received records
along them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.operators.ordering import with_global_position
from offerkit.session import ship_python_code

from .store import if_small, stored

#: Nodes that are joined into one.
WIDTH = 3
#: Levels of a superblock, which has up to WIDTH ** LEVELS leaves.
LEVELS = 7
#: Stands for the node itself in a proof.
SELF = "*"
#: Sources up to which their table is broadcast.
BROADCAST_ROWS = 200_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(fields: dict[str, Column]) -> Column:
    """Digest of a record: each field as its UTF-8 length, a colon and its value, or as a dash if it is null."""
    parts = []
    for name in FIELDS:
        value = fields[name].cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def height(nodes: int) -> int:
    """Levels from a row of nodes up to a single one."""
    levels = 0
    while WIDTH**levels < nodes:
        levels += 1
    return levels


def _rows(nodes: pd.DataFrame) -> list[list[str]]:
    """The rows of a superblock from its lowest nodes to its top."""
    rows = [list(nodes["node"])]
    for _ in range(min(LEVELS, height(int(nodes["n"].iloc[0])))):
        below = rows[-1]
        rows.append([joined("".join(below[k : k + WIDTH])) for k in range(0, len(below), WIDTH)])
    return rows


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    first = nodes.iloc[0]
    left = -(-int(first["n"]) // WIDTH**LEVELS)
    return pd.DataFrame({"tree": [first["tree"]], "pos": [first["block"]], "n": [left], "node": _rows(nodes.sort_values("pos"))[-1]})


def _prove(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Add the proof of every node of a superblock, and the root that its received form leads to."""
    nodes = nodes.sort_values("pos")
    rows, above = _rows(nodes), outer.iloc[0]
    levels = []
    for row in rows[:-1]:
        runs = [row[k : k + WIDTH] for k in range(0, len(row), WIDTH)]
        levels.append(["".join([*run[:k], SELF, *run[k + 1 :]]) for run in runs for k in range(len(run))])
    proofs = [[*(level[k // WIDTH**j] for j, level in enumerate(levels)), *above["proof"]] for k in range(len(nodes))]
    folded = []
    for digest, proof in zip(nodes["received"], proofs, strict=True):
        for step in proof:
            digest = joined(step.replace(SELF, digest))
        folded.append(digest)
    return pd.DataFrame({
        "tree": nodes["tree"], "pos": nodes["pos"], "doc_id": nodes["doc_id"], "node": nodes["node"],
        "subroot": above["subroot"], "root": above["root"], "proof": proofs, "folded_root": folded,
    })


NODE = "tree long, pos long, n long, node string"
PROOF = "tree long, pos long, doc_id long, node string, subroot string, root string, proof array<string>, folded_root string"


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / WIDTH**LEVELS))


def _reduce(nodes: DataFrame, longest: int) -> list[DataFrame]:
    """Tables of nodes, each with the tops of the one before, until every tree has a single node."""
    tables = [nodes]
    while longest > 1:
        tables.append(stored(_blocks(tables[-1]).groupBy("tree", "block").applyInPandas(_top, NODE), "tree-tops"))
        longest = -(-longest // WIDTH**LEVELS)
    return tables


def _descend(tables: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Proofs for the nodes of the first table; ``outer`` has those of the tops of the last one."""
    for nodes in reversed(tables):
        if "received" not in nodes.columns:
            nodes = nodes.withColumns({"received": F.col("node"), "doc_id": F.lit(None).cast("long")})
        above = outer.select("tree", F.col("pos").alias("block"), "subroot", "root", "proof")
        by_block = _blocks(nodes).groupBy("tree", "block")
        outer = by_block.cogroup(above.groupBy("tree", "block")).applyInPandas(_prove, PROOF)
    return outer


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """doc_id, leaf, subroot (of its source), root, proof and folded_root of every record.

    A proof has one text for each level up to the root: the digests joined
    there, with ``*`` in place of the record's own node. ``received`` is the
    text as it arrived elsewhere, by default the text itself; folded_root is
    the root that it leads to along the proof, so a record arrived whole
    exactly if folded_root is the root.

    A null source is a source of its own and comes first. Null and empty texts
    have different leaves. Repeated rows are leaves of their own, next to each
    other. An empty table has no root and gives no rows. Other columns than
    doc_id, source, lang, n_chars and text are not read.
    """
    ship_python_code()
    fields = {name: F.col(name) for name in FIELDS}
    own = leaf(fields)
    arrived = own if received is None else F.when(received.eqNullSafe(F.col("text")), own).otherwise(leaf(fields | {"text": received}))
    leaves = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), own.alias("node"), arrived.alias("received"))
    placed = with_global_position(leaves, [F.col("source").asc_nulls_first(), "doc_id", "node", "received"], "place")
    named = {"named": F.col("source").isNotNull(), "name": F.coalesce("source", F.lit(""))}
    placed = placed.withColumns(named)
    sizes = placed.groupBy("named", "name").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    sizes = stored(with_global_position(sizes, ["first"], "tree"), "sources")
    extent = sizes.agg(F.count(F.lit(1)).alias("sources"), F.max("n").alias("longest")).first()
    leaves = placed.join(if_small(sizes, BROADCAST_ROWS), ["named", "name"]).select(
        "tree", (F.col("place") - F.col("first")).alias("pos"), "n", "node", "received", "doc_id",
    )
    trees = _reduce(leaves, extent.longest or 0)
    subroots = trees[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("pos"), F.lit(extent.sources).cast("long").alias("n"), "node")
    top = _reduce(subroots, extent.sources)
    no_proof = F.array().cast("array<string>").alias("proof")
    root = stored(top[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), no_proof), "root")
    above = _descend(top[:-1] or top, root)
    above = above.select((F.col("pos") + 1).alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("node").alias("subroot"), "root", "proof")
    above = stored(above, "source-proofs")
    return _descend(trees[:-1] or trees, above).select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root")
