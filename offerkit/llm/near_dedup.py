"""Near-duplicate documents by chosen-path set similarity join.

A document is the set of its runs of five words. Several independent trees
branch the documents: at each node one or two positions of the minwise sketch
are drawn, and documents with the same token there go on together. A pair as
similar as the threshold is expected to share about one path at every depth, so
a few trees find nearly all pairs. Nodes that have become small are compared
exhaustively by sketch. What is found there only gathers documents that may be
linked; the links themselves are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .store import if_small, per_batch, stored
from .words import Words, mix, slices

SHINGLE, TREES, DEPTH = 5, 8, 4
#: Minwise hashes in a sketch.
SKETCH = 64
#: Most documents in a node, or in a block of a larger group, that one task compares with each other.
NODE = 1500
#: Members of a large group that are compared with all others first.
HUBS = 8
#: Shingles of a block of documents that are compared on their full sets.
BLOCK_SHINGLES = 1 << 20
#: How far a sketch may fall short of the threshold: over four standard deviations of its error.
MARGIN = 0.19
_DRAWS = mix(np.arange(1000, 1000 + 2 * SKETCH, dtype=np.uint64))


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order, and where each text's begin (one more entry).

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    grams, at = words.grams(SHINGLE)
    bounds = np.searchsorted(at, words.firsts)
    sets = []
    for text, count in enumerate(words.counts.tolist()):
        if count >= SHINGLE:
            sets.append(np.unique(grams[bounds[text] : bounds[text + 1]]))
        else:
            sets.append(np.array([words.whole(text)] if count else [], np.uint64))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and the minwise sketch as bytes."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, bounds = shingle_sets(Words(part.column("text")))
                size = np.diff(bounds)
                some = np.flatnonzero(size)
                begin = bounds[some]
                whole = np.zeros((2, len(size)), np.uint64)
                sketch = np.zeros((len(size), SKETCH), ">u4")
                if len(some):
                    whole[0, some] = np.add.reduceat(mix(shingles), begin)
                    whole[1, some] = np.bitwise_xor.reduceat(mix(~shingles), begin)
                    for k in range(SKETCH):
                        order = (shingles ^ _DRAWS[2 * k]) * (_DRAWS[2 * k + 1] | np.uint64(1))
                        sketch[some, k] = np.minimum.reduceat(order, begin) >> np.uint64(16)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return per_batch(docs.select(F.col("doc_id").cast("long"), "text"), task, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")


def _children(node: Column, similarity: float) -> Column:
    """Nodes to which a document goes on from ``node``: one, or two with the chance that keeps a similar pair together."""

    def child(draw: int) -> Column:
        at = F.pmod(F.xxhash64(node, F.lit(draw)), F.lit(SKETCH)).cast("int")
        return F.xxhash64(node, F.lit(draw), F.col("sketch").substr(at * 4 + 1, F.lit(4)))

    second = F.pmod(F.xxhash64(node, F.lit("second")), F.lit(10_000)) < int(10_000 * (1 / similarity - 1))
    return F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def _nodes(sets: DataFrame, similarity: float) -> DataFrame:
    """(group, id, blocks): documents to compare with each other, and how many blocks of NODE they fill."""
    every = None
    roots = F.explode(F.array(*(F.lit(tree).cast("long") for tree in range(TREES))))
    level = sets.select("id", "sketch", roots.alias("node"))
    for depth in range(1, DEPTH + 1):
        level = level.select("id", F.explode(_children(F.col("node"), similarity)).alias("node"))
        sizes = level.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        # Read back, the sizes don't tie the join to one task for each node, so Spark can split a large one.
        level = stored(level.join(stored(sizes, "node-sizes"), "node"), "nodes")
        small = level.where(F.col("n") <= NODE) if depth < DEPTH else level
        every = small if every is None else every.unionByName(small)
        large = level.where(F.col("n") > NODE)
        if large.isEmpty():
            break
        level = large.select("id", "node").join(sets.select("id", "sketch"), "id")
    return every.select(F.col("node").alias("group"), "id", F.ceil(F.col("n") / NODE).alias("blocks"))


def _block(blocks: str, draw: str) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(draw)), F.col(blocks))


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def links_within(groups: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect all members of a group (group, id, blocks) that ``compare`` can connect.

    ``compare`` takes (group, part, id) and links what belongs together in each
    part. A group of several blocks is compared block by block, each together
    with the same few members. In a group of near copies this connects nearly
    all. Only members outside the group's largest connected set then meet all
    other blocks, so a text is copied as often as there are blocks of such
    members, not as there are blocks.
    """
    groups = stored(groups, "groups")
    split = groups.where("blocks > 1")
    drawn = F.array(*(F.min(F.struct(F.xxhash64("id", F.lit(k)).alias("draw"), "id"))["id"] for k in range(HUBS)))
    hubs = split.groupBy("group", "blocks").agg(drawn.alias("ids")).select("group", "blocks", F.explode(F.array_distinct("ids")).alias("id"))
    first = groups.select("group", _block("blocks", "block").alias("part"), "id").union(hubs.select("group", _each("blocks"), "id")).distinct()
    links = stored(compare(first), "block-links")
    if split.isEmpty():
        return links
    placed = split.join(components(links), "id", "left").select("group", "id", "blocks", F.coalesce("root", "id").alias("root"))
    placed = stored(placed, "placed")
    sets = placed.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sets.groupBy("group").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"))
    open_groups = largest.where("n > largest.n").select(
        "group", F.col("largest.root").alias("main"), (1 - F.col("largest.n") / F.col("n")).alias("share"))
    left = stored(placed.join(stored(open_groups, "open-groups"), "group").withColumn("turns", F.ceil(F.col("share") * F.col("blocks"))), "left")
    if left.isEmpty():
        return links
    outside = left.where("root <> main").withColumn("turn", _block("turns", "turn")).select("group", "id", "blocks", "turn", _each("blocks").alias("block"))
    every = left.withColumn("block", _block("blocks", "block")).select("group", "id", "blocks", _each("turns").alias("turn"), "block")
    pairs = outside.unionByName(every).select("group", (F.col("turn") * F.col("blocks") + F.col("block")).alias("part"), "id").distinct()
    return links.union(compare(pairs))


def _gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    found = [np.zeros((0, 2), np.int64), *(np.column_stack(p) for p in pairs)]
    links = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def spread(count: int, near: callable) -> np.ndarray:
    """Group numbers of 0..count-1 under ``near(i, rest)``, which tells which of ``rest`` are linked with i.

    Only members not reached yet are compared, so a tight group costs little
    more than one comparison for each member.
    """
    group, rest = np.full(count, -1), np.arange(count)
    for first in range(count):
        if group[first] >= 0:
            continue
        group[first], waiting = first, [first]
        rest = rest[rest != first]
        while waiting and len(rest):
            linked = near(waiting.pop(), rest)
            group[rest[linked]] = first
            waiting.extend(rest[linked].tolist())
            rest = rest[~linked]
    return group


def candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between documents whose sketches come near the threshold, as stars within each node."""
    least = int(np.ceil(SKETCH * (similarity - MARGIN)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for ids, rows in zip(batch.column("ids"), batch.column("sketches"), strict=True):
                ids = ids.values.to_numpy()
                order = np.argsort(ids)
                seen = np.frombuffer(b"".join(rows.as_py()), np.uint32).reshape(-1, SKETCH)[order]
                group = spread(len(ids), lambda i, rest, seen=seen: (seen[rest] == seen[i]).sum(1) >= least)
                member = np.flatnonzero(group != np.arange(len(ids)))
                yield ids[order][group[member]], ids[order][member]

        for batch in batches:
            yield _gathered(links(batch))

    def compare(parts: DataFrame) -> DataFrame:
        lists = parts.join(sets.select("id", "sketch"), "id").groupBy("group", "part").agg(F.collect_list("id").alias("ids"), F.collect_list("sketch").alias("sketches"))
        return per_batch(lists.where("size(ids) > 1").select("ids", "sketches"), task, "a long, b long")

    return links_within(_nodes(sets, similarity), compare)


def confirmed(docs: DataFrame, clusters: DataFrame, similarity: float) -> DataFrame:
    """Links within clusters (id, root, n_shingles) that hold on the full shingle sets, as stars."""
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.greatest(F.col("n") / NODE, F.col("total") / BLOCK_SHINGLES))
    groups = clusters.join(stored(sizes, "cluster-sizes"), "root").select(F.col("root").alias("group"), "id", blocks.alias("blocks"))
    percent = round(100 * similarity)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for ids, texts in zip(batch.column("ids"), batch.column("text"), strict=True):
                ids, once = np.unique(ids.values.to_numpy(), return_index=True)
                shingles, bounds = shingle_sets(Words(texts.values.take(pa.array(once))))
                names, numbers = np.unique(shingles, return_inverse=True)
                size, inside = np.diff(bounds), np.zeros(len(names), np.int64)
                member = [numbers[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

                def near(i: int, rest: np.ndarray, size=size, inside=inside, member=member) -> np.ndarray:
                    fits = 100 * np.minimum(size[rest], size[i]) >= percent * np.maximum(size[rest], size[i])
                    inside[member[i]] = 1
                    for k in np.flatnonzero(fits):
                        shared = inside[member[rest[k]]].sum()
                        fits[k] = 100 * shared >= percent * (size[i] + size[rest[k]] - shared)
                    inside[member[i]] = 0
                    return fits

                group = spread(len(ids), near)
                linked = np.flatnonzero(group != np.arange(len(ids)))
                yield ids[group[linked]], ids[linked]

        for batch in batches:
            yield _gathered(links(batch))

    def compare(parts: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(if_small(stored(parts, "parts"), 200_000), "id")
        lists = texts.groupBy("group", "part").agg(F.collect_list("id").alias("ids"), F.collect_list("text").alias("text"))
        return per_batch(lists.select("ids", "text"), task, "a long, b long")

    return links_within(groups, compare)


def near_duplicates(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity`` (in whole percent). ``component_id`` is the smallest id
    reachable, and that document is kept. Texts without words, null ones
    included, link with nothing and are kept. An id stands for one text; a
    repeated row gets the same result each time.
    """
    seen = stored(sketches(docs), "sketches")
    sets = seen.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"))
    sets = stored(sets, "sets")
    clusters = stored(components(candidates(sets, similarity)).join(sets.select("id", "n_shingles"), "id"), "clusters")
    roots = components(confirmed(docs, clusters, similarity))
    groups = sets.drop("sketch").join(roots, "id", "left").select("set_a", "set_b", "n_shingles", F.coalesce("root", "id").alias("root"))
    found = seen.drop("sketch").join(groups, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
