"""Benchmark decontamination by winnowing.

A window is ``RUN`` consecutive words of a benchmark item, or a whole item of
fewer words. A window's fingerprint is the smallest hash of ``GRAM``
consecutive words in it. Equal windows have equal fingerprints, so every
passage that a document shares with an item is found; where a fingerprint is
met, the whole windows around it are compared.

Each distinct window is stored once with the items it stands in. Repeated
words on either side thus add rows in proportion to the text, never a row for
each pair of places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import if_small, per_batch, stored
from .words import ALPHANUMERIC, Words, slices

GRAM, WINDOW = 5, 6
RUN = GRAM + WINDOW - 1
#: The sieve has 2**SIEVE_BITS bits (8 MB), however large the benchmark is.
SIEVE_BITS = 26
SCANNED = "doc_id long, text_hash long, n_words long, found array<struct<print:long,whole:long,first:int,size:int>>"
RESULT = "doc_id long, n_words long, spans array<struct<first:int,last:int>>, items array<string>, copies int"


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, hash and first word of each run of RUN words."""
    grams, at = words.grams(GRAM)
    whole, first = words.grams(RUN)
    begin = np.searchsorted(at, first)
    least = grams[begin]
    for k in range(1, WINDOW):
        least = np.minimum(least, grams[begin + k])
    return least, whole, first


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of each item. An item of fewer than RUN words is its own fingerprint."""
    for batch in batches:
        for part in slices(batch):
            words = Words(part.column("text"), ALPHANUMERIC)
            prints, whole, first = windows(words)
            found = [(prints, whole, first, np.full(len(first), RUN))]
            for size in range(1, RUN):
                grams, first = words.grams(size)
                short = words.counts[words.text_of[first]] == size
                found.append((grams[short], grams[short], first[short], np.full(short.sum(), size)))
            prints, whole, first, size = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([
                part.column("item_id").take(pa.array(words.text_of[first])), pa.array(prints.view(np.int64)), pa.array(whole.view(np.int64)),
                pa.array(size.astype(np.int32)),
            ], ["item_id", "print", "whole", "size"])


@dataclass
class Sieve:
    """A bitmap of the benchmark's hashes: it passes all of them and few others.

    Its size is fixed. A benchmark that fills it lets more windows through to
    the join, which decides.
    """

    bits: np.ndarray
    sizes: list[int]

    @staticmethod
    def of(known: DataFrame) -> Sieve:
        place = f"shiftrightunsigned(hash, {64 - SIEVE_BITS})"
        marked = known.select(F.explode(F.array("print", "whole")).alias("hash")).groupBy(F.expr(f"{place} DIV 64").alias("cell")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast({place} & 63 AS int)))").alias("bits")).toArrow()
        bits = np.zeros(1 << (SIEVE_BITS - 6), np.uint64)
        bits[marked["cell"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
        return Sieve(bits, sorted(r.size for r in known.select("size").where(f"size < {RUN}").distinct().collect()))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - SIEVE_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def scan(self, part: pa.RecordBatch) -> pa.RecordBatch:
        """Each text's number of words and the windows that may be in the benchmark."""
        words = Words(part.column("text"), ALPHANUMERIC)
        prints, whole, first = windows(words)
        kept = np.flatnonzero(self.passes(prints))
        kept = kept[self.passes(whole[kept])]
        found = [(prints[kept], whole[kept], first[kept], np.full(len(kept), RUN))]
        for size in self.sizes:
            grams, first = words.grams(size)
            kept = self.passes(grams)
            found.append((grams[kept], grams[kept], first[kept], np.full(kept.sum(), size)))
        prints, whole, first, size = (np.concatenate(x) for x in zip(*found, strict=True))
        of = words.text_of[first]
        order = np.argsort(of, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=part.num_rows))]).astype(np.int32)
        first = first - words.firsts[of]
        fields = {"print": prints.view(np.int64), "whole": whole.view(np.int64), "first": first.astype(np.int32), "size": size.astype(np.int32)}
        rows = pa.StructArray.from_arrays([pa.array(x[order]) for x in fields.values()], list(fields))
        return pa.RecordBatch.from_arrays([
            part.column("doc_id"), part.column("text_hash"), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), rows),
        ], ["doc_id", "text_hash", "n_words", "found"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and adjacent windows of each text."""
    for batch in batches:
        runs = batch.column("runs")
        of = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).to_numpy(zero_copy_only=False))
        flat = runs.flatten()
        # Texts lie far apart on one line of numbers, so windows of two texts never touch.
        base = of.astype(np.int64) << 32
        first = base + flat.field("first").to_numpy()
        order = np.argsort(first, kind="stable")
        first, end = first[order], np.maximum.accumulate((first + flat.field("size").to_numpy())[order])
        begins = np.flatnonzero(np.append(True, first[1:] > end[:-1])[: len(first)])
        last = end[np.append(begins[1:], len(end))[: len(begins)] - 1] - 1
        of, base = of[order][begins], base[order][begins]
        ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(runs)))]).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (first[begins], last)], ["first", "last"])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("n_words"), pa.ListArray.from_arrays(pa.array(ends), spans), batch.column("items"), batch.column("copies"),
        ], ["doc_id", "n_words", "spans", "items", "copies"])


def _matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each window of a document that passes the sieve, with ``items`` where it is in the benchmark; one row where none passes."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    known = stored(
        per_batch(items, _item_windows, "item_id string, print long, whole long, size int")
        .groupBy("print", "whole", "size").agg(F.sort_array(F.collect_set("item_id")).alias("items")),
        "benchmark-windows",
    )
    sieve = Sieve.of(known)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield sieve.scan(part)

    source = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    rows = per_batch(source, task, SCANNED).select("doc_id", "text_hash", "n_words", F.posexplode_outer("found").alias("at", "run"))
    # Rows without a window take a key of their own, so that they don't meet in one task.
    key = F.coalesce("run.print", F.xxhash64("doc_id", "text_hash")).alias("print")
    return rows.select("doc_id", "text_hash", "n_words", "at", key, "run.whole", "run.first", "run.size").join(known, ["print", "whole", "size"], "left")


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document: n_words, the runs of words found in benchmark items (from 0, last included) and the items' ids.

    A document without text has no words and no runs. Items without words match
    nothing; an item without an id marks words but is not listed. Repeated
    documents give repeated results. Whole texts are read, however long; other
    columns are not read, whatever their names.
    """
    run = F.when(F.col("items").isNotNull(), F.struct("first", "size"))
    found = _matches(docs, benchmark).groupBy("doc_id", "text_hash", "n_words").agg(
        F.collect_set(run).alias("runs"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        F.count_if(F.coalesce("at", F.lit(0)) == 0).cast("int").alias("copies"),
    )
    joined = per_batch(found.select("doc_id", "n_words", "runs", "items", "copies"), _spans, RESULT)
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    hits = stored(_matches(docs, benchmark).where("items IS NOT NULL").select("doc_id", "text_hash").distinct(), "contaminated")
    same = docs["doc_id"].cast("long").eqNullSafe(hits["doc_id"]) & (F.xxhash64(docs["text"]) == hits["text_hash"])
    return docs.join(if_small(hits, 500_000), same, "left_anti")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items."""
    n_hit = F.expr("aggregate(spans, 0L, (n, run) -> n + run.last - run.first + 1)")
    return find_overlaps(docs, benchmark).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans",
    )
