"""Shared steps of the corpus jobs: stored intermediate tables and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerkit.session import scratch_path, ship_python_code


def per_batch(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Run a function over the Arrow batches of each partition, on executors that may lack this package."""
    ship_python_code()
    return df.mapInArrow(task, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps restart from these files, so a lost executor costs only its
    own tasks.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(folds: int, key: str = "doc_id") -> Column:
    """Stable fold of a row: CRC-32 of the key's decimal text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows; else leave the join to a shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, held_out: int = 5) -> list[tuple[str, int]]:
    """At most ``rows`` (text, label) pairs outside fold 0, chosen by a hash of doc_id.

    Half of the sample is kept for each label where the table has that many.
    The chosen ids are bounded by ``rows``, so they are broadcast to the scan
    of the texts.
    """
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & (fold(held_out) != 0))
        .distinct()
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(rows // 2).unionByName(
        known.where("label = 0").orderBy(*order).limit(rows // 2)
    )
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return [(r.text, r.label) for r in sorted(found.toLocalIterator(), key=lambda r: (r.doc_id, r.label, r.text))]
