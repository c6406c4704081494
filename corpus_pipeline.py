"""From raw documents to token sequences for training, in five stages.

Toxic documents go, repeated lines go, one document of each group of near
copies stays, documents with benchmark passages go, and the rest is cut into
subword pieces. Each stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.llm import decontamination, line_dedup, near_dedup, pieces, toxicity
from offerkit.llm.queries import load_vocabulary, table
from offerkit.llm.store import if_small, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject. It learns from the labelled documents of the folder."""
    model = toxicity.fit_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has. One that is left without a word goes."""
    found = line_dedup.dedup_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = stored(near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id"), "copies")
    return docs.join(if_small(copies, 500_000), docs["doc_id"] == copies["doc_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, piece_ids and n_pieces of every document."""
    return pieces.encode(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
