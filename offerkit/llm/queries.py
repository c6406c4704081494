"""The corpus jobs over a folder of tables: each takes (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.sources.tables import table_path

from . import (
    collocations, decontamination, language_id, license_scan, line_dedup, manifest, mixing, near_dedup, pieces, quality_model, quality_rules,
    sharding, toxicity,
)
from .store import fold

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with the offsets of its offending words."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word runs, and the one to keep of each."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language_id.languages(table(spark, folder, "documents"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def load_vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """The subword vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as sampled subword pieces, and whether decoding them gives the very text."""
    return pieces.encode(table(spark, folder, "documents"), load_vocabulary(), decoded=True)


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document among 24 shards, and its shard if there were 25."""
    return sharding.shard_plan(table(spark, folder, "documents"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, distance from ordinary text, and the rules' verdict on each document."""
    return quality_rules.quality_rules(table(spark, folder, "documents"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat an earlier line of the corpus."""
    return line_dedup.dedup_lines(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and expressions in each document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, judged line by line."""
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest tree over all documents, and a trial of its proofs: half of the documents arrive without their line breaks."""
    damaged = F.when(fold(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    siblings = F.replace(F.array_join("proof", ""), F.lit(manifest.SELF), F.lit(""))
    return manifest.manifest(table(spark, folder, "documents"), damaged).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in training order, with how much of each the mix of sources takes."""
    return mixing.mix(table(spark, folder, "documents"))
