"""The corpus pipeline from documents to pieces."""

from __future__ import annotations

import os

import corpus_pipeline
from offerkit.llm import decontamination, near_dedup
from offerkit.llm.queries import table


def test_stages_keep_columns_and_only_drop_rows(spark, small):
    # The added columns have names that stages use for their own.
    docs = table(spark, small, "documents").selectExpr("*", "doc_id _id", "array(1) lines", "7 _copy", "'x' text_hash", "0 lines_removed", "'y' items")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        reports = {
            "near_dedup": lambda docs: near_dedup.near_duplicates(docs).where("NOT kept"),
            "decontamination": lambda docs: decontamination.contamination(docs, table(spark, small, "benchmark")).where("contaminated"),
        }
        unwanted = {r.doc_id for r in reports[name](docs).collect()} if name in reports else None
        docs = corpus_pipeline.stored(stage(spark, docs, small), name)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and len(left) > 0.5 * len(ids), name
        assert unwanted is None or left == ids - unwanted, name
        ids = left
    assert os.path.isdir(small)
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, small).collect()} == ids
