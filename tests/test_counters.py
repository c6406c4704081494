"""Counters of the single stages against counts over their input and output."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from offerkit import queries as q
from offerkit.functions import families
from offerkit.sources.tables import read_table


def run(job, spark, tables):
    counts = Observation()
    rows = job(spark, tables, counts=counts).collect()
    return rows, counts.get


@pytest.mark.parametrize("job, name", [(q.drop_critical_nulls, "dropped_missing"), (q.clean_price, "dropped_price")])
def test_dropped_rows(spark, tables, job, name):
    rows, counts = run(job, spark, tables)
    assert counts == {name: read_table(spark, tables, "raw_listings").count() - len(rows)}
    assert counts[name] > 0


def test_valid_screens(spark, tables):
    rows, counts = run(q.clean_screen_size, spark, tables)
    assert counts == {"valid_screens": sum(r.screen_size is not None for r in rows)}


def test_repairs(spark, tables):
    rows, counts = run(q.repair_ram_storage, spark, tables)
    actions = [r.action for r in rows]
    assert counts == {"swaps": actions.count("swap"), "clears": actions.count("clear_ram") + actions.count("clear_storage")}


def test_recovered_specs(spark, tables):
    rows, counts = run(q.backfill_specs, spark, tables)
    assert sum(counts.values()) == sum(r.filled for r in rows)
    before = read_table(spark, tables, "raw_listings").where(F.col("ram").isNull()).count()
    assert counts["recovered_ram"] == before - sum(r.ram is None for r in rows)


def test_removed_duplicates(spark, tables):
    rows, counts = run(q.dedup_cheapest, spark, tables)
    assert counts == {"duplicates_removed": q.clean_price(spark, tables).count() - len(rows)}


@pytest.mark.parametrize(("job", "column", "rules"), [
    (q.standardise_processor, "processor", families.PROCESSOR_FAMILIES), (q.standardise_gpu, "gpu", families.GPU_FAMILIES),
])
def test_families(spark, tables, job, column, rules):
    rows, counts = run(job, spark, tables)
    labels = {label for _, label in rules}
    want = Counter(r[column] if r[column] in labels else "other" for r in rows if r[column] is not None)
    assert {name: n for name, n in counts.items() if n} == want and set(counts) == labels | {"other"}
