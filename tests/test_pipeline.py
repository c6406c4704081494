"""The cleaner and its deduplication against a row-by-row version."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from offerkit.operators.dedup import dedup_cheapest, merge_cheapest
from offerkit.operators.cleaning import clean_price
from offerkit.plans import cleaning as plan
from offerkit.plans.pipelines import rejected_listings_of, upsert_by_day
from offerkit.sources.tables import read_table


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def test_dedup_fixture(spark):
    # made-up listings: case and spacing variants, unknown keys and a repeated row
    rows = [
        (1, "HP", "Intel Core i5", "8GB", "512GB SSD", "Jumia", 30000.0),
        (2, "hp", "Intel Core i5", "8gb", "512gb ssd", "Jumia", 28000.0),
        (3, "HP", "Intel Core i5", "8GB", "512GB SSD", "Amazon", 28000.0),
        (4, "HP", "Intel Core i5", "8GB", "512 GB SSD", "Noon", 31000.0),
        (5, "HP", "Intel Core i5", "Not Specified", "512GB SSD", "Noon", 25000.0),
        (6, "HP", "Intel Core i5", "Not Specified", "512GB SSD", "Noon", 25000.0),
        (7, None, "Intel Core i5", "8GB", "512GB SSD", "Noon", 20000.0),
        (7, None, "Intel Core i5", "8GB", "512GB SSD", "Noon", 20000.0),
    ]
    df = spark.createDataFrame(rows, "listing_id long, brand string, processor string, ram string, storage string, source string, price double")
    got = sorted(r["listing_id"] for r in dedup_cheapest(df).collect())
    assert got == [2, 4, 5, 6, 7, 7]


def test_stage_metrics_reconcile(spark, tables):
    raw = read_table(spark, tables, "raw_listings")
    m = {r["metric"]: r["value"] for r in plan.stage_metrics(raw).collect()}
    n_raw = raw.count()
    n_clean = plan.clean_listings(raw).count()
    assert n_raw == n_clean + m["dropped_missing"] + m["dropped_price"] + m["duplicates_removed"]
    rej = rejected_listings_of(raw)
    assert rej.count() + n_clean == n_raw
    by = {r["reason"]: r["count"] for r in rej.groupBy("reason").count().collect()}
    assert by.get("duplicate", 0) == m["duplicates_removed"]
    assert by.get("missing_name_or_price", 0) == m["dropped_missing"]
    assert by.get("bad_price", 0) == m["dropped_price"]


def test_plan_has_one_exchange_and_no_python(spark, small):
    raw = read_table(spark, small, "raw_listings")
    text = plan.clean_listings(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_hot_configuration(spark):
    # made-up rows: one configuration holds a third of the table, plus unknown-key copies
    n = 30000
    hot = spark.range(n // 3).selectExpr(
        "id as listing_id", "'Lenovo' as brand", "'Intel Core i5' as processor", "'8GB' as ram", "'512GB SSD' as storage",
        "'Noon' as source", "cast(1000 + (id * 7919) % 5000 as double) as price")
    rest = spark.range(n // 3, n).selectExpr(
        "id as listing_id", "concat('B', cast(id % 97 as string)) as brand", "'Intel Core i7' as processor",
        "case when id % 5 = 0 then null else '16GB' end as ram", "'1TB SSD' as storage", "'Jumia' as source",
        "cast(2000 + id % 300 as double) as price")
    df = hot.unionByName(rest)
    df = df.unionByName(df.where("ram is null").limit(50))
    kept = dedup_cheapest(df.repartition(16))
    plan_text = kept._jdf.queryExecution().executedPlan().toString()
    rows = kept.collect()
    hot_rows = [r for r in rows if r["brand"] == "Lenovo"]
    assert len(hot_rows) == 1 and hot_rows[0]["price"] == 1000.0 and hot_rows[0]["listing_id"] == 0
    unknown = [r for r in rows if r["ram"] is None]
    assert len(unknown) == df.where("ram is null").count()
    # partial aggregation runs before the single hash exchange
    assert plan_text.count("Exchange hashpartitioning") == 1
    assert "SortAggregate" in plan_text or "HashAggregate" in plan_text


def test_daily_merges_store_rows_with_unknown_keys_once(spark, tmp_path):
    days, per_day = 6, 20
    # Made-up listings: every second one lacks its RAM, and each day's first one comes again on the next day.
    rows = [
        (day * per_day + k - (day > 0 and k == 0) * per_day, "Noon", "HP", f"i{k % 3}", "16GB" if k % 2 else None, "1TB", str(500 - day - k), day * 86400)
        for day in range(days) for k in range(per_day)
    ]
    columns = "listing_id long, source string, brand string, processor string, ram string, storage string, price string, at long"
    raw = spark.createDataFrame(rows, columns).withColumn("scraped_at", F.timestamp_seconds("at"))
    got = upsert_by_day(raw, str(tmp_path / "offers")).collect()
    priced = clean_price(raw.select("listing_id", "source", "brand", "processor", "ram", "storage", "price"))
    assert _bag(got, range(7)) == _bag(merge_cheapest(priced.limit(0), priced).collect(), range(7))
    stored = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "offers" / "versions"))
    assert stored.where("ram IS NULL").count() == days * per_day // 2
    assert stored.where("ram IS NOT NULL").count() == 3 * days
