"""Offer comparison against plain pairwise versions on made-up offers."""

from __future__ import annotations

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from offerkit import queries
from offerkit.operators import comparison, products
from offerkit.plans import cleaning as plan
from offerkit.sources.tables import read_table

OFFER = "listing_id long, source string, brand string, processor string, ram string, storage string, gpu string, model_name string, name string, price double"


@pytest.mark.parametrize(("text", "gb"), [
    ("1TB SSD", 1024.0), (" 2 tb", 2048.0), ("512GB SSD", 512.0), ("1.5TB", 1536.0), ("16", 16.0), ("SSD 1TB", None), (None, None), ("1 GB TB", 1.0),
])
def test_capacity(spark, text, gb):
    assert spark.createDataFrame([(text,)], "c string").select(comparison.capacity_gb(F.col("c"))).first()[0] == gb


def beats(a, b) -> bool:
    """Whether one (price, ram, storage) is no worse than another in all and better in one."""
    return a != b and a[0] <= b[0] and a[1] >= b[1] and a[2] >= b[2]


def test_unbeaten_offers_equal_a_pairwise_comparison(spark):
    rng = random.Random(2)
    families = ["i5"] * 6 + ["i7", "Not Specified"]
    rows = [
        (i, rng.choice("AB"), "HP", rng.choice(families), f"{rng.choice([4, 8, 16, 24, 32, 64])}GB", rng.choice(["256GB", "512GB SSD", "1TB", "2 TB", None]),
         rng.choice(["Arc", "Not Specified"]), None, "", float(rng.randrange(300, 900)))
        for i in range(1500)
    ]
    gb = {"256GB": 256, "512GB SSD": 512, "1TB": 1024, "2 TB": 2048}
    sized = {r[0]: ((r[3], r[6]), (r[9], int(r[4][:-2]), gb[r[5]])) for r in rows if r[5] and r[3] != "Not Specified"}
    want = {i for i, (family, own) in sized.items() if not any(f == family and beats(other, own) for f, other in sized.values())}
    offers = spark.createDataFrame(rows, OFFER)
    got = comparison.best_value_offers(offers)
    assert got.columns == ["listing_id", "source", "processor", "gpu", "ram_gb", "storage_gb", "price"]
    assert {r.listing_id for r in got.collect()} == want and len(want) > 20
    again = comparison.best_value_offers(offers.join(got.select("listing_id"), "listing_id"))
    assert {r.listing_id for r in again.collect()} == want
    assert comparison.best_value_offers(offers.limit(0)).count() == 0


def test_same_models_at_several_shops(spark):
    rng = random.Random(6)
    models = ["yoga 7", "Yoga  7 520", "yoga", "yoga 71", "vostro 15", "vostro 15 x", None, "Not Specified"]
    rows = [
        (i, rng.choice(["Noon", "Amazon", "Jumia"]), rng.choice(["HP", "hp ", None]), "i5", rng.choice(["8GB", "16GB"]), "1TB", "", rng.choice(models), "",
         float(rng.randrange(100, 130)))
        for i in range(300)
    ]
    groups: dict = {}
    for i, source, brand, _, ram, _, _, model, _, price in rows:
        if brand and model not in (None, "Not Specified"):
            groups.setdefault((source, ram, " ".join(model.lower().split())), []).append((price, i))
    want = set()
    for (sa, ra, ma), a in groups.items():
        for (sb, rb, mb), b in groups.items():
            begins = ma.split() == mb.split()[: len(ma.split())] or mb.split() == ma.split()[: len(mb.split())]
            if sa < sb and ra == rb and begins:
                (pa, ia), (pb, ib) = min(a), min(b)
                want.add((ia, ib, sa, sb, ma, mb, pa, pb, len(a), len(b)))
    got = comparison.cross_site_matches(spark.createDataFrame(rows, OFFER))
    found = got.select(*(f"{c}_{side}" for c in ("listing_id", "source", "model", "price", "offers") for side in "ab")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want and any(w[4] != w[5] for w in want)


def test_registered_comparisons_leave_out_suspect_prices(spark, small):
    suspects = {r.listing_id for r in queries.suspect_prices(spark, small).select("listing_id").collect()}
    best = {r.listing_id for r in queries.best_value_offers(spark, small).collect()}
    pairs = queries.cross_site_matches(spark, small).collect()
    assert suspects and best and pairs
    assert not suspects & best and not suspects & {i for r in pairs for i in (r.listing_id_a, r.listing_id_b)}


def test_estimates_are_close_and_ignore_held_out_prices(spark, tables):
    offers = plan.dedup_input(read_table(spark, tables, "raw_listings")).dropDuplicates(["listing_id"]).cache()
    rows = comparison.fair_prices(offers).collect()
    assert len(rows) == offers.count() and all(r.estimate > 0 and r.held_out == (r.listing_id % 5 == 0) for r in rows)
    guess = median(r.price for r in rows if not r.held_out)
    held_out = [r for r in rows if r.held_out]
    assert len(held_out) > 1000
    assert median(abs(r.estimate - r.price) for r in held_out) <= 0.6 * median(abs(guess - r.price) for r in held_out)
    dearer = offers.withColumn("price", F.when(F.col("listing_id") % 5 == 0, F.col("price") * 7 + 1).otherwise(F.col("price")))
    assert {r.listing_id: r.estimate for r in comparison.fair_prices(dearer).collect()} == {r.listing_id: r.estimate for r in rows}


def test_estimates_without_anything_to_learn_from(spark):
    offers = spark.createDataFrame([(5, "Noon", None, None, None, None, None, None, None, 10.0)], OFFER)
    assert [tuple(r) for r in comparison.fair_prices(offers).collect()] == [(5, 10.0, 1.0, True)]
    assert products.suspect_prices(offers).count() == 0


def test_estimates_read_stored_features(spark):
    # Made-up offers whose price follows their RAM.
    rows = [(i, "Noon", "HP", "i5", f"{4 << i % 3}GB", "1TB", "Arc", None, f"HP {i % 3}", 100.0 * (4 << i % 3)) for i in range(60)]
    got = comparison.fair_prices(spark.createDataFrame(rows, OFFER))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "parquet" in plan and "split(" not in plan and "regexp_replace(" not in plan
    assert sorted(r.listing_id for r in got.collect()) == list(range(60))
