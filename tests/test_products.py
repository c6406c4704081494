"""Product jobs on small made-up listings with worked results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from offerkit import queries
from offerkit.operators import crawl, products
from offerkit.session import scratch_path

SITES = [("Amazon", "www.amazon.eg"), ("Noon", "www.noon.com"), ("Jumia", "www.jumia.com.eg")]


@pytest.mark.parametrize(("source", "url", "link", "code"), [
    ("Amazon", " /Some-Laptop/dp/B0AB?ref=x ", "https://www.amazon.eg/Some-Laptop/dp/B0AB", "B0AB"),
    ("Amazon", "https://www.amazon.eg/Some-Laptop/dp/B0AB#top", "https://www.amazon.eg/Some-Laptop/dp/B0AB", "B0AB"),
    ("Amazon", "/dp", "https://www.amazon.eg/dp", None),
    ("Amazon", "/laptops", "https://www.amazon.eg/laptops", None),
    ("Noon", "https://www.noon.com/egypt-en/x/N1A/p/?o=1", "https://www.noon.com/egypt-en/x/N1A/p/", "N1A"),
    ("Noon", "/p/N1A", "https://www.noon.com/p/N1A", None),
    ("Jumia", "/hp-laptop-15-1234.html", "https://www.jumia.com.eg/hp-laptop-15-1234.html", "1234"),
    ("Jumia", "/hp-laptop-.html", "https://www.jumia.com.eg/hp-laptop-.html", None),
    ("Jumia", "/laptop.html", "https://www.jumia.com.eg/laptop.html", None),
    ("Other", "/a/dp/b", None, None),
    ("Noon", "?q=1", None, None),
    ("Noon", None, None, None),
])
def test_product_link(spark, source, url, link, code):
    rows = spark.createDataFrame([(source, url)], "source string, url string")
    got = products.product_link(rows, spark.createDataFrame(SITES, "source string, host string")).first()
    assert (got.link, got.product_code) == (link, code)


def test_stale_products_are_measured_against_their_own_shop(spark):
    start = datetime(2026, 3, 1)
    rows = [(1, "Noon", "a", 0), (2, "Noon", "a", 0), (2, "Noon", "a", 0), (3, "Noon", "b", 1), (4, "Noon", None, 31), (5, "Jumia", "c", 0)]
    linked = spark.createDataFrame([(i, s, c, start + timedelta(days=d)) for i, s, c, d in rows],
                                   "listing_id long, source string, product_code string, scraped_at timestamp")
    got = products.stale_listings(linked, days=30).collect()
    assert [tuple(r) for r in got] == [("Noon", "a", 1, start, 31, 2)]


def offers(spark, rows):
    return spark.createDataFrame([(i, s, b, "Intel Core i5", "8GB", "512GB SSD", float(p)) for i, s, b, p in rows],
                                 "listing_id long, source string, brand string, processor string, ram string, storage string, price double")


def test_suspect_prices(spark):
    got = products.suspect_prices(offers(spark, [(1, "Noon", "HP", 100), (2, "Noon", "HP", 100), (3, "Noon", "HP", 10), (4, "Noon", "HP", 9), (5, "Noon", "HP", 1001)]))
    assert sorted((r.listing_id, r.typical_price, r.kept) for r in got.collect()) == [(4, 100.0, True), (5, 100.0, False)]


def test_cheapest_shop(spark):
    rows = [(1, "Noon", "HP", 100), (2, "Amazon", "hp ", 150), (3, "Amazon", "HP", 110), (4, "Noon", "Dell", 50), (5, "Amazon", "Dell", 50),
            (6, "Noon", "Acer", 10), (7, "Noon", None, 10), (8, "Amazon", None, 20)]
    got = {r.source: (r.configurations, r.wins, r.premium_pct) for r in products.cheapest_shop(offers(spark, rows)).collect()}
    assert got == {"Noon": (2, 2, 0.0), "Amazon": (2, 1, 5.0)}


def test_price_changes(spark):
    start = datetime(2026, 3, 1)
    rows = [(3, "a", 2, 80.0), (1, "a", 0, 100.0), (2, "a", 1, 100.0), (4, "a", 3, 100.0), (5, None, 0, 1.0), (6, None, 1, 2.0)]
    linked = spark.createDataFrame([(i, "Noon", c, start + timedelta(days=d), p) for i, c, d, p in rows],
                                   "listing_id long, source string, product_code string, scraped_at timestamp, price double")
    got = products.price_changes(linked).collect()
    assert sorted((r.listing_id, r.previous_price, r.price, r.change_pct) for r in got) == [(3, 100.0, 80.0, -20.0), (4, 80.0, 100.0, 25.0)]


def test_walk_ignores_pages_before_the_first_and_later_restarts_win(spark):
    runs = spark.createDataFrame([(1, 5, 9, None), (2, 3, 3, 1), (9, 7, 20, 2), (3, 7, 8, 9)],
                                 "crawl_id long, first_page int, max_pages int, resume_of long")
    bounds = crawl.chain_walk_bounds(runs, crawl.crawl_chains(runs)).first()
    assert (bounds.walk_from, bounds.walk_end) == (5, 9)


def test_stream_resumes_from_its_state_folder(spark, small):
    state = scratch_path(spark, "resumed")
    first = queries.stream_daily_source_counts(spark, small, state).collect()
    again = queries.stream_daily_source_counts(spark, small, state).collect()
    assert first and sorted(first) == sorted(again)
    assert sum(r.listings for r in again) == spark.read.parquet(f"{small}/raw_listings.parquet").count()
