"""Catalogue jobs against plain versions and worked cases on made-up listings."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from offerkit import queries
from offerkit.operators import catalog, graph

START = datetime(2026, 3, 1)
LINKED = ("listing_id long, source string, product_code string, scraped_at timestamp, price double, name string, link string, "
          "brand string, processor string, gpu string, ram string, storage string, screen_size double")


def sighting(listing_id, day, price, brand="HP", ram="8GB", storage="1TB SSD", screen=15.6, code="a", gpu="Not Specified", source="Noon"):
    return (listing_id, source, code, START + timedelta(days=day), float(price), f"name {listing_id}", "link", brand, "Intel Core i5", gpu, ram, storage, screen)


def test_catalog_entry_takes_the_most_frequent_details(spark):
    rows = [
        sighting(4, 5, 90, brand="hp "), sighting(3, 5, 100, brand="Dell", ram="16GB"), sighting(1, 0, 120, brand="dell", ram="16GB", screen=None),
        sighting(2, 1, 80, brand=None, ram="Not Specified", screen=14.0), sighting(5, 2, 70, brand="HP", ram="8GB"), sighting(6, 0, 1, code=None),
    ]
    got = catalog.product_catalog(spark.createDataFrame(rows, LINKED)).collect()
    assert len(got) == 1
    r = got[0]
    # Dell and Hp have two votes each, and so have 8 and 16 GB.
    assert (r.brand, r.ram_gb, r.storage_gb, r.screen_size, r.gpu, r.processor) == ("Dell", 8.0, 1024.0, 15.6, None, "Intel Core i5")
    assert (r.name, r.price, r.min_price, r.max_price, r.sightings) == ("name 3", 100.0, 70.0, 120.0, 5)
    assert (r.first_seen, r.last_seen) == (START, START + timedelta(days=5))


def test_index_follows_the_same_products(spark):
    rows = [
        sighting(1, 0, 100), sighting(2, 1, 300), sighting(3, 31, 400), sighting(4, 0, 50, code="b"), sighting(5, 31, 25, code="b"),
        sighting(6, 40, 9, code="new"), sighting(7, 61, 18, code="new"), sighting(8, 0, 0, code="new"),
        # A shop whose products all change at once, and return later.
        sighting(9, 0, 10, source="Jumia"), sighting(10, 31, 10, code="c", source="Jumia"), sighting(11, 61, 10, code="c", source="Jumia"),
    ]
    got = {(r.source, r.month): (r.products, r.price_index) for r in catalog.price_index(spark.createDataFrame(rows, LINKED)).collect()}
    months = [date(2026, m, 1) for m in (3, 4, 5)]
    assert [got["Noon", m][0] for m in months] == [0, 2, 1]
    assert [got["Noon", m][1] for m in months] == pytest.approx([100, 100, 200])
    assert [got["Jumia", m] for m in months] == [(0, 100.0), (0, None), (1, None)]


def test_connected_groups_equal_a_plain_search(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    root = {i: i for link in links for i in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = graph.connected(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.root for r in got.collect()} == root
    assert graph.connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shops_side_by_side(spark):
    # 1 (Amazon) and 3 (Jumia) match only by way of 2 (Noon).
    matches = spark.createDataFrame(
        [(1, 2, "Amazon", "Noon", 10.0, 8.0, 2, 1), (3, 2, "Jumia", "Noon", 9.0, 8.0, 1, 1), (3, 4, "Jumia", "Noon", 9.0, 7.0, 1, 5)],
        "listing_id_a long, listing_id_b long, source_a string, source_b string, price_a double, price_b double, offers_a long, offers_b long")
    offers = spark.createDataFrame([(i, f"name {i}") for i in range(6)], "listing_id long, name string")
    got = sorted(tuple(r) for r in catalog.price_comparison(matches, offers).collect())
    assert got == [(1, "Amazon", 1, "name 1", 10.0, 2, 3.0), (1, "Jumia", 3, "name 3", 9.0, 1, 2.0), (1, "Noon", 4, "name 4", 7.0, 6, 0.0)]


def test_reach_of_searches(spark):
    runs = spark.createDataFrame([(1, "Noon", "x"), (2, "Noon", "x"), (3, "Noon", "x"), (4, "Noon", "y"), (5, "Noon", "z")], "crawl_id long, source string, base_url string")
    chains = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)], "crawl_id long, root_crawl_id long")
    cards = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (3, "a"), (3, None), (4, "b"), (4, "c"), (99, "d")], "crawl_id long, product_code string")
    got = {r.base_url: (r.crawls, r.products, r.only_here) for r in catalog.search_reach(cards, runs, chains).collect()}
    assert got == {"x": (2, 2, 1), "y": (1, 2, 1), "z": (1, 0, 0)}


def test_ratings_count_each_product_once(spark):
    aliases = spark.createDataFrame([("dell", "Dell")], "alias string, brand string")
    rows = [
        (1, "Noon", "a", 0, "Dell Vostro 15", None, None, 1.0, 900), (2, "Noon", "a", 1, "Dell Vostro 15", None, None, 4.0, 10),
        (3, "Amazon", "b", 0, "any", " dell", "vostro  15", 5.0, 30), (4, "Amazon", "c", 0, "any", "Dell", None, 5.0, 0),
        (5, "Amazon", None, 0, "any", "Dell", "Vostro 15", 1.0, 5), (6, "Amazon", "d", 0, "any", "Dell", "Vostro 15", 6.0, 5),
        (7, "Amazon", "e", 0, "no brand", None, "Vostro 15", 3.0, 5),
    ]
    linked = spark.createDataFrame([(*r[:3], START + timedelta(days=r[3]), *r[4:]) for r in rows],
                                   "listing_id long, source string, product_code string, scraped_at timestamp, name string, brand string, "
                                   "model_name string, rating double, reviews_count long")
    assert [tuple(r) for r in catalog.model_ratings(linked, aliases).collect()] == [("dell", "vostro 15", 2, 40, 4.75)]


def test_registered_jobs_keep_their_laws(spark, tables):
    entries = queries.product_catalog(spark, tables)
    assert entries.where("price < min_price OR price > max_price OR first_seen > last_seen").isEmpty()
    assert entries.groupBy("source", "product_code").count().where("count > 1").isEmpty() and entries.count() > 0
    laptops = queries.price_comparison(spark, tables).cache()
    groups = {}
    for r in laptops.collect():
        groups.setdefault(r.laptop_id, []).append(r)
    assert groups and all(len({r.source for r in g}) == len(g) > 1 and min(r.extra_cost for r in g) == 0 for g in groups.values())
    index = queries.price_index(spark, tables).collect()
    assert {r.price_index for r in index if r.month == min(x.month for x in index if x.source == r.source)} == {100.0}
    assert queries.model_ratings(spark, tables).where("rating <= 0 OR rating > 5 OR products < 1").isEmpty()
    reach = queries.search_reach(spark, tables)
    assert reach.where("only_here > products").isEmpty() and reach.where("products > 0").count() > 0
