"""More jobs against plain-Python versions or the laws they promise."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from offerkit import queries as q
from offerkit.sources.tables import read_table


def test_union_and_preview(spark, tables):
    merged = q.union_sources(spark, tables).collect()
    sites = {r["source"]: r["site_order"] for r in read_table(spark, tables, "shop_sites").collect()}
    listing = {r["card_id"]: r for r in q.listings_from_cards(spark, tables).collect()}
    assert set(listing) == {r["card_id"] for r in merged}
    assert sorted(r["merge_pos"] for r in merged) == list(range(1, len(merged) + 1))
    cards = {r["card_id"]: r for r in read_table(spark, tables, "card_rows").collect()}
    roots = {r["crawl_id"]: r["root_crawl_id"] for r in q.crawl_chains(spark, tables).collect()}
    key = {c: (sites[r["source"]], roots[cards[c]["crawl_id"]], cards[c]["page_no"], cards[c]["card_pos"], c)
           for c, r in listing.items()}
    by_pos = [r["card_id"] for r in sorted(merged, key=lambda r: r["merge_pos"])]
    assert by_pos == sorted(listing, key=lambda c: key[c])
    prev = q.preview_listings(spark, tables).collect()
    merged_prev = [r["card_id"] for r in sorted(prev, key=lambda r: r["pos"]) if r["preview"] == "merged"]
    assert merged_prev == by_pos[:10]
    for shop in sites:
        want = [c for c in by_pos if listing[c]["source"] == shop][:5]
        got = [r["card_id"] for r in sorted(prev, key=lambda r: r["pos"]) if r["preview"] == shop]
        assert got == want


def test_upsert_equals_one_batch(spark, small):
    got = Counter(map(tuple, q.upsert_cheapest_offers(spark, small).collect()))
    once = {}
    for r in q.dedup_cheapest(spark, small).collect():
        once.setdefault(r["listing_id"], tuple(r))
    assert got == Counter(once.values())


def test_daily_counts(spark, small):
    got = {(r["day"], r["source"]): r["listings"] for r in q.stream_daily_source_counts(spark, small).collect()}
    want = Counter((r["scraped_at"].date(), r["source"]) for r in read_table(spark, small, "raw_listings").collect())
    assert got == dict(want)


def test_derive_brand_on_rows(spark, tables):
    aliases = [(r["alias"], r["brand"]) for r in read_table(spark, tables, "brand_aliases").collect()]
    ordered = sorted(aliases, key=lambda a: -len(a[0]))
    got = {r["listing_id"]: (r["brand"], r["derived"]) for r in q.derive_brand(spark, tables).collect()}
    for r in read_table(spark, tables, "raw_listings").collect():
        stored = r["brand"]
        if stored is not None and stored.strip():
            want = (stored, False)
        else:
            best = None
            for a, b in ordered:
                pat = r"(?<![^\W_])" + r"\s+".join(map(re.escape, a.split())) + r"(?![^\W_])"
                m = re.search(pat, r["name"] or "", re.I) if r["name"] else None
                if m and (best is None or m.start() < best[0]):
                    best = (m.start(), b)
            want = (best[1], True) if best else (None, False)
        assert got[r["listing_id"]] == want, (r["name"], got[r["listing_id"]], want)


def test_approximate_jobs(spark, tables):
    raw = [r.asDict() for r in read_table(spark, tables, "raw_listings").collect()]
    titles = defaultdict(set)
    rows = Counter()
    for r in raw:
        rows[r["source"]] += 1
        if r["name"] is not None:
            titles[r["source"]].add(r["name"])
    for r in q.approx_distinct_titles(spark, tables).collect():
        exact = len(titles[r["source"]])
        assert abs(r["titles"] - exact) <= 0.05 * exact and r["rows"] == rows[r["source"]]
    conf = q.approx_distinct_configurations(spark, tables).first()
    exact = len(q.offers_per_configuration(spark, tables).collect())
    assert abs(conf["distinct_configurations"] - exact) <= 0.05 * exact
