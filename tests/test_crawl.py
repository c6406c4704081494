"""Crawl chains, first-seen cards, page yields and stall stops against plain loops."""

from __future__ import annotations

from collections import defaultdict

from offerkit.operators import crawl
from offerkit.plans import ingest
from offerkit.sources.tables import read_table

NO_LIMIT = 9999


def walk_chains(runs):
    parent = {r["crawl_id"]: r["resume_of"] for r in runs}
    out = {}
    for start in parent:
        path, x = [], start
        seen = {}
        while True:
            if x in seen:
                cycle = path[seen[x]:]
                root = min(cycle)
                out[start] = (root, path.index(root))
                break
            seen[x] = len(path)
            path.append(x)
            p = parent.get(x)
            if p is None or p not in parent:
                out[start] = (x, len(path) - 1)
                break
            x = p
    return out


def test_chains(spark, tables):
    runs = [r.asDict() for r in read_table(spark, tables, "crawl_runs").collect()]
    got = {r["crawl_id"]: (r["root_crawl_id"], r["chain_pos"]) for r in crawl.crawl_chains(read_table(spark, tables, "crawl_runs")).collect()}
    assert got == walk_chains(runs)


def test_chains_with_cycle(spark):
    runs = [(1, None), (2, 1), (3, 2), (10, 12), (11, 10), (12, 11), (13, 12), (14, 99)]
    df = spark.createDataFrame(runs, "crawl_id long, resume_of long")
    got = {r["crawl_id"]: (r["root_crawl_id"], r["chain_pos"]) for r in crawl.crawl_chains(df).collect()}
    want = walk_chains([{"crawl_id": a, "resume_of": b} for a, b in runs])
    assert got == want
    assert got[13] == (10, 3) and got[14] == (14, 0)


def keyed(k):
    return k is not None and k != ""


def brute_listings(cards, runs):
    chains = walk_chains(runs)
    by_run = {r["crawl_id"]: r for r in runs}
    crawls = defaultdict(list)
    for c in cards:
        crawls[chains.get(c["crawl_id"], (c["crawl_id"], 0))[0]].append(c)
    members = defaultdict(list)
    for r in runs:
        members[chains[r["crawl_id"]][0]].append(r)
    kept = []
    for root, cs in crawls.items():
        rr = sorted(members[root], key=lambda r: (r["first_page"], r["crawl_id"]))
        start = by_run[root]["first_page"]

        def planned(p):
            owner = None
            for r in rr:
                if r["first_page"] <= p:
                    owner = r
            n = owner["max_pages"] or NO_LIMIT
            return p <= n

        pages = defaultdict(list)
        for c in cs:
            pages[c["page_no"]].append(c)
        seen, p = set(), start
        lowest = defaultdict(lambda: None)
        for c in cs:
            if keyed(c["card_key"]):
                k = c["card_key"]
                lowest[k] = c["page_no"] if lowest[k] is None else min(lowest[k], c["page_no"])
        first_ids = {}
        for c in sorted(cs, key=lambda c: (c["page_no"], c["card_pos"], c["card_id"])):
            if keyed(c["card_key"]) and c["card_key"] not in first_ids:
                first_ids[c["card_key"]] = c["card_id"]
        while planned(p):
            on = pages.get(p, [])
            if not on:
                break
            new = {c["card_key"] for c in on if keyed(c["card_key"]) and lowest[c["card_key"]] == p}
            for c in on:
                if keyed(c["card_key"]):
                    if first_ids[c["card_key"]] == c["card_id"]:
                        kept.append(c["card_id"])
                elif c["source"] in ("Noon", "Jumia"):
                    kept.append(c["card_id"])
            if not new:
                break
            p += 1
    return sorted(kept)


def test_truncate_matches_walk(spark, tables):
    cards = read_table(spark, tables, "card_rows")
    runs = read_table(spark, tables, "crawl_runs")
    got = sorted(r["card_id"] for r in ingest.truncate_stalled_pages(cards, runs).collect())
    want = brute_listings([r.asDict() for r in cards.collect()], [r.asDict() for r in runs.collect()])
    assert got == want


def test_page_yield_and_first_seen(spark, tables):
    cards = read_table(spark, tables, "card_rows")
    runs = read_table(spark, tables, "crawl_runs")
    chains = walk_chains([r.asDict() for r in runs.collect()])
    rows = [r.asDict() for r in cards.collect()]
    cnt, lowest = defaultdict(int), {}
    for c in rows:
        root = chains[c["crawl_id"]][0]
        cnt[(root, c["page_no"])] += 1
        if keyed(c["card_key"]):
            k = (root, c["card_key"])
            lowest[k] = min(lowest.get(k, 1 << 30), c["page_no"])
    new = defaultdict(int)
    for (root, _), p in lowest.items():
        new[(root, p)] += 1
    want = {k: (v, new.get(k, 0)) for k, v in cnt.items()}
    got = {(r["crawl_id"], r["page_no"]): (r["cards"], r["new_keys"]) for r in ingest.page_yield(cards, runs).collect()}
    assert got == want
    fs = ingest.dedup_first_seen(cards, runs).collect()
    amazon_keyless = [r for r in fs if r["card_key"] in (None, "") and r["card_id"] in {c["card_id"] for c in rows if c["source"] == "Amazon"}]
    assert not amazon_keyless
    assert len({(r["crawl_id"], r["card_key"]) for r in fs if keyed(r["card_key"])}) == len([r for r in fs if keyed(r["card_key"])])


def test_page_plan(spark, tables):
    runs = read_table(spark, tables, "crawl_runs")
    sites = read_table(spark, tables, "shop_sites")
    plan = crawl.page_plan(runs, sites)
    suffix = {r["source"]: r["page_suffix"] for r in sites.collect()}
    got = {(r["crawl_id"], r["page_no"]): r["url"] for r in plan.collect()}
    want = {}
    for r in runs.collect():
        if r["source"] not in suffix:
            continue
        n = r["max_pages"] or NO_LIMIT
        for p in range(r["first_page"], n + 1):
            want[(r["crawl_id"], p)] = r["base_url"] if p == 1 else r["base_url"] + suffix[r["source"]].replace("{n}", str(p))
    assert got == want


def test_stall_fixture(spark):
    # pages of one crawl: keys A B A ? / B C / C ? / D ; '?' is a card without a key
    rows = []
    pid = 0
    for shop in ("Noon", "Amazon"):
        layout = {1: ["A", "B", "A", None], 2: ["B", "C"], 3: ["C", None], 4: ["D"]}
        for page, keys in layout.items():
            for pos, k in enumerate(keys, start=1):
                pid += 1
                rows.append((pid, 1 if shop == "Noon" else 2, shop, page, pos, k))
    cards = spark.createDataFrame(rows, "card_id long, crawl_id long, source string, page_no int, card_pos int, card_key string")
    runs = spark.createDataFrame([(1, "Noon", 10, 1, None), (2, "Amazon", 10, 1, None)],
                                 "crawl_id long, source string, max_pages int, first_page int, resume_of long")
    got = {(r["crawl_id"], r["page_no"], r["card_pos"]) for r in ingest.truncate_stalled_pages(cards, runs).collect()}
    assert got == {(1, 1, 1), (1, 1, 2), (1, 1, 4), (1, 2, 2), (1, 3, 2), (2, 1, 1), (2, 1, 2), (2, 2, 2)}
