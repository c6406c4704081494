"""Jobs against SQL that states what they return, run in DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from offerkit import queries as q

CASES = {
    "audit_shape": (q.audit_shape, q.AUDIT_SHAPE_SQL),
    "audit_missing": (q.audit_missing, q.AUDIT_MISSING_SQL),
    "drop_critical_nulls": (q.drop_critical_nulls, q.DROP_CRITICAL_NULLS_SQL),
    "clean_price": (q.clean_price, q.CLEAN_PRICE_SQL),
    "round_price": (q.round_price, q.ROUND_PRICE_SQL),
    "rating_token": (q.rating_token, q.RATING_TOKEN_SQL),
    "compose_price": (q.compose_price, q.COMPOSE_PRICE_SQL),
    "drop_keyless_cards": (q.drop_keyless_cards, q.DROP_KEYLESS_CARDS_SQL),
    "page_plan": (q.page_plan, q.PAGE_PLAN_SQL),
    "normalise_key": (q.normalise_key, q.NORMALISE_KEY_SQL),
    "dedup_cheapest": (q.dedup_cheapest, q.DEDUP_CHEAPEST_SQL),
    "crawl_chains": (q.crawl_chains, q.CRAWL_CHAINS_SQL),
    "page_yield": (q.page_yield, q.PAGE_YIELD_SQL),
    "dedup_first_seen": (q.dedup_first_seen, q.DEDUP_FIRST_SEEN_SQL),
    "audit_raw_listings": (q.audit_raw_listings, q.AUDIT_RAW_LISTINGS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in ("raw_listings", "card_rows", "crawl_runs", "shop_sites"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, tables).collect())
    assert got == want
