"""From captured cards or stored pages to the merged raw listing table.

Per crawl (a run and its restarts): drop Amazon cards without a key, keep
first-seen cards, stop at the first missing, empty or stalled page, compose
Amazon prices, cut rating labels, read specs from titles and project to the
twelve raw columns. The shops' tables are then concatenated in site order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerkit.operators.crawl import (
    RAW_COLUMNS,
    chain_walk_bounds,
    crawl_chains,
    first_seen,
    page_stats,
    stop_pages,
    tag_source,
    truncate_stalled,
    with_root,
)
from offerkit.operators.ordering import with_global_position
from offerkit.sources.html_cards import extract_cards

def listings_from_cards(cards: DataFrame, runs: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """Raw listings (card_id, crawl root, page, position, twelve columns) from captured cards."""
    chains = chains if chains is not None else crawl_chains(runs)
    rooted = with_root(cards, chains)
    kept = truncate_stalled(rooted, runs, chains)
    return tag_source(kept).select("card_id", "crawl_id", "page_no", "card_pos", *RAW_COLUMNS)


def union_sources(listings: DataFrame, sites: DataFrame) -> DataFrame:
    """All shops' listings in merge order, numbered 1.. as merge_pos.

    The shop lookup is a fixed table of a few rows, so it is broadcast.
    """
    s = F.broadcast(sites.select("source", "site_order"))
    merged = listings.join(s, "source")
    order = [F.col("site_order"), F.col("crawl_id"), F.col("page_no"), F.col("card_pos"), F.col("card_id")]
    numbered = with_global_position(merged, order, "merge_pos")
    return numbered.select("card_id", "merge_pos", "site_order", "crawl_id", "page_no", "card_pos", *RAW_COLUMNS)


def preview_listings(listings: DataFrame, sites: DataFrame, per_shop: int = 5, merged: int = 10) -> DataFrame:
    """First rows of the merged table and of each shop, in merge order.

    Both previews are top-k selections (a partial top-k per task before any
    shuffle), so no full numbering of the table is needed.
    """
    s = F.broadcast(sites.select("source", "site_order"))
    m = listings.join(s, "source")
    order = [F.col("site_order"), F.col("crawl_id"), F.col("page_no"), F.col("card_pos"), F.col("card_id")]
    head = m.orderBy(*order).limit(merged).select(
        F.lit("merged").alias("preview"), F.row_number().over(Window.orderBy(*order)).alias("pos"),
        "card_id", "name", "price", "source")
    rn = F.row_number().over(Window.partitionBy("source").orderBy(*order))
    shops = m.withColumn("pos", rn).where(F.col("pos") <= per_shop).select(
        F.col("source").alias("preview"), "pos", "card_id", "name", "price", "source")
    return head.unionByName(shops).withColumn("pos", F.col("pos").cast("int"))


def page_yield(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Cards and new keys per (crawl root, page)."""
    rooted = with_root(cards, crawl_chains(runs))
    return page_stats(rooted)


def dedup_first_seen(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """First card per key within each crawl (no page truncation)."""
    rooted = with_root(cards, crawl_chains(runs))
    return first_seen(rooted).select("card_id", "crawl_id", "page_no", "card_pos", "card_key")


def truncate_stalled_pages(cards: DataFrame, runs: DataFrame) -> DataFrame:
    chains = crawl_chains(runs)
    kept = truncate_stalled(with_root(cards, chains), runs, chains)
    return kept.select("card_id", "crawl_id", "page_no", "card_pos")


# --------------------------------------------------------- stored pages

def page_cards(pages: DataFrame) -> DataFrame:
    """Cards of stored pages, keyed like captured cards (card_id holds page and position)."""
    return extract_cards(pages).withColumn("card_id", F.struct("page_id", "card_pos"))


def _stored_page_stats(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Per (crawl root, page): missing html, card count and new keys."""
    stored = pages.groupBy("crawl_id", "page_no").agg(
        F.bool_and(F.col("html").isNull()).alias("missing"))
    with_cards = page_stats(cards)
    return stored.join(with_cards, ["crawl_id", "page_no"], "left").select(
        "crawl_id", "page_no", "missing",
        F.coalesce("cards", F.lit(0)).alias("cards"), F.coalesce("new_keys", F.lit(0)).alias("new_keys"))


def _stored_walk(pages: DataFrame, runs: DataFrame, materialise: bool = False):
    """Chains, extracted cards (crawl ids as roots) and stop pages of stored crawls.

    With ``materialise`` the cards are checkpointed once, so the page
    statistics and the kept rows read stored cards instead of parsing every
    page twice.
    """
    chains = crawl_chains(runs)
    p = with_root(pages.select("page_id", "crawl_id", "source", "page_no", "url", "html"), chains)
    cards = page_cards(p)
    if materialise:
        cards = cards.checkpoint(eager=True)
    stats = _stored_page_stats(p.select("crawl_id", "page_no", "html"), cards)
    stops = stop_pages(stats, chain_walk_bounds(runs, chains))
    return chains, cards, stops


def _kept_cards(cards: DataFrame, stops: DataFrame) -> DataFrame:
    last = F.coalesce(F.col("stop_page"), F.col("walk_end") - 1)
    return first_seen(cards).join(stops.select("crawl_id", "stop_page", "walk_from", "walk_end"), "crawl_id").where(
        (F.col("page_no") >= F.col("walk_from")) & (F.col("page_no") <= last)
    ).drop("stop_page", "walk_from", "walk_end")


def ingest_listings(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored result pages to raw listings, one row per kept card over all crawls."""
    _, cards, stops = _stored_walk(pages, runs, materialise=True)
    return tag_source(_kept_cards(cards, stops)).select("crawl_id", "page_no", "card_pos", *RAW_COLUMNS)


def crawl_stop_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Where and why each stored crawl stopped, with the cards kept."""
    chains, cards, stops = _stored_walk(pages, runs, materialise=True)
    kept = _kept_cards(cards, stops).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("kept_cards"))
    stored = with_root(pages.select("crawl_id"), chains).distinct()
    return stops.join(stored, "crawl_id").join(kept, "crawl_id", "left").select(
        "crawl_id", "stop_page", "reason", F.coalesce("kept_cards", F.lit(0)).cast("bigint").alias("kept_cards"))


__all__ = [
    "listings_from_cards", "union_sources", "preview_listings", "page_yield", "dedup_first_seen",
    "truncate_stalled_pages", "ingest_listings", "crawl_stop_pages", "page_cards",
]
