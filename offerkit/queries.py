"""Named jobs over a folder of listing tables.

Every function takes a session and the folder holding the tables and
returns a lazy DataFrame (jobs that must write, such as exports, write into
the session's shared checkpoint folder before returning). The jobs cover the
whole pipeline: capture and page ingest, cleaning stages, deduplication,
reports, exports and streaming maintenance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerkit.functions import specs
from offerkit.functions.families import processor_family
from offerkit.functions.numbers import leading_number, round_half_even_2
from offerkit.operators import brands, catalog, cleaning, comparison, crawl, dedup, products, reports
from offerkit.operators.ordering import with_global_position
from offerkit.plans import cleaning as plan
from offerkit.plans import ingest
from offerkit.plans.pipelines import (
    clean_and_report,
    ingest_and_clean_tables,
    store,
    rejected_listings_of,
    run_cleaning_files,
    upsert_by_day,
    write_clean_csv,
    write_merged_csv,
)
from offerkit.session import scratch_path
from offerkit.sources import csv_files
from offerkit.sources.tables import read_table
from offerkit.streaming import jobs as streams


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "raw_listings")


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return plan.clean_listings(_raw(spark, d))


# --------------------------------------------------------- cheapest offers

def cheapest_offer_per_config(spark: SparkSession, d: str) -> DataFrame:
    """Cheapest offer per (brand, processor family, RAM, storage)."""
    raw = _raw(spark, d).select("listing_id", "source", "brand", "processor", "ram", "storage", "name", "price")
    rows = cleaning.clean_price(cleaning.drop_critical_nulls(raw))
    rows = rows.withColumn("processor", processor_family(F.col("processor")))
    kept = dedup.dedup_cheapest(rows.drop("name"))
    return kept.select("listing_id", "source", "brand", "processor", "ram", "storage", "price")


def dedup_cheapest(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    rows = cleaning.clean_price(_raw(spark, d).select("listing_id", "source", "brand", "processor", "ram", "storage", "price"))
    return dedup.dedup_cheapest(rows, counts=counts or Observation())


def split_recombine(spark: SparkSession, d: str) -> DataFrame:
    rows = cleaning.clean_price(_raw(spark, d).select("listing_id", "source", "brand", "processor", "ram", "storage", "price"))
    return dedup.split_recombine(dedup.dedup_cheapest(rows, with_stats=True))


def export_order(spark: SparkSession, d: str) -> DataFrame:
    """Winners by ascending price, then unknown-key rows by listing id."""
    rows = cleaning.clean_price(_raw(spark, d).select("listing_id", "source", "brand", "processor", "ram", "storage", "price"))
    kept = dedup.dedup_cheapest(rows, with_stats=True)
    unknown = (F.col("pool") == "unknown").cast("int")
    order = [unknown, F.when(unknown == 0, F.col("price")), F.col("listing_id")]
    return with_global_position(kept, order, "rank").select("rank", "listing_id", "price")


def offers_per_configuration(spark: SparkSession, d: str) -> DataFrame:
    rows = plan.dedup_input(_raw(spark, d)).select("listing_id", "source", "brand", "processor", "ram", "storage", "price")
    return dedup.offers_per_configuration(rows)


def approx_distinct_configurations(spark: SparkSession, d: str) -> DataFrame:
    rows = dedup.normalise_key(plan.dedup_input(_raw(spark, d)))
    key = F.when(F.col("all_known"), F.concat_ws("\u0001", "key_brand", "key_processor", "key_ram", "key_storage"))
    return rows.agg(F.approx_count_distinct(key, 0.01).cast("double").alias("distinct_configurations"),
                    F.count_if(F.col("all_known")).alias("exact_rows"))


def upsert_cheapest_offers(spark: SparkSession, d: str) -> DataFrame:
    return upsert_by_day(_raw(spark, d), scratch_path(spark, "cheapest-offers"))


# ------------------------------------------------------------ clean table

def clean_listings(spark: SparkSession, d: str) -> DataFrame:
    """The clean table, written with its audit, stage counts and summary."""
    return clean_and_report(_raw(spark, d), scratch_path(spark, "clean-listings"))


def stage_metrics(spark: SparkSession, d: str) -> DataFrame:
    return plan.stage_metrics(_raw(spark, d))


def family_counts(spark: SparkSession, d: str) -> DataFrame:
    staged = plan.cleaning_frame(_raw(spark, d)).where(F.col("reached"))
    return reports.family_counts(staged)


def top_families(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_families(family_counts(spark, d))


def ram_storage_repair_log(spark: SparkSession, d: str) -> DataFrame:
    staged = plan.cleaning_frame(_raw(spark, d)).where(F.col("reached"))
    return reports.repair_log(staged)


def rejected_listings(spark: SparkSession, d: str) -> DataFrame:
    """Quarantine table of removed raw rows, written and read back."""
    return store(rejected_listings_of(_raw(spark, d)), scratch_path(spark, "quarantine"))


def fill_rates(spark: SparkSession, d: str) -> DataFrame:
    return reports.fill_rates(_clean(spark, d))


def reduction_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.reduction_summary(_raw(spark, d), _clean(spark, d))


def cleaning_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.cleaning_summary(_raw(spark, d), _clean(spark, d))


def source_counts(spark: SparkSession, d: str) -> DataFrame:
    return reports.source_counts(_raw(spark, d), _clean(spark, d))


def price_snapshot(spark: SparkSession, d: str) -> DataFrame:
    return reports.price_snapshot(_clean(spark, d))


def price_by_source(spark: SparkSession, d: str) -> DataFrame:
    return reports.price_by_source(_clean(spark, d))


def top_brands(spark: SparkSession, d: str) -> DataFrame:
    return reports.top_brands(_clean(spark, d), 6)


def top_brands_by_source(spark: SparkSession, d: str) -> DataFrame:
    """The five brands with most clean listings in each shop."""
    return reports.top_brands_by_source(_clean(spark, d), 5)


def price_history(spark: SparkSession, d: str) -> DataFrame:
    """Lowest price per fully known configuration per UTC day of scraping."""
    staged = dedup.normalise_key(plan.dedup_input(_raw(spark, d)))
    return reports.price_history(staged)


def shared_titles(spark: SparkSession, d: str) -> DataFrame:
    """Listing titles that more than one shop offers, with shop and listing counts."""
    return reports.shared_titles(_raw(spark, d))


def approx_price_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_price_quantiles(_clean(spark, d))


def write_listings_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write the clean table as one CSV file; return each data line. The lines are stored, so the table is cleaned once."""
    lines = csv_files.csv_lines(_clean(spark, d), cleaning.FINAL_COLUMNS, keep=("listing_id",))
    lines = store(lines, scratch_path(spark, "csv-lines"))
    csv_files.write_lines(lines, cleaning.FINAL_COLUMNS, scratch_path(spark, "clean-csv") + "/clean_listings.csv")
    return lines


# -------------------------------------------------------------- raw audits

def _raw_as_stored(spark: SparkSession, d: str) -> DataFrame:
    """The raw table without spreading: audits only count, no regex work."""
    return read_table(spark, d, "raw_listings", spread=False)


def audit_shape(spark: SparkSession, d: str) -> DataFrame:
    return reports.audit_shape(_raw_as_stored(spark, d))


def audit_missing(spark: SparkSession, d: str) -> DataFrame:
    return reports.audit_missing(_raw_as_stored(spark, d))


def audit_raw_listings(spark: SparkSession, d: str) -> DataFrame:
    return reports.audit_raw_listings(_raw_as_stored(spark, d))


def approx_distinct_titles(spark: SparkSession, d: str) -> DataFrame:
    return reports.approx_distinct_titles(_raw(spark, d))


# ---------------------------------------------------------- single stages

def drop_critical_nulls(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    return cleaning.drop_critical_nulls(_raw(spark, d), counts=counts or Observation()).select("listing_id", "name", "price", "source")


def fill_ratings(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.fill_ratings(_raw(spark, d)).select("listing_id", "rating", "reviews_count")


def parse_review_count(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.parse_review_count(_raw(spark, d)).select("listing_id", "reviews_count")


def clean_price(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    return cleaning.clean_price(_raw(spark, d), counts=counts or Observation()).select("listing_id", "price")


def round_price(spark: SparkSession, d: str) -> DataFrame:
    rows = cleaning.clean_price(_raw(spark, d))
    return rows.select("listing_id", round_half_even_2(F.col("price")).alias("price"))


def clean_screen_size(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    return cleaning.clean_screen_size(_raw(spark, d), counts=counts or Observation()).select("listing_id", "screen_size")


def capacity_numbers(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)
    return raw.select("listing_id", leading_number(F.col("ram")).alias("ram_gb"), leading_number(F.col("storage")).alias("storage_gb"))


def normalise_storage(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.normalise_storage(_raw(spark, d)).select("listing_id", "storage")


def normalise_key(spark: SparkSession, d: str) -> DataFrame:
    out = dedup.normalise_key(_raw(spark, d))
    return out.select("listing_id", "key_brand", "key_processor", "key_ram", "key_storage", "all_known")


def repair_ram_storage(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    return cleaning.repair_ram_storage(_raw(spark, d), counts=counts or Observation()).select("listing_id", "ram", "storage", "action")


def clear_mirrored_storage(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clear_mirrored_storage(_raw(spark, d)).select("listing_id", "storage", "cleared")


def backfill_specs(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    raw = cleaning.clean_screen_size(_raw(spark, d))
    out = cleaning.backfill_specs(raw, flags=True, counts=counts or Observation())
    filled = sum(F.col(f"recovered_{c}").cast("int") for c in cleaning.SPEC_COLUMNS)
    return out.select("listing_id", "ram", "storage", "screen_size", "processor", "gpu", filled.cast("int").alias("filled"))


def standardise_processor(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    return cleaning.standardise_processor(_raw(spark, d), counts=counts or Observation()).select("listing_id", "processor", "processor_detail")


def standardise_gpu(spark: SparkSession, d: str, counts: Observation | None = None) -> DataFrame:
    return cleaning.standardise_gpu(_raw(spark, d), counts=counts or Observation()).select("listing_id", "gpu", "gpu_detail")


def fill_not_specified(spark: SparkSession, d: str) -> DataFrame:
    out = cleaning.fill_not_specified(_raw(spark, d))
    return out.select("listing_id", "processor", "ram", "storage", "gpu", "model_name")


def finalise_schema(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.finalise_schema(_raw(spark, d))


def title_case_brand(spark: SparkSession, d: str) -> DataFrame:
    return _raw(spark, d).select("listing_id", cleaning.title_case_brand(F.col("brand")).alias("brand"))


def derive_brand(spark: SparkSession, d: str) -> DataFrame:
    out = brands.derive_brand(_raw(spark, d), read_table(spark, d, "brand_aliases"))
    return out.select("listing_id", "brand", "derived")


def derive_model_name(spark: SparkSession, d: str) -> DataFrame:
    out = brands.derive_model_name(_raw(spark, d), read_table(spark, d, "brand_aliases"))
    return out.select("listing_id", "model_name")


def _spec(fn, col: str):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return _raw(spark, d).select("listing_id", fn(F.col("name")).alias(col))
    run.__doc__ = fn.__doc__
    return run


title_ram = _spec(specs.title_ram, "ram")
title_storage = _spec(specs.title_storage, "storage")
title_screen = _spec(specs.title_screen, "screen_size")
title_processor = _spec(specs.title_processor, "processor")
title_gpu = _spec(specs.title_gpu, "gpu")


def _backfill_spec(spec: str):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return specs.with_name_spec(_raw(spark, d).select("listing_id", "name"), "name", spec, spec).drop("name")
    run.__doc__ = f"Backfill value of {spec} read from each listing name."
    return run


name_ram = _backfill_spec("ram")
name_storage = _backfill_spec("storage")
name_screen = _backfill_spec("screen_size")
name_processor = _backfill_spec("processor")
name_gpu = _backfill_spec("gpu")


# ------------------------------------------------------------- crawls

def _cards(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "card_rows")


def _runs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "crawl_runs")


def crawl_chains(spark: SparkSession, d: str) -> DataFrame:
    return crawl.crawl_chains(_runs(spark, d))


def page_plan(spark: SparkSession, d: str) -> DataFrame:
    return crawl.page_plan(_runs(spark, d), read_table(spark, d, "shop_sites"))


def compose_price(spark: SparkSession, d: str) -> DataFrame:
    c = _cards(spark, d)
    price = F.when(F.col("source") == "Amazon", crawl.compose_price(F.col("price"), F.col("price_fraction"))).otherwise(F.col("price"))
    return c.select("card_id", price.alias("price"))


def rating_token(spark: SparkSession, d: str) -> DataFrame:
    return _cards(spark, d).select("card_id", crawl.rating_token(F.col("rating")).alias("rating"))


def drop_keyless_cards(spark: SparkSession, d: str) -> DataFrame:
    return crawl.drop_keyless_cards(_cards(spark, d)).select("card_id", "crawl_id", "source", "card_key")


def dedup_first_seen(spark: SparkSession, d: str) -> DataFrame:
    return ingest.dedup_first_seen(_cards(spark, d), _runs(spark, d))


def truncate_stalled_pages(spark: SparkSession, d: str) -> DataFrame:
    return ingest.truncate_stalled_pages(_cards(spark, d), _runs(spark, d))


def page_yield(spark: SparkSession, d: str) -> DataFrame:
    return ingest.page_yield(_cards(spark, d), _runs(spark, d))


def tag_source(spark: SparkSession, d: str) -> DataFrame:
    return crawl.tag_source(_cards(spark, d)).select("card_id", *crawl.RAW_COLUMNS)


def listings_from_cards(spark: SparkSession, d: str) -> DataFrame:
    """Raw listings from captured cards, written as one table per shop."""
    out = ingest.listings_from_cards(_cards(spark, d), _runs(spark, d)).select("card_id", *crawl.RAW_COLUMNS)
    return store(out, scratch_path(spark, "listings-by-shop"), partition_by=("source",)).select(
        "card_id", *crawl.RAW_COLUMNS)


def union_sources(spark: SparkSession, d: str) -> DataFrame:
    listings = ingest.listings_from_cards(_cards(spark, d), _runs(spark, d))
    out = ingest.union_sources(listings, read_table(spark, d, "shop_sites"))
    out = out.select("card_id", "merge_pos", "site_order", *crawl.RAW_COLUMNS)
    return store(out, scratch_path(spark, "merged-raw"))


def merge_report(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    """Write all shops' scraped listings as one raw CSV file (at ``path``) and report listings per shop and in total."""
    return write_merged_csv(union_sources(spark, d), read_table(spark, d, "shop_sites"), path or scratch_path(spark, "merged-csv") + "/all_listings.csv")


def preview_listings(spark: SparkSession, d: str) -> DataFrame:
    listings = ingest.listings_from_cards(_cards(spark, d), _runs(spark, d))
    return ingest.preview_listings(listings, read_table(spark, d, "shop_sites"))


def ingest_listings(spark: SparkSession, d: str) -> DataFrame:
    """Merged raw listing table from stored pages, written and read back."""
    out = ingest.ingest_listings(read_table(spark, d, "shop_pages"), _runs(spark, d))
    return store(out, scratch_path(spark, "raw-from-pages"))


def crawl_stop_pages(spark: SparkSession, d: str) -> DataFrame:
    return ingest.crawl_stop_pages(read_table(spark, d, "shop_pages"), _runs(spark, d))


def ingest_and_clean(spark: SparkSession, d: str) -> DataFrame:
    return ingest_and_clean_tables(
        read_table(spark, d, "shop_pages"), _runs(spark, d), read_table(spark, d, "shop_sites"),
        read_table(spark, d, "brand_aliases"), scratch_path(spark, "ingest-and-clean"))


# ------------------------------------------------------------- CSV files

def read_listings_csv(spark: SparkSession, d: str) -> DataFrame:
    return csv_files.read_listings_csv(read_table(spark, d, "listing_files"))


def run_cleaning(spark: SparkSession, d: str) -> DataFrame:
    return run_cleaning_files(read_table(spark, d, "listing_files"), scratch_path(spark, "run-cleaning"))


# -------------------------------------------------------------- streams

# A stream given the ``state`` folder of an earlier run resumes there and reads only new files.

def stream_cheapest_offers(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    return streams.cheapest_offers_stream(spark, f"{d.rstrip('/')}/raw_listings.parquet", state or scratch_path(spark, "stream-offers"))


def stream_clean_listings(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    return streams.clean_listings_stream(spark, f"{d.rstrip('/')}/raw_listings.parquet", state or scratch_path(spark, "stream-clean"))


def stream_daily_source_counts(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    return streams.daily_source_counts_stream(spark, f"{d.rstrip('/')}/raw_listings.parquet", state or scratch_path(spark, "stream-daily"))


def stream_ingest_cards(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    return streams.ingest_cards_stream(
        spark, f"{d.rstrip('/')}/card_rows.parquet", _runs(spark, d), state or scratch_path(spark, "stream-cards"))


def stream_listing_files(spark: SparkSession, d: str, state: str | None = None) -> DataFrame:
    """Raw listings from CSV exports as they arrive; each export counts once, malformed records are set aside."""
    return streams.listing_files_stream(spark, f"{d.rstrip('/')}/listing_files.parquet", state or scratch_path(spark, "stream-files"))


# ---------------------------------------------------------------- products

def _linked(spark: SparkSession, d: str, listings: DataFrame) -> DataFrame:
    return products.product_link(listings, read_table(spark, d, "shop_sites"))


def _offers(spark: SparkSession, d: str, *more: str, raw: DataFrame | None = None) -> DataFrame:
    """Cleaned listings before deduplication, each id once; stored, as several steps read them."""
    columns = ["listing_id", "source", "scraped_at", "url", "price", *dedup.DEDUP_KEYS, *more]
    rows = plan.dedup_input(_raw(spark, d) if raw is None else raw).select(*columns).dropDuplicates(["listing_id"])
    return store(rows, scratch_path(spark, "offers"))


def product_link(spark: SparkSession, d: str) -> DataFrame:
    """Full page link and shop product code of every raw listing."""
    return _linked(spark, d, _raw(spark, d)).select("listing_id", "link", "product_code")


def stale_listings(spark: SparkSession, d: str, days: int = 30) -> DataFrame:
    """Products that a shop has stopped showing."""
    return products.stale_listings(_linked(spark, d, _raw(spark, d).select("listing_id", "source", "url", "scraped_at")), days)


def suspect_prices(spark: SparkSession, d: str) -> DataFrame:
    """Listings whose price is out of all proportion to their processor family."""
    return products.suspect_prices(_offers(spark, d))


def price_changes(spark: SparkSession, d: str) -> DataFrame:
    """Every price move of every product, without suspect prices."""
    return products.price_changes(_linked(spark, d, products.without_suspects(_offers(spark, d))))


def cheapest_shop(spark: SparkSession, d: str) -> DataFrame:
    """How often each shop is cheapest, like for like, without suspect prices."""
    return products.cheapest_shop(products.without_suspects(_offers(spark, d)))


def best_value_offers(spark: SparkSession, d: str) -> DataFrame:
    """Offers that no comparable offer beats on price, RAM and storage together, without suspect prices."""
    return comparison.best_value_offers(products.without_suspects(_offers(spark, d, "gpu")))


def _named_offers(spark: SparkSession, d: str, *more: str) -> DataFrame:
    aliases = read_table(spark, d, "brand_aliases")
    # The model first: it follows the brand's place in the title as long as the brand is as stored.
    named = brands.derive_brand(brands.derive_model_name(_raw(spark, d), aliases), aliases).drop("derived")
    return _offers(spark, d, "model_name", *more, raw=named)


def cross_site_matches(spark: SparkSession, d: str) -> DataFrame:
    """The same laptop model at different shops, with both prices, without suspect prices."""
    return comparison.cross_site_matches(products.without_suspects(_named_offers(spark, d)))


def price_comparison(spark: SparkSession, d: str) -> DataFrame:
    """All shops that sell a laptop side by side, each with its cheapest listing, without suspect prices."""
    offers = _named_offers(spark, d, "name")
    matches = store(comparison.cross_site_matches(products.without_suspects(offers)), scratch_path(spark, "matches"))
    return catalog.price_comparison(matches, offers)


def product_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The product table: one row per shop product, written and read back, without suspect prices."""
    offers = products.without_suspects(_offers(spark, d, "name", "gpu", "screen_size"))
    return store(catalog.product_catalog(_linked(spark, d, offers)), scratch_path(spark, "catalog"))


def price_index(spark: SparkSession, d: str) -> DataFrame:
    """Monthly price level per shop over products that stay on sale, without suspect prices."""
    return catalog.price_index(_linked(spark, d, products.without_suspects(_offers(spark, d))))


def model_ratings(spark: SparkSession, d: str) -> DataFrame:
    """How buyers of all shops rate each laptop model."""
    columns = ("listing_id", "source", "scraped_at", "url", "name", "brand", "model_name", "rating", "reviews_count")
    rated = cleaning.fill_ratings(_raw(spark, d).select(*columns))
    return catalog.model_ratings(_linked(spark, d, rated), read_table(spark, d, "brand_aliases"))


def search_reach(spark: SparkSession, d: str) -> DataFrame:
    """Products that each search brought, from stored pages and captured cards together."""
    runs = _runs(spark, d)
    chains = store(crawl.crawl_chains(runs), scratch_path(spark, "chains"))
    kept = ("crawl_id", "source", "url")
    cards = ingest.ingest_listings(read_table(spark, d, "shop_pages"), runs).select(*kept).unionByName(
        ingest.listings_from_cards(_cards(spark, d), runs, chains).select(*kept))
    return catalog.search_reach(_linked(spark, d, cards), runs, chains)


def fair_prices(spark: SparkSession, d: str) -> DataFrame:
    """What each listing should cost, learned from the listings whose id is not divisible by 5."""
    return comparison.fair_prices(_offers(spark, d, "name", "gpu"))


# ---------------------------------------------------------- SQL statements
# DuckDB SQL over the same tables (each registered as a view by its name),
# stating what some jobs return; tests compare the jobs with them.

_PRICE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(price, '[^\\p{Nd}.]', '', 'g'), '[0-9]*\\.?[0-9]*') "
    "AND regexp_matches(regexp_replace(price, '[^\\p{Nd}.]', '', 'g'), '[0-9]') "
    "THEN TRY_CAST(regexp_replace(price, '[^\\p{Nd}.]', '', 'g') AS DOUBLE) END"
)
_WS = "[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]"


def _key_sql(col: str) -> str:
    k = f"regexp_replace(lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')), '{_WS}+', ' ', 'g')"
    return f"CASE WHEN {k} IN ('', 'nan', 'not specified', '__unknown__') THEN NULL ELSE {k} END"


AUDIT_SHAPE_SQL = "SELECT count(*) AS rows, 16 AS columns FROM raw_listings"

DROP_CRITICAL_NULLS_SQL = (
    "SELECT listing_id, name, price, source FROM raw_listings WHERE name IS NOT NULL AND price IS NOT NULL"
)

CLEAN_PRICE_SQL = f"SELECT listing_id, p AS price FROM (SELECT listing_id, {_PRICE_SQL} AS p FROM raw_listings) WHERE p IS NOT NULL"

ROUND_PRICE_SQL = (
    f"SELECT listing_id, round_even(p * 100, 0) / 100 AS price FROM "
    f"(SELECT listing_id, {_PRICE_SQL} AS p FROM raw_listings) WHERE p IS NOT NULL"
)

RATING_TOKEN_SQL = "SELECT card_id, split_part(rating, ' ', 1) AS rating FROM card_rows"

COMPOSE_PRICE_SQL = (
    "SELECT card_id, CASE WHEN source = 'Amazon' THEN "
    "regexp_replace(price, '\\.$', '') || '.' || price_fraction ELSE price END AS price FROM card_rows"
)

DROP_KEYLESS_CARDS_SQL = (
    "SELECT card_id, crawl_id, source, card_key FROM card_rows "
    "WHERE NOT (source = 'Amazon' AND (card_key IS NULL OR card_key = ''))"
)

PAGE_PLAN_SQL = (
    "SELECT r.crawl_id, p.page_no::INTEGER AS page_no, CASE WHEN p.page_no = 1 THEN r.base_url "
    "ELSE r.base_url || replace(s.page_suffix, '{n}', CAST(p.page_no AS VARCHAR)) END AS url "
    "FROM crawl_runs r JOIN shop_sites s ON r.source = s.source, "
    "LATERAL (SELECT unnest(range(r.first_page, COALESCE(NULLIF(r.max_pages, 0), 9999) + 1)) AS page_no) p"
)

NORMALISE_KEY_SQL = (
    f"SELECT listing_id, {_key_sql('brand')} AS key_brand, {_key_sql('processor')} AS key_processor, "
    f"{_key_sql('ram')} AS key_ram, {_key_sql('storage')} AS key_storage, "
    f"({_key_sql('brand')}) IS NOT NULL AND ({_key_sql('processor')}) IS NOT NULL AND "
    f"({_key_sql('ram')}) IS NOT NULL AND ({_key_sql('storage')}) IS NOT NULL AS all_known FROM raw_listings"
)

DEDUP_CHEAPEST_SQL = f"""
WITH priced AS (
  SELECT listing_id, source, brand, processor, ram, storage, {_PRICE_SQL} AS price,
         {_key_sql('brand')} AS kb, {_key_sql('processor')} AS kp, {_key_sql('ram')} AS kr, {_key_sql('storage')} AS ks
  FROM raw_listings
), kept AS (SELECT * FROM priced WHERE price IS NOT NULL)
SELECT listing_id, source, brand, processor, ram, storage, price FROM (
  SELECT *, row_number() OVER (PARTITION BY kb, kp, kr, ks ORDER BY price, listing_id) AS rn
  FROM kept WHERE kb IS NOT NULL AND kp IS NOT NULL AND kr IS NOT NULL AND ks IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT listing_id, source, brand, processor, ram, storage, price FROM kept
WHERE kb IS NULL OR kp IS NULL OR kr IS NULL OR ks IS NULL
"""

AUDIT_MISSING_SQL = """
WITH c AS (SELECT count(*) AS n, {cols} FROM raw_listings),
u AS (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE missing)
SELECT column_name, missing::BIGINT AS missing,
       round_even(missing::DECIMAL(20,0) * 100 / n, 1)::DOUBLE AS pct FROM u WHERE missing > 0
""".replace("{cols}", ", ".join(f"count(*) - count({c}) AS {c}" for c in (
    "listing_id", "name", "price", "rating", "reviews_count", "screen_size", "processor", "ram", "storage", "gpu",
    "url", "image", "source", "brand", "model_name", "scraped_at")))

SOURCE_COUNTS_RAW_SQL = (
    "SELECT source, count(*) AS rows FROM raw_listings WHERE source IS NOT NULL GROUP BY source"
)

# Walks resume_of to the root run. The step bound stops the recursion on
# a cycle; cycles resolve differently in the job (smallest id on the cycle).
CRAWL_CHAINS_SQL = """
WITH RECURSIVE walk(crawl_id, cur, steps) AS (
  SELECT crawl_id, crawl_id, 0 FROM crawl_runs
  UNION ALL
  SELECT w.crawl_id, r.resume_of, w.steps + 1
  FROM walk w JOIN crawl_runs r ON r.crawl_id = w.cur
  WHERE r.resume_of IN (SELECT crawl_id FROM crawl_runs) AND w.steps < (SELECT count(*) FROM crawl_runs)
)
SELECT crawl_id, arg_max(cur, steps) AS root_crawl_id, max(steps)::INTEGER AS chain_pos
FROM walk GROUP BY crawl_id
"""

_ROOTED_CARDS_SQL = f"""
WITH chains AS ({CRAWL_CHAINS_SQL}),
cards AS (
  SELECT c.*, coalesce(ch.root_crawl_id, c.crawl_id) AS root
  FROM card_rows c LEFT JOIN chains ch ON c.crawl_id = ch.crawl_id
)"""

PAGE_YIELD_SQL = _ROOTED_CARDS_SQL + """
, firsts AS (
  SELECT root, card_key, min(page_no) AS page_no FROM cards
  WHERE card_key IS NOT NULL AND card_key <> '' GROUP BY root, card_key
)
SELECT p.root AS crawl_id, p.page_no, p.cards, coalesce(n.new_keys, 0) AS new_keys
FROM (SELECT root, page_no, count(*) AS cards FROM cards GROUP BY root, page_no) p
LEFT JOIN (SELECT root, page_no, count(*) AS new_keys FROM firsts GROUP BY root, page_no) n
  ON p.root = n.root AND p.page_no = n.page_no
"""

DEDUP_FIRST_SEEN_SQL = _ROOTED_CARDS_SQL + """
SELECT card_id, root AS crawl_id, page_no, card_pos, card_key FROM (
  SELECT *, row_number() OVER (PARTITION BY root, card_key ORDER BY page_no, card_pos, card_id) AS rn
  FROM cards WHERE card_key IS NOT NULL AND card_key <> ''
) WHERE rn = 1
UNION ALL
SELECT card_id, root, page_no, card_pos, card_key FROM cards
WHERE (card_key IS NULL OR card_key = '') AND source IN ('Noon', 'Jumia')
"""

AUDIT_RAW_LISTINGS_SQL = f"""
WITH m AS ({AUDIT_MISSING_SQL}), n AS (SELECT count(*) AS rows FROM raw_listings)
SELECT 'rows' AS metric, rows::BIGINT AS value, NULL::DOUBLE AS pct FROM n
UNION ALL SELECT 'columns', 16, NULL
UNION ALL SELECT 'source:' || source, count(*)::BIGINT,
       round_even(count(*)::DECIMAL(20,0) * 100 / (SELECT rows FROM n), 1)::DOUBLE
FROM raw_listings WHERE source IS NOT NULL GROUP BY source
UNION ALL SELECT 'missing:' || column_name, missing, pct FROM m
"""
