"""Products over time and between shops: page links, vanished offers, price moves, suspect prices, cheapest shop.

A product is a (source, product_code). "Offers" are cleaned listings as they
reach deduplication, one row per listing_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerkit.functions.numbers import utc_date
from offerkit.functions.text import utrim
from offerkit.operators.dedup import DEDUP_KEYS, dedup_cheapest, normalise_key
from offerkit.operators.ordering import exact_median

DAY_MICROS = 86_400_000_000
#: A price is suspect if it is this many times higher or lower than is typical.
OUT_OF_PROPORTION = 10


def product_link(listings: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``link`` (full address without query or fragment) and ``product_code`` (the shop's own code, from the path)."""
    cut = F.regexp_extract(utrim(F.col("url")), r"^[^?#]*", 0)
    hosts = sites.select(F.col("source").alias("_shop"), F.col("host").alias("_host"))
    df = listings.withColumn("_cut", F.when(cut != "", cut)).join(hosts, F.col("source") == F.col("_shop"), "left")
    relative = F.col("_cut").startswith("/")
    df = df.withColumns({
        "link": F.when(relative, F.concat(F.lit("https://"), "_host", "_cut")).otherwise(F.col("_cut")),
        "_parts": F.split(F.regexp_replace("_cut", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", ""), "/"),
    })
    dp, p = F.array_position("_parts", "dp").cast("int"), F.array_position("_parts", "p").cast("int")
    code = (
        F.when((F.col("source") == "Amazon") & (dp > 0), F.get("_parts", dp))
        .when((F.col("source") == "Noon") & (p > 0), F.get("_parts", p - 2))
        .when(F.col("source") == "Jumia", F.regexp_extract(F.element_at("_parts", -1), r"-([^-]*)\.html\z", 1))
    )
    return df.withColumn("product_code", F.when(code != "", code)).drop("_cut", "_shop", "_host", "_parts")


def stale_listings(linked: DataFrame, days: int = 30) -> DataFrame:
    """Products not seen for more than ``days`` times 24 hours before their shop's last scrape."""
    shops = linked.groupBy("source").agg(F.max("scraped_at").alias("_last"))
    # the greatest negated id is the lowest id among sightings at the same time
    latest = F.max(F.struct("scraped_at", (-F.col("listing_id")).alias("id")))
    products = linked.where(F.col("product_code").isNotNull()).groupBy("source", "product_code").agg(
        latest.alias("_seen"), F.count_distinct("listing_id").alias("sightings"))
    unseen = F.unix_micros("_last") - F.unix_micros("_seen.scraped_at")
    return products.join(shops, "source").where(unseen > days * DAY_MICROS).select(
        "source", "product_code", (-F.col("_seen.id")).alias("listing_id"), F.col("_seen.scraped_at").alias("last_seen"),
        F.floor(unseen / DAY_MICROS).cast("int").alias("days_unseen"), "sightings")


def suspect_prices(offers: DataFrame) -> DataFrame:
    """Offers priced over ten times above or below the median of their processor family, and whether deduplication keeps them."""
    typical = exact_median(offers, "price", "processor", "typical_price")
    price, middle = F.col("price"), F.col("typical_price")
    odd = offers.select("listing_id", "source", "processor", "price").join(typical, "processor").where(
        (price * OUT_OF_PROPORTION < middle) | (price > middle * OUT_OF_PROPORTION))
    winners = dedup_cheapest(offers.select("listing_id", "price", *DEDUP_KEYS)).select("listing_id", F.lit(True).alias("_kept"))
    return odd.join(winners, "listing_id", "left").select(
        "listing_id", "source", "processor", "price", "typical_price", F.coalesce("_kept", F.lit(False)).alias("kept"))


def without_suspects(offers: DataFrame) -> DataFrame:
    return offers.join(suspect_prices(offers).select("listing_id"), "listing_id", "left_anti")


def price_changes(linked_offers: DataFrame) -> DataFrame:
    """Each sighting of a product at another price than the sighting before."""
    before = F.lag("price").over(Window.partitionBy("source", "product_code").orderBy("scraped_at", "listing_id"))
    moves = linked_offers.where(F.col("product_code").isNotNull()).withColumn("previous_price", before)
    change = (F.col("price") - F.col("previous_price")) * 100 / F.col("previous_price")
    return moves.where(F.col("price") != F.col("previous_price")).select(
        "listing_id", "source", "product_code", F.col("scraped_at").alias("seen_at"), "previous_price", "price",
        F.when(F.col("previous_price") != 0, change).alias("change_pct"))


def cheapest_shop(offers: DataFrame) -> DataFrame:
    """Per shop: configurations shared with other shops, how many it sells at the lowest price, and its median premium in percent."""
    keys = [f"key_{k}" for k in DEDUP_KEYS]
    prices = normalise_key(offers).groupBy(*keys, "source").agg(F.bool_and("all_known").alias("_known"), F.min("price").alias("price"))
    shops = Window.partitionBy(*keys)  # one row per shop
    shared = prices.withColumns({"_shops": F.count(F.lit(1)).over(shops), "_lowest": F.min("price").over(shops)}).where(
        F.col("_known") & (F.col("_shops") > 1))
    lowest = F.col("_lowest")
    shared = shared.withColumn("_premium", F.when(lowest != 0, (F.col("price") - lowest) * 100 / F.when(lowest != 0, lowest)))
    counts = shared.groupBy("source").agg(
        F.count(F.lit(1)).alias("configurations"), F.count_if(F.col("price") == lowest).alias("wins"))
    return counts.join(exact_median(shared, "_premium", "source", "premium_pct"), "source", "left")


def markup_health(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Per shop and UTC day: failed and empty pages, and cards that lack a field."""
    fields = {"no_name": "name", "no_price": "price", "no_rating": "rating", "no_reviews": "reviews_count", "no_image": "image", "no_url": "url"}
    per_page = cards.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("cards"), *[F.count_if(F.coalesce(F.col(c), F.lit("")) == "").alias(n) for n, c in fields.items()])
    facts = pages.select("page_id", "source", utc_date("fetched_at").alias("day"), F.col("html").isNull().alias("_failed"))
    return facts.join(per_page, "page_id", "left").groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("_failed").alias("failed_pages"),
        F.count_if(~F.col("_failed") & F.col("cards").isNull()).alias("empty_pages"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cards", *fields)])
