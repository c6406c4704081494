"""The product table of a price-comparison site and what is read from it over time, between shops and per search.

"Linked" rows carry ``link`` and ``product_code`` (see ``products.product_link``);
a product is a (source, product_code). "Offers" are cleaned listings as they
reach deduplication, one row per listing_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerkit.functions.numbers import utc_date
from offerkit.operators.brands import derive_brand, derive_model_name
from offerkit.operators.cleaning import title_case_brand
from offerkit.operators.comparison import capacity_gb
from offerkit.operators.dedup import norm_key
from offerkit.operators.graph import connected

PRODUCT = ("source", "product_code")


def _latest(*fields: str) -> Column:
    """The fields of the row scraped last, of the one with the lowest id among several."""
    return F.max(F.struct("scraped_at", (-F.col("listing_id")).alias("order"), *fields))


def product_catalog(linked_offers: DataFrame) -> DataFrame:
    """One row per product: details agreed on by most of its sightings, latest name, link and price, price range and dates.

    Unknown values have no vote; equal votes go to the lowest value.
    """
    text = {
        "brand": title_case_brand(F.col("brand")), "processor": F.col("processor"), "gpu": F.col("gpu"),
    }
    details = {
        **{name: F.when(norm_key(value).isNotNull(), value) for name, value in text.items()},
        "ram_gb": capacity_gb(F.col("ram")), "storage_gb": capacity_gb(F.col("storage")), "screen_size": F.col("screen_size").cast("double"),
    }
    sightings = linked_offers.where(F.col("product_code").isNotNull()).withColumns(details)
    return sightings.groupBy(*PRODUCT).agg(
        _latest("name", "link", "price").alias("latest"), *(F.mode(c, deterministic=True).alias(c) for c in details),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count(F.lit(1)).alias("sightings"),
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
    ).select(*PRODUCT, "latest.name", "latest.link", *details, "latest.price", "min_price", "max_price", "sightings", "first_seen", "last_seen")


def price_comparison(matches: DataFrame, offers: DataFrame) -> DataFrame:
    """One row per laptop and shop that sells it: the shop's cheapest listing and what it costs more than the cheapest shop.

    ``matches`` pairs offer groups of different shops (see
    ``comparison.cross_site_matches``). Groups that match, also by way of
    others, are one laptop, named by the lowest listing_id among them.
    """
    fields = ("listing_id", "source", "price", "offers")
    sides = [F.struct(*(F.col(f"{field}_{side}").alias(field) for field in fields)) for side in "ab"]
    groups = matches.select(F.explode(F.array(*sides)).alias("group")).select("group.*").distinct()
    laptops = connected(matches.select(F.col("listing_id_a").alias("a"), F.col("listing_id_b").alias("b")))
    shops = groups.join(laptops.toDF("listing_id", "laptop_id"), "listing_id").groupBy("laptop_id", "source").agg(
        F.min(F.struct("price", "listing_id")).alias("best"), F.sum("offers").alias("offers"))
    lowest = F.min("best.price").over(Window.partitionBy("laptop_id"))  # one row per shop
    shown = shops.select("laptop_id", "source", "best.listing_id", "best.price", "offers", (F.col("best.price") - lowest).alias("extra_cost"))
    return shown.join(offers.select("listing_id", "name"), "listing_id").select(
        "laptop_id", "source", "listing_id", "name", "price", "offers", "extra_cost")


def price_index(linked_offers: DataFrame) -> DataFrame:
    """Monthly price level per shop, 100 in its first month, following only products priced in both of two successive months.

    A month without such a product ends the chain: its index and all later ones
    are NULL.
    """
    month = F.trunc(utc_date("scraped_at"), "month")
    priced = linked_offers.where(F.col("product_code").isNotNull() & (F.col("price") > 0))
    prices = priced.groupBy(*PRODUCT, month.alias("month")).agg(F.avg("price").alias("price"))
    # A shop has few months, so they are ordered as one small table.
    shop = Window.partitionBy("source").orderBy("month")
    months = prices.select("source", "month").distinct().withColumn("before", F.lag("month").over(shop))
    product = Window.partitionBy(*PRODUCT).orderBy("month")
    moves = prices.select(
        "source", "month", F.lag("month").over(product).alias("before"), F.log(F.col("price") / F.lag("price").over(product)).alias("move"),
    ).groupBy("source", "month", "before").agg(F.count("move").alias("products"), F.avg("move").alias("move"))
    steps = months.join(moves, ["source", "month", "before"], "left")
    so_far = shop.rowsBetween(Window.unboundedPreceding, 0)
    broken = F.max(F.col("before").isNotNull() & F.col("move").isNull()).over(so_far)
    level = 100 * F.exp(F.coalesce(F.sum("move").over(so_far), F.lit(0.0)))
    return steps.select("source", "month", F.coalesce("products", F.lit(0)).alias("products"), F.when(~broken, level).alias("price_index"))


def search_reach(linked_cards: DataFrame, runs: DataFrame, chains: DataFrame) -> DataFrame:
    """Per shop and search address: crawls, products they brought, and those that no other search of the shop brought.

    ``linked_cards`` carry the first run of their crawl as ``crawl_id``, as
    ``chains`` gives it. Restarts belong to the crawl that they continue.
    """
    roots = runs.join(chains.select(F.col("root_crawl_id").alias("crawl_id")).distinct(), "crawl_id").select("crawl_id", "source", "base_url")
    searches = roots.groupBy("source", "base_url").agg(F.count(F.lit(1)).alias("crawls"))
    cards = linked_cards.where(F.col("product_code").isNotNull()).select("crawl_id", "product_code").distinct()
    found = cards.join(roots, "crawl_id").select("source", "base_url", "product_code").distinct()
    finders = found.groupBy(*PRODUCT).agg(F.count(F.lit(1)).alias("searches"), F.min("base_url").alias("base_url"))
    only = finders.where("searches = 1").groupBy("source", "base_url").agg(F.count(F.lit(1)).alias("only_here"))
    products = found.groupBy("source", "base_url").agg(F.count(F.lit(1)).alias("products"))
    return searches.join(products, ["source", "base_url"], "left").join(only, ["source", "base_url"], "left").fillna(0, ["products", "only_here"])


def model_ratings(linked_rated: DataFrame, aliases: DataFrame) -> DataFrame:
    """Mean rating of each laptop model over all shops, weighted by reviews; each product counts once, as last scraped.

    Takes linked listings with numeric ``rating`` and ``reviews_count``. Titles
    are searched for brand and model only after each product is down to one row.
    """
    valid = F.col("product_code").isNotNull() & (F.col("rating") > 0) & (F.col("rating") <= 5) & (F.col("reviews_count") > 0)
    fields = ("name", "brand", "model_name", "rating", "reviews_count")
    latest = linked_rated.where(valid).groupBy(*PRODUCT).agg(_latest(*fields).alias("latest")).select(*(f"latest.{field}" for field in fields))
    # The model first: it follows the brand's place in the title as long as the brand is as stored.
    named = derive_brand(derive_model_name(latest, aliases), aliases)
    models = named.groupBy(norm_key(F.col("brand")).alias("brand"), norm_key(F.col("model_name")).alias("model")).agg(
        F.count(F.lit(1)).alias("products"), F.sum("reviews_count").alias("reviews"),
        (F.sum(F.col("rating") * F.col("reviews_count")) / F.sum("reviews_count")).alias("rating"))
    return models.where(F.col("brand").isNotNull() & F.col("model").isNotNull())
