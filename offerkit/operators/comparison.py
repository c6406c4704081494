"""Comparing offers: those no other offer beats, the same model at several shops, and what an offer should cost.

"Offers" are cleaned listings as they reach deduplication, one row per
listing_id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.functions.numbers import leading_number
from offerkit.functions.text import utrim
from offerkit.operators.cleaning import NOT_SPECIFIED
from offerkit.operators.dedup import DEDUP_KEYS, norm_key, normalise_key
from offerkit.session import scratch_path, ship_python_code

FAMILY = ("processor", "gpu")
#: Tasks that thin out one family's offers before they meet.
SALTS = 32


def capacity_gb(c: Column) -> Column:
    """Capacity in GB: the leading number, times 1024 if TB follows it."""
    terabytes = utrim(c).rlike(r"(?iU)^\d+(?:\.\d+)?\s*TB")
    return leading_number(c) * F.when(terabytes, 1024.0).otherwise(1.0)


def _unbeaten(offers: pd.DataFrame) -> pd.DataFrame:
    """Rows of one family that no other row beats; no two rows are equal in ram_gb and storage_gb.

    From large to small RAM, a row is beaten if a row before it has as much
    storage at no higher price. Of the rows before, only those are kept that
    could still beat others: with less storage, their price is lower.
    """
    from bisect import bisect_left, insort

    ordered = offers.sort_values(["ram_gb", "storage_gb"], ascending=False)
    front: list[tuple[float, float]] = []
    keep = []
    for storage, price in zip(ordered["storage_gb"], ordered["price"], strict=True):
        at = bisect_left(front, (storage, float("-inf")))
        best = at == len(front) or front[at][1] > price
        keep.append(best)
        if best:
            last = bisect_left(front, (storage, float("inf")))
            while last and front[last - 1][1] >= price:
                last -= 1
                front.pop(last)
            insort(front, (storage, price))
    return ordered[keep]


def best_value_offers(offers: DataFrame) -> DataFrame:
    """Offers that no offer of the same processor and graphics family beats on price, RAM and storage together.

    One offer beats another if it is no worse in all three and better in one;
    offers equal in all three both stay. Offers without processor, RAM or
    storage are left out. Only the cheapest price of each RAM and storage size
    can stay, so these few rows are compared, first in SALTS parts of a family,
    then what is left of them together.
    """
    sized = offers.withColumns({"ram_gb": capacity_gb(F.col("ram")), "storage_gb": capacity_gb(F.col("storage"))}).where(
        (F.col("processor") != NOT_SPECIFIED) & F.col("ram_gb").isNotNull() & F.col("storage_gb").isNotNull())
    sizes = [*FAMILY, "ram_gb", "storage_gb"]
    cheapest = sized.groupBy(*sizes).agg(F.min("price").alias("price"))
    ship_python_code()
    schema = cheapest.schema
    part = F.pmod(F.xxhash64("ram_gb", "storage_gb"), F.lit(SALTS))
    front = cheapest.groupBy(*FAMILY, part).applyInPandas(_unbeaten, schema).groupBy(*FAMILY).applyInPandas(_unbeaten, schema)
    return sized.join(front, [*sizes, "price"]).select("listing_id", "source", *sizes, "price")


def cross_site_matches(offers: DataFrame) -> DataFrame:
    """Pairs of offer groups of different shops that are the same laptop model, with both prices.

    A group holds a shop's offers with equal brand, processor, RAM, storage and
    model_name, and is shown by its cheapest one. Groups match if all but the
    model are equal and the words of one model begin the other's: each model
    emits all its beginnings, and these meet whole models in an ordinary join.
    """
    keys = [f"key_{k}" for k in DEDUP_KEYS]
    named = normalise_key(offers.withColumn("model", norm_key(F.col("model_name"))))
    groups = named.groupBy("source", *keys, "model").agg(
        F.bool_and(F.col("all_known") & F.col("model").isNotNull()).alias("known"),
        F.min(F.struct("price", "listing_id")).alias("shown"), F.count(F.lit(1)).alias("offers"))
    groups = groups.where(F.col("known") & F.col("source").isNotNull())
    group = F.struct("source", "shown.listing_id", "model", "shown.price", "offers")
    words = F.split("model", " ")
    begins = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    whole = groups.select(*keys, F.col("model").alias("begin"), group.alias("short"))
    longer = groups.select(*keys, F.explode(begins).alias("begin"), group.alias("long"))
    short, long = F.col("short"), F.col("long")
    # Equal models meet twice, once from each side.
    once = (short["source"] < long["source"]) | ((short["source"] > long["source"]) & (short["model"] != long["model"]))
    pairs = whole.join(longer, [*keys, "begin"]).where(once)
    first = short["source"] < long["source"]
    a, b = F.when(first, short).otherwise(long), F.when(first, long).otherwise(short)
    fields = ("listing_id", "source", "model", "price", "offers")
    return pairs.select(a.alias("a"), b.alias("b")).select(
        *(F.col(f"{side}.{field}").alias(f"{field}_{side}") for field in fields for side in ("a", "b")))


#: What an estimate is learned from, besides the words of the title.
PRICE_FEATURES = ("source", "brand", "processor", "ram", "storage", "gpu")


def fair_prices(offers: DataFrame, held_out: Column | None = None) -> DataFrame:
    """What each offer should cost by its brand, specs, shop and title, learned from the offers that are not held out.

    A linear model of the logarithm of the price, fitted with a loss under which
    misread prices count little. Every fifth listing_id is held out by default,
    so estimates can be judged by prices they were not learned from. Missing
    specs count as a value of their own. Without any price to learn from, the
    estimate is 1. Titles and specs are turned into features once and stored, as
    learning and estimating read them several times.
    """
    held_out = F.col("listing_id") % 5 == 0 if held_out is None else held_out
    text = {c: F.coalesce(norm_key(F.col(c)), F.lit("?")) for c in PRICE_FEATURES}
    logs = {f"log_{c}": F.log1p(F.coalesce(capacity_gb(F.col(c)), F.lit(0.0))) for c in ("ram", "storage")}
    words = F.array_distinct(F.split(F.lower(F.coalesce("name", F.lit(""))), r"(?U)[^\p{L}\p{N}.]+"))
    pairs = {"processor_ram": F.concat_ws("/", "processor", "ram"), "ram_storage": F.concat_ws("/", "ram", "storage")}
    rows = offers.select("listing_id", "price", held_out.alias("held_out"), "name", *PRICE_FEATURES).withColumns(logs).withColumns(text)
    rows = rows.withColumns(pairs).withColumn("words", words).withColumn("log_price", F.log("price"))
    hashed = FeatureHasher(inputCols=[*PRICE_FEATURES, *logs, *pairs], outputCol="specs", numFeatures=1 << 12)
    title = HashingTF(inputCol="words", outputCol="title", numFeatures=1 << 12, binary=True)
    steps = Pipeline(stages=[hashed, title, VectorAssembler(inputCols=["specs", "title"], outputCol="features")])
    featured = steps.fit(rows).transform(rows).select("listing_id", "price", "log_price", "features", "held_out")
    path = scratch_path(offers.sparkSession, "price-features")
    # Apart from the others, held-out rows can't change how the rows to learn from are read.
    featured.write.partitionBy("held_out").parquet(path)
    stored = offers.sparkSession.read.schema(featured.schema).parquet(path)
    learned_from = stored.where(~F.col("held_out") & (F.col("price") > 0))
    if learned_from.isEmpty():
        return stored.select("listing_id", "price", F.lit(1.0).alias("estimate"), "held_out")
    model = LinearRegression(featuresCol="features", labelCol="log_price", predictionCol="log_estimate", loss="huber", regParam=0.001, maxIter=100)
    fitted = model.fit(learned_from)
    # Rare words can carry an estimate far away; it stays among the prices that all but a few offers have.
    low, high = learned_from.approxQuantile("price", [0.001, 0.999], 0.0005)
    estimate = F.greatest(F.round(F.least(F.greatest(F.exp("log_estimate"), F.lit(low)), F.lit(high)), 2), F.lit(0.01))
    return fitted.transform(stored).select("listing_id", "price", estimate.alias("estimate"), "held_out")
