"""Cheapest offer per configuration.

The deduplication is one hash-partitioned aggregate instead of a sort plus
window over the whole table:

* rows whose four normalised keys are all known group by those keys and keep
  ``min(struct(price, order_key, ...))`` - the lowest price, ties to the
  lowest order key;
* rows with an unknown key bypass deduplication: they group by their own
  listing id (copies share it) and are expanded again by their copy count.

Partial aggregation runs before the exchange, so a configuration holding a
large share of all rows reaches the shuffle as one row per map task, and the
table is scanned once with a single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from offerkit.functions.text import utrim
from offerkit.operators.counters import count_along

UNKNOWN_TOKENS = ("", "nan", "not specified", "__unknown__")
DEDUP_KEYS = ("brand", "processor", "ram", "storage")


def norm_key(c: Column) -> Column:
    """Comparison key: trimmed, lower-cased, single-spaced; NULL when unknown."""
    k = F.regexp_replace(F.lower(utrim(c)), r"(?U)\s+", " ")
    return F.when(~k.isin(*UNKNOWN_TOKENS), k)


def key_columns(keys: Sequence[str] = DEDUP_KEYS) -> dict[str, Column]:
    return {f"key_{k}": norm_key(F.col(k)) for k in keys}


def normalise_key(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Add ``key_<col>`` columns and ``all_known``."""
    out = df.withColumns(key_columns(keys))
    return out.withColumn("all_known", all_known_expr(keys))


def all_known_expr(keys: Sequence[str] = DEDUP_KEYS) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"key_{k}").isNotNull()
        cond = c if cond is None else cond & c
    return cond


def dedup_cheapest(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    price: str = "price",
    order: str = "listing_id",
    copy_id: str = "listing_id",
    with_stats: bool = False,
    counts: Observation | None = None,
) -> DataFrame:
    """Lowest-priced row per fully known key; every unknown-key row survives.

    ``order`` breaks price ties (any orderable column, such as a struct of
    page positions); ``copy_id`` identifies copies of one row. With
    ``with_stats`` the result carries ``pool`` ('known' or 'unknown') and
    ``group_rows`` (rows that shared the winner's key). Counts
    ``duplicates_removed``.
    """
    payload = [c for c in df.columns if c not in (price, order)]
    keyed = df.withColumns(key_columns(keys))
    known = all_known_expr(keys)
    groups = [F.when(known, F.col(f"key_{k}")).alias(f"g_{k}") for k in keys]
    groups.append(F.when(~known, F.col(copy_id)).alias("g_copy"))
    best = F.min(F.struct(F.col(price).alias(price), F.col(order).alias(order), *payload)).alias("best")
    agg = keyed.groupBy(*groups).agg(best, F.count(F.lit(1)).alias("group_rows"))
    is_known = F.col("g_copy").isNull()
    removed = F.sum(F.when(is_known, F.col("group_rows") - 1).otherwise(0))
    agg = count_along(agg, counts, duplicates_removed=F.coalesce(removed, F.lit(0)))
    copies = F.when(is_known, F.array(F.col("best"))).otherwise(
        F.array_repeat(F.col("best"), F.col("group_rows").cast("int"))
    )
    out = agg.select(
        F.explode(copies).alias("row"),
        F.when(is_known, F.lit("known")).otherwise(F.lit("unknown")).alias("pool"),
        "group_rows",
    )
    cols = [F.col(f"row.{c}").alias(c) for c in df.columns]
    if with_stats:
        cols += [F.col("pool"), F.col("group_rows")]
    return out.select(*cols)


def split_recombine(deduped_with_stats: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """Which kept rows won their key ('known') and which bypassed dedup."""
    return deduped_with_stats.select(id_col, "pool")


def offers_per_configuration(
    df: DataFrame, keys: Sequence[str] = DEDUP_KEYS, price: str = "price", order: str = "listing_id",
    id_col: str = "listing_id", source: str = "source",
) -> DataFrame:
    """Offers, shops and price range per fully known configuration.

    The distinct-shop count uses a set per key, bounded by the number of
    shops, so the aggregate stays partial before the shuffle. Unknown keys
    are dropped after the aggregate, on an aggregated flag, so the key
    expressions are not copied into a filter below the projection.
    """
    keyed = normalise_key(df, keys)
    out = keyed.groupBy(*[f"key_{k}" for k in keys]).agg(
        F.bool_and("all_known").alias("_known"),
        F.count(F.lit(1)).alias("offers"),
        F.size(F.collect_set(F.col(source))).cast("bigint").alias("sites"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.min(F.struct(F.col(price), F.col(order), F.col(id_col).alias("id")))["id"].alias("cheapest_listing_id"),
    )
    return out.where(F.col("_known")).drop("_known")


def merge_cheapest(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str] = DEDUP_KEYS, price: str = "price",
    order: str = "listing_id", id_col: str = "listing_id", known_as: str | None = None,
) -> DataFrame:
    """Upsert a batch into a stored cheapest-offer table.

    Per fully known key a batch row replaces the stored row when its price is
    lower, or equal with a lower order key. Unknown-key rows are inserted
    unless that id is already stored. Merging the same batch again changes
    nothing, and the order of batches does not change the result. Column
    ``known_as``, if named, tells the rows of fully known keys from the others.
    """
    cols = stored.columns
    both = stored.unionByName(batch.select(*cols))
    keyed = both.withColumns(key_columns(keys))
    known = all_known_expr(keys)
    groups = [F.when(known, F.col(f"key_{k}")).alias(f"g_{k}") for k in keys]
    groups.append(F.when(~known, F.col(id_col)).alias("g_copy"))
    payload = [c for c in cols if c not in (price, order)]
    best = F.min(F.struct(F.col(price).alias(price), F.col(order).alias(order), *payload)).alias("best")
    is_known = [F.col("g_copy").isNull().alias(known_as)] if known_as else []
    return keyed.groupBy(*groups).agg(best).select(*[F.col(f"best.{c}").alias(c) for c in cols], *is_known)
