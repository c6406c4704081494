"""Data-quality and summary reports as small result DataFrames.

Every report is one aggregate (partial before the shuffle) over the table it
describes; small grouped results are then ranked or pivoted. No report
collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerkit.functions.numbers import pct_1, utc_date
from offerkit.operators.cleaning import NOT_SPECIFIED
from offerkit.operators.dedup import norm_key

FILL_RATE_COLUMNS = ["price", "screen_size", "processor", "ram", "storage", "gpu", "rating", "reviews_count"]


def audit_shape(raw: DataFrame) -> DataFrame:
    """Row count (copies included) and column count."""
    return raw.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(raw.columns)).cast("int"))


def _missing_wide(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns],
    )


def audit_missing(raw: DataFrame) -> DataFrame:
    """NULL count and share per column, complete columns omitted."""
    long = _missing_wide(raw).unpivot(["_rows"], raw.columns, "column_name", "missing")
    return long.where(F.col("missing") > 0).select(
        "column_name", F.col("missing").cast("bigint").alias("missing"), pct_1(F.col("missing"), F.col("_rows")).alias("pct")
    )


def audit_raw_listings(raw: DataFrame, source: str = "source") -> DataFrame:
    """Rows, columns, rows per source and missing values per column."""
    wide = _missing_wide(raw)
    shape = wide.select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("metric"), F.col("_rows").alias("value")),
            F.struct(F.lit("columns").alias("metric"), F.lit(len(raw.columns)).cast("bigint").alias("value")),
        )).alias("m")
    ).select("m.metric", "m.value", F.lit(None).cast("double").alias("pct"))
    missing = (
        wide.unpivot(["_rows"], raw.columns, "col", "value")
        .where(F.col("value") > 0)
        .select(F.concat(F.lit("missing:"), F.col("col")).alias("metric"), F.col("value").cast("bigint"),
                pct_1(F.col("value"), F.col("_rows")).alias("pct"))
    )
    per_source = raw.groupBy(source).agg(F.count(F.lit(1)).alias("value"))
    total = F.sum("value").over(Window.partitionBy(F.lit(1)))
    sources = (
        per_source.withColumn("_rows", total)
        .where(F.col(source).isNotNull())
        .select(F.concat(F.lit("source:"), F.col(source)).alias("metric"), F.col("value").cast("bigint"),
                pct_1(F.col("value"), F.col("_rows")).alias("pct"))
    )
    return shape.unionByName(sources).unionByName(missing)


def source_counts(raw: DataFrame, clean: DataFrame, source: str = "source") -> DataFrame:
    """Rows per non-NULL source before and after cleaning, ranked per stage."""
    def per(df: DataFrame, stage: str) -> DataFrame:
        return df.where(F.col(source).isNotNull()).groupBy(source).agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "stage", F.lit(stage))
    both = per(raw, "raw").unionByName(per(clean, "clean"))
    rank = F.row_number().over(Window.partitionBy("stage").orderBy(F.desc("rows"), F.asc(source)))
    return both.select("stage", source, "rows", rank.cast("int").alias("rank"))


def family_counts(standardised: DataFrame) -> DataFrame:
    """Rows per processor and GPU family label, with distinct labels per kind.

    One pass: each row contributes its two labels to a single aggregate.
    NULL labels leave after the aggregate (through the count) so the label
    expressions are not copied into a filter below the projection.
    """
    pairs = F.explode(F.array(
        F.struct(F.lit("processor").alias("kind"), F.col("processor").alias("family")),
        F.struct(F.lit("gpu").alias("kind"), F.col("gpu").alias("family")),
    )).alias("p")
    counted = standardised.select(pairs).groupBy("p.kind", "p.family").agg(F.count(F.lit(1)).alias("_n"))
    rows = F.when(F.col("family").isNotNull(), F.col("_n"))
    both = counted.where(rows.isNotNull()).select("kind", "family", rows.alias("rows"))
    families = F.count(F.lit(1)).over(Window.partitionBy("kind"))
    return both.select("kind", "family", "rows", families.alias("families"))


def top_families(counts: DataFrame, processor_k: int = 12, gpu_k: int = 10) -> DataFrame:
    """Top processor and GPU families; processor rows tell how many more exist."""
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("rows"), F.asc("family")))
    ranked = counts.withColumn("rank", rank.cast("int"))
    keep = ((F.col("kind") == "processor") & (F.col("rank") <= processor_k)) | (
        (F.col("kind") == "gpu") & (F.col("rank") <= gpu_k))
    more = F.when(F.col("kind") == "processor", F.greatest(F.col("families") - processor_k, F.lit(0)))
    return ranked.where(keep).select("kind", "rank", "family", "rows", more.cast("bigint").alias("more_families"))


def fill_rate_counts(clean: DataFrame, cols: Sequence[str] = FILL_RATE_COLUMNS) -> DataFrame:
    """Filled count per column: text unless 'Not Specified', numbers unless NULL."""
    present = [c for c in cols if c in clean.columns]
    exprs = []
    for c in present:
        text = dict(clean.dtypes)[c] == "string"
        filled = (F.col(c) != NOT_SPECIFIED) if text else F.col(c).isNotNull()
        exprs.append(F.count_if(F.coalesce(filled, F.lit(not text))).alias(c) if text else F.count_if(filled).alias(c))
    wide = clean.agg(F.count(F.lit(1)).alias("total"), *exprs)
    return wide.unpivot(["total"], present, "column_name", "filled")


def fill_rates(clean: DataFrame) -> DataFrame:
    long = fill_rate_counts(clean)
    return long.select("column_name", F.col("filled").cast("bigint"), F.col("total").cast("bigint"),
                       pct_1(F.col("filled"), F.col("total")).alias("pct"))


def _two_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """rows_before and rows_after in one row, combined without a join."""
    b = before.agg(F.count(F.lit(1)).alias("n")).select(F.col("n").alias("rows_before"), F.lit(0).cast("bigint").alias("rows_after"))
    a = after.agg(F.count(F.lit(1)).alias("n")).select(F.lit(0).cast("bigint").alias("rows_before"), F.col("n").alias("rows_after"))
    return b.unionByName(a).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))


def reduction_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows removed and the percentage."""
    c = _two_counts(raw, clean)
    removed = F.col("rows_before") - F.col("rows_after")
    return c.select(
        F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"), removed.cast("bigint").alias("rows_removed"),
        pct_1(removed, F.col("rows_before")).alias("reduction_pct"),
    )


def cleaning_summary(raw: DataFrame, clean: DataFrame, source: str = "source") -> DataFrame:
    """Final report: reduction, fill rates and rows per source of the clean table."""
    red = reduction_summary(raw, clean)
    head = red.select(F.explode(F.array(
        F.struct(F.lit("rows_before").alias("metric"), F.col("rows_before").alias("value"), F.lit(None).cast("double").alias("pct")),
        F.struct(F.lit("rows_after").alias("metric"), F.col("rows_after").alias("value"), F.lit(None).cast("double").alias("pct")),
        F.struct(F.lit("rows_removed").alias("metric"), F.col("rows_removed").alias("value"), F.lit(None).cast("double").alias("pct")),
        F.struct(F.lit("reduction_pct").alias("metric"), F.lit(None).cast("bigint").alias("value"), F.col("reduction_pct").alias("pct")),
    )).alias("m")).select("m.*")
    fills = fill_rate_counts(clean).select(
        F.concat(F.lit("fill_"), F.col("column_name")).alias("metric"), F.col("filled").cast("bigint").alias("value"),
        pct_1(F.col("filled"), F.col("total")).alias("pct"))
    per_source = clean.groupBy(source).agg(F.count(F.lit(1)).alias("value"))
    total = F.sum("value").over(Window.partitionBy(F.lit(1)))
    sources = per_source.withColumn("_t", total).where(F.col(source).isNotNull()).select(
        F.concat(F.lit("source_"), F.col(source)).alias("metric"), F.col("value").cast("bigint"),
        pct_1(F.col("value"), F.col("_t")).alias("pct"))
    return head.unionByName(fills).unionByName(sources)


def _price_levels(clean: DataFrame, price: str, groups: list[str]) -> DataFrame:
    """Listings, lowest, median and highest price per group, all from one count of listings per price.

    NULL prices count as listings but not in the prices.
    """
    counts = clean.groupBy(*groups, F.col(price).alias("_price")).agg(F.count(F.lit(1)).alias("_n"))
    priced = F.when(F.col("_price").isNotNull(), F.col("_n")).otherwise(0)
    every = Window.partitionBy(*(groups or [F.lit(0)]))
    up_to = every.orderBy("_price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"_priced": priced, "_last": F.sum(priced).over(up_to), "_all": F.sum(priced).over(every)})

    def holds(rank: Column) -> Column:
        return (F.col("_last") >= rank) & (F.col("_last") - F.col("_priced") < rank)

    middle = holds(F.floor((F.col("_all") + 1) / 2)) | holds(F.floor(F.col("_all") / 2) + 1)
    return ranked.groupBy(*groups).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("listings"), F.min("_price").alias("min_price"),
        F.avg(F.when(middle, F.col("_price"))).alias("median_price"), F.max("_price").alias("max_price"))


def price_snapshot(clean: DataFrame, price: str = "price") -> DataFrame:
    """Listing count, lowest, highest and exact median price."""
    return _price_levels(clean, price, []).select("listings", "min_price", "max_price", "median_price")


def price_by_source(clean: DataFrame, price: str = "price", source: str = "source") -> DataFrame:
    """Listings, lowest, median and highest price per non-NULL source."""
    return _price_levels(clean.where(F.col(source).isNotNull()), price, [source])


def top_brands(clean: DataFrame, k: int = 6, brand: str = "brand") -> DataFrame:
    """The k brands with most listings, ties by name; a distributed top-k."""
    counts = clean.where(F.col(brand).isNotNull()).groupBy(brand).agg(F.count(F.lit(1)).alias("listings"))
    top = counts.orderBy(F.desc("listings"), F.asc(brand)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("listings"), F.asc(brand)))
    return top.select(rank.cast("int").alias("rank"), brand, "listings")


def top_brands_by_source(clean: DataFrame, k: int = 5, brand: str = "brand", source: str = "source") -> DataFrame:
    """Per shop, the k brands with most clean listings (ties by name).

    ``row_number() <= k`` per shop is split by Spark into a partial group
    limit before the shuffle, so a dominant shop does not gather its rows.
    """
    counts = clean.where(F.col(brand).isNotNull() & F.col(source).isNotNull()).groupBy(source, brand).agg(
        F.count(F.lit(1)).alias("listings"))
    rank = F.row_number().over(Window.partitionBy(source).orderBy(F.desc("listings"), F.asc(brand)))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(source, "rank", brand, "listings")


def price_history(staged: DataFrame, scraped: str = "scraped_at") -> DataFrame:
    """Lowest price and offers per fully known configuration and UTC day.

    ``staged`` holds cleaned rows with ``key_*`` columns and ``all_known``;
    unknown keys leave through an aggregated flag so the key expressions are
    not repeated in a pushed-down filter.
    """
    keys = ["key_brand", "key_processor", "key_ram", "key_storage"]
    out = staged.groupBy(*keys, utc_date(scraped).alias("day")).agg(
        F.bool_and("all_known").alias("_known"),
        F.min("price").alias("min_price"),
        F.count(F.lit(1)).alias("offers"),
    )
    return out.where(F.col("_known")).drop("_known")


def shared_titles(raw: DataFrame, name: str = "name", source: str = "source") -> DataFrame:
    """Titles (trimmed, lower-cased, single-spaced) offered by more than one shop."""
    t = raw.select(norm_key(F.col(name)).alias("title"), F.col(source))
    out = t.groupBy("title").agg(
        F.size(F.collect_set(source)).cast("bigint").alias("shops"), F.count(F.lit(1)).alias("listings"))
    return out.where((F.col("shops") > 1) & F.col("title").isNotNull())


def repair_log(staged: DataFrame, source: str = "source", action: str = "action") -> DataFrame:
    """Rows per (source, repair action)."""
    return staged.groupBy(source, action).agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_titles(raw: DataFrame, name: str = "name", source: str = "source", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per source (HyperLogLog++) and exact rows."""
    return raw.where(F.col(source).isNotNull()).groupBy(source).agg(
        F.approx_count_distinct(name, rsd).cast("double").alias("titles"), F.count(F.lit(1)).alias("rows"))


def approx_price_quantiles(
    clean: DataFrame, qs: Sequence[float] = (0.25, 0.5, 0.75, 0.9), price: str = "price", source: str = "source",
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate price quantiles per source (rank error about 1/accuracy)."""
    agg = clean.where(F.col(source).isNotNull()).groupBy(source).agg(
        F.percentile_approx(price, list(qs), accuracy).alias("_p"), F.count(F.lit(1)).alias("listings"))
    return agg.select(source, F.posexplode("_p").alias("_i", "price"), "listings").select(
        source, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "price", "listings")
