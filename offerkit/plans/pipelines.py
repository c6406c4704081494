"""End-to-end jobs: page ingest plus cleaning, CSV runs, quarantine and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from offerkit.functions.numbers import utc_date
from offerkit.operators import brands, cleaning, crawl, dedup, reports
from offerkit.plans import cleaning as plan
from offerkit.plans import ingest
from offerkit.sources import csv_files

#: Tasks over which the rows of one configuration are spread when they meet its winner.
SALTS = 16


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """The clean table as one CSV file with a byte-order mark and header."""
    csv_files.write_single_csv(clean, cleaning.FINAL_COLUMNS, path)


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and read it back.

    Later steps read the stored rows instead of recomputing them, and the
    stored table survives lost executors. An existing path is an error, never
    replaced.
    """
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_and_report(raw: DataFrame, out_dir: str) -> DataFrame:
    """The cleaner run with its reports: audit, per-stage counts, table, summary.

    Writes under ``out_dir``: ``audit`` (raw table before cleaning),
    ``staged`` (every raw row after the row stages, with stage flags),
    ``stage_metrics`` (rows dropped and values repaired per stage),
    ``clean_listings`` and ``summary``; returns the stored clean table. The
    row stages run once: counters and the table both read the stored stage.
    """
    reports.audit_raw_listings(raw).write.parquet(f"{out_dir}/audit")
    frame = store(plan.cleaning_frame(raw), f"{out_dir}/staged")
    plan.stage_metrics_from_frame(frame).write.parquet(f"{out_dir}/stage_metrics")
    clean = store(plan.clean_from_frame(frame), f"{out_dir}/clean_listings")
    reports.cleaning_summary(raw, clean).write.parquet(f"{out_dir}/summary")
    return clean


def write_merged_csv(merged: DataFrame, sites: DataFrame, path: str) -> DataFrame:
    """Write the merged raw listings as the one CSV file the cleaner starts from; report listings per shop and in total.

    The file has the raw columns in merge order. Shops without listings are
    reported with 0.
    """
    csv_files.write_single_csv(merged, crawl.RAW_COLUMNS, path, order=["merge_pos"])
    counts = merged.groupBy("source").agg(F.count(F.lit(1)).alias("products"))
    total = F.sum("products").over(Window.partitionBy(F.lit(1)))  # one row per shop
    return sites.select("source").join(counts, "source", "left").select("source", F.coalesce("products", F.lit(0)).alias("products")).select(
        "source", "products", total.alias("total_products"))


def ingest_and_clean_tables(
    pages: DataFrame, runs: DataFrame, sites: DataFrame, aliases: DataFrame, out_dir: str
) -> DataFrame:
    """Stored pages to the clean table, brand and model read from titles.

    Writes the raw listing table and the clean table (Parquet) and a summary
    report under ``out_dir``; returns the clean rows with the card position
    (crawl, page, position) that identifies each of them. Equal prices go to
    the listing first in merge order (shop, crawl, page, position).
    """
    raw = ingest.ingest_listings(pages, runs)
    raw = raw.withColumns({"brand": F.lit(None).cast("string"), "model_name": F.lit(None).cast("string")})
    # The model first: it follows the alias in the title as long as no brand is stored.
    raw = brands.derive_model_name(raw, aliases)
    raw = brands.derive_brand(raw, aliases).drop("derived")
    raw = cleaning.parse_review_count(raw)
    s = F.broadcast(sites.select("source", "site_order"))
    raw = raw.join(s, "source", "left").withColumn(
        "listing_key", F.struct(F.coalesce("site_order", F.lit(1 << 30)).alias("s"), "crawl_id", "page_no", "card_pos"))
    raw.drop("site_order").write.parquet(f"{out_dir}/raw_listings")
    stored = raw.sparkSession.read.parquet(f"{out_dir}/raw_listings")
    clean = plan.clean_listings(stored, order="listing_key", copy_id="listing_key", keep=("listing_key",))
    clean = clean.select(
        F.col("listing_key.crawl_id").alias("crawl_id"), F.col("listing_key.page_no").alias("page_no"),
        F.col("listing_key.card_pos").alias("card_pos"), *cleaning.FINAL_COLUMNS)
    clean.write.parquet(f"{out_dir}/clean_listings")
    result = raw.sparkSession.read.parquet(f"{out_dir}/clean_listings")
    reports.cleaning_summary(stored, result).write.parquet(f"{out_dir}/summary")
    return result


def run_cleaning_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Clean every stored CSV export and write one CSV with a byte-order mark.

    Listing ids follow (file, line) order. Writes ``clean_listings.csv`` and
    the summary report under ``out_dir``; returns the clean rows.
    """
    rows = csv_files.read_listings_csv(files)
    rows = rows.withColumn("listing_key", F.struct("file_id", "line_no"))
    raw = rows.drop("file_id", "line_no")
    raw = raw.checkpoint(eager=True)
    clean = plan.clean_listings(raw, order="listing_key", copy_id="listing_key", keep=())
    clean = clean.checkpoint(eager=True)
    write_clean_csv(clean, f"{out_dir}/clean_listings.csv")
    reports.cleaning_summary(raw, clean).write.parquet(f"{out_dir}/summary")
    return clean


def rejected_listings_of(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaner removes, with its reason.

    Duplicates carry the listing kept for their key. Rows are first counted
    per (key, listing) - copies travel as one row with a count - and the
    winners are aggregated from the same expressions. A configuration may hold a
    large share of all rows, so its rows meet copies of its winner in SALTS tasks.
    """
    s = plan.cleaning_frame(raw)
    dropped = s.where(~F.col("reached")).select(
        "listing_id",
        F.when(~F.col("kept_names"), F.lit("missing_name_or_price")).otherwise(F.lit("bad_price")).alias("reason"),
        F.lit(None).cast("bigint").alias("kept_listing_id"))
    staged = dedup.normalise_key(plan.fill_sentinels(s.where(F.col("reached"))))
    key = F.struct("key_brand", "key_processor", "key_ram", "key_storage").alias("key")
    # The join key is a struct (never NULL) and unknown keys leave through an
    # aggregated flag: no NULL filter is inferred on the derived keys and
    # pushed below the aggregate, which would repeat the title rules.
    per_id = staged.groupBy(key, "listing_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("price"), F.bool_and("all_known").alias("known"))
    per_id = per_id.where(F.col("known"))
    winners = per_id.groupBy("key").agg(F.min(F.struct("price", "listing_id"))["listing_id"].alias("kept_listing_id"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    salted = per_id.withColumn("salt", F.pmod(F.xxhash64("listing_id"), F.lit(SALTS)).cast("int"))
    j = salted.join(winners.withColumn("salt", salts), ["key", "salt"])
    losers = F.when(F.col("listing_id") == F.col("kept_listing_id"), F.col("n") - 1).otherwise(F.col("n"))
    dups = j.where(losers > 0).select(
        "listing_id", "kept_listing_id", F.explode(F.array_repeat(F.lit(1), losers.cast("int"))).alias("_x")
    ).select("listing_id", F.lit("duplicate").alias("reason"), "kept_listing_id")
    return dropped.unionByName(dups)


def upsert_by_day(raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge each UTC day of listings, in date order, into a stored cheapest-offer table.

    The priced rows are stored once, partitioned by day, so each batch reads
    only its own partition. Every merge writes a new table version, computed
    only from the previous version and its day, so re-running a batch gives the
    same version and changes nothing. A version holds the cheapest offers of all
    known configurations so far and, apart from them, the day's rows with an
    unknown key. Those stay where they were inserted and are never copied to
    later versions; an id that came on several days is settled when they are read.
    """
    spark = raw.sparkSession
    cols = ["listing_id", "source", "brand", "processor", "ram", "storage", "price"]
    priced = cleaning.clean_price(raw.select(*cols, utc_date("scraped_at").alias("day")))
    priced.hint("rebalance", "day").write.partitionBy("day").parquet(f"{table_dir}/batches")
    batches = spark.read.parquet(f"{table_dir}/batches")
    days = sorted(r["day"] for r in batches.select("day").distinct().collect())
    schema = priced.drop("day").schema
    versions = f"{table_dir}/versions"
    cheapest = spark.createDataFrame([], schema)
    if not days:
        return cheapest
    layout = StructType([*schema, StructField("known", BooleanType())])
    for i, day in enumerate(days):
        batch = spark.read.schema(schema).parquet(f"{table_dir}/batches/day={day.isoformat()}")
        merged = dedup.merge_cheapest(cheapest, batch, known_as="known")
        merged.write.partitionBy("known").parquet(f"{versions}/version={i}")
        cheapest = spark.read.schema(layout).parquet(f"{versions}/version={i}").where("known").drop("known")
    inserted = spark.read.schema(layout).parquet(versions).where("NOT known")
    row = F.min(F.struct("price", *[c for c in cols if c != "price"])).alias("row")
    return cheapest.unionByName(inserted.groupBy("listing_id").agg(row).select(*[f"row.{c}" for c in cols]))
