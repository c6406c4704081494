"""Reading the listing tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "crawl_runs", "shop_pages", "card_rows", "raw_listings", "listing_files", "shop_sites", "brand_aliases",
)
# Tables whose rows feed regex or parsing work and grow with the data.
ROW_TABLES = frozenset({"shop_pages", "card_rows", "raw_listings", "listing_files"})


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; filters and projections push into the scan.

    A table stored as fewer splits than the cluster has cores (a small file
    with a single row group) is spread round-robin over the cores, since the
    row stages are regex-heavy. Large tables already scan as many splits and
    are left alone, so no extra shuffle appears at scale. Small fixed lookups
    (shops, brand aliases) and the run table are never spread.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread is None:
        spread = name in ROW_TABLES
    return spread_small(df) if spread else df


def spread_small(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame with fewer partitions than the default parallelism."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
