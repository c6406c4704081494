"""Global row numbering and order statistics without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned, sorted in parallel and stored with their
partition and their place in it. Positions follow from that stored table: its
partitions' sizes (one row per partition) become offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerkit.session import scratch_path


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1..n in the given order, which should end in a unique column.

    The sort runs once: a second run could cut the partitions elsewhere, and
    then sizes and places would not fit together.
    """
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = df.orderBy(*order).withColumns({"_part": F.spark_partition_id(), "_local": local})
    path = scratch_path(df.sparkSession, "ordered")
    placed.write.parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_part", "_local", "_offset")


def exact_median(df: DataFrame, value: str, group: str | None = None, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (or overall), NULLs ignored.

    The middle value, or the mean of the two middle values for an even count.
    Rows are first counted per value, so only distinct values are ordered.
    """
    key = group or "_all"
    rows = df.where(F.col(value).isNotNull()).select((F.col(group) if group else F.lit(0)).alias(key), value)
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"_last": up_to, "_total": F.sum("_n").over(Window.partitionBy(key))})

    def holds(rank: Column) -> Column:
        return (F.col("_last") >= rank) & (F.col("_last") - F.col("_n") < rank)

    middle = ranked.where(holds(F.floor((F.col("_total") + 1) / 2)) | holds(F.floor(F.col("_total") / 2) + 1))
    out = middle.groupBy(key).agg(F.avg(value).alias(name))
    return out if group else out.drop(key)
