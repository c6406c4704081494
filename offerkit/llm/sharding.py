"""Assignment of records to weighted shards by rendezvous hashing.

Every shard bids for every record with a hash of the record's key and the
shard's number, scaled by the shard's weight; the best bid wins. A new shard
takes only the records for which it bids best, and no other record moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups of records numbered side by side within each shard.
LANES = 256


def choose_shard(key: str, weights: list[float]) -> Column:
    """Number of the winning shard; a null key counts as one key of its own."""
    bids = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        # 52 bits of the hash, as a number strictly between 0 and 1.
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.col(key)), 12) + F.lit(0.5)) / float(1 << 52)
        bids.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("bid"), F.lit(shard).alias("shard")))
    if not bids:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_min(F.array(*bids))["shard"]


def assign_shards(docs: DataFrame, weights: list[float], key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless number from 0 within its shard.

    Slots follow lanes of keys, so a shard is numbered by many tasks. Repeated
    rows stay together in a shard and get slots of their own.
    """
    dealt = docs.withColumns({"shard": choose_shard(key, weights), "_lane": F.pmod(F.xxhash64(key, F.lit("lane")), F.lit(LANES))})
    sizes = dealt.groupBy("shard", "_lane").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    # At most LANES rows for each shard.
    bases = sizes.select("shard", "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    number = F.row_number().over(Window.partitionBy("shard", "_lane").orderBy(key)) - 1
    return (
        dealt.withColumn("_number", number).join(F.broadcast(bases), ["shard", "_lane"])
        .withColumn("slot", F.col("_base") + F.col("_number")).drop("_lane", "_base", "_number")
    )


def write_shards(docs: DataFrame, path: str, weights: list[float], key: str = "doc_id") -> None:
    """Write each shard to a folder of its own (``shard=N``), in slot order within each file."""
    placed = assign_shards(docs, weights, key)
    placed.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_plan(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Size, checksum and place of every document over equal shards, and its place if one more shard joined.

    A null text has size 8 and no checksum.
    """
    narrow = docs.select(
        F.col("doc_id").cast("long"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(narrow, [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"),
        choose_shard("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )
