"""Row numbers and medians over tables of several partitions."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from offerkit.operators.ordering import exact_median, with_global_position


def test_positions_are_gapless_with_wide_rows(spark):
    n = 1_000_000
    wide = [F.repeat(F.sha2(F.concat(F.col("id").cast("string"), F.lit(k)), 256), 2).alias(f"text_{k}") for k in range(3)]
    rows = spark.range(n, numPartitions=16).select(F.xxhash64("id").alias("key"), "id", *wide)
    out = with_global_position(rows, ["key", "id"], "pos")
    # All columns take part; a bare count would leave them out and hide lost rows.
    got = out.agg(F.count("text_2"), F.countDistinct("pos"), F.min("pos"), F.max("pos"), F.sum(F.length("text_0") + F.length("text_1"))).first()
    assert tuple(got) == (n, n, 1, n, n * 256)
    first = [r.id for r in out.orderBy("pos").limit(50).collect()]
    assert first == [r.id for r in rows.select("key", "id").orderBy("key", "id").limit(50).collect()]


def test_median(spark):
    values = {"a": [3.0, 1.0, 2.0, 2.0], "b": [5.0], "c": [1.0, 4.0]}
    rows = spark.createDataFrame([(g, v) for g, x in values.items() for v in [*x, None]], "g string, v double")
    assert {r.g: r.median for r in exact_median(rows, "v", "g").collect()} == {g: statistics.median(x) for g, x in values.items()}
    assert exact_median(rows, "v").first()[0] == statistics.median(sum(values.values(), []))
