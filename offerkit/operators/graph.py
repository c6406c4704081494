"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerkit.session import scratch_path


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """(id, root) of every id in ``links`` (a, b), where root is the lowest id it is linked with over any number of steps.

    Every id takes over the lowest root of its neighbours, then that root's own
    root, until nothing changes. Each round's table is stored, so a lost
    executor costs only its own tasks.
    """
    ends = _stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = _stored(ends.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("root")))
    while True:
        lower = ends.join(roots.toDF("b", "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("lower"))
        taken = _stored(roots.join(lower, "id").select("id", F.col("root").alias("old"), F.least("root", "lower").alias("root")))
        after = _stored(taken.join(taken.select(F.col("id").alias("root"), F.col("root").alias("next")), "root").select("id", "old", F.col("next").alias("root")))
        roots = after.select("id", "root")
        if after.where("root <> old").isEmpty():
            return roots
