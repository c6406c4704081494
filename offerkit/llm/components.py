"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (columns a, b): root is the smallest id reachable.

    Each round passes the smallest root on along the links and then follows
    roots to their own roots, so chains shorten geometrically. A hub's links
    are reduced before they are shuffled.
    """
    both = stored(links.where("a <> b").selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))").distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("root")), "roots")
    while True:
        near = both.join(roots.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        step = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        step = stored(step, "roots")
        jump = step.select(F.col("id").alias("root"), F.col("root").alias("far"))
        after = stored(step.join(jump, "root").select("id", "old", F.col("far").alias("root")), "roots")
        roots = after.select("id", "root")
        if after.where("old <> root").isEmpty():
            return roots
