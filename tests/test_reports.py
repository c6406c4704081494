"""Reports over the clean table against plain-Python summaries of the row-by-row cleaner."""

from __future__ import annotations

import statistics

from offerkit import queries
from offerkit.operators import reports
from offerkit.plans import cleaning as plan


def test_price_figures_come_from_one_pass(spark, small):
    rows = [("A", 3.0), ("A", 1.0), ("A", None), ("A", 3.0), ("A", 8.0), ("B", 5.0), ("B", 6.0), (None, 9.0), ("C", None)]
    prices = spark.createDataFrame(rows, "source string, price double")
    assert {tuple(r) for r in reports.price_by_source(prices).collect()} == {("A", 5, 1.0, 3.0, 8.0), ("B", 2, 5.0, 5.5, 6.0), ("C", 1, None, None, None)}
    assert tuple(reports.price_snapshot(prices).first()) == (9, 1.0, 9.0, 5.0)
    assert tuple(reports.price_snapshot(prices.limit(0)).first()) == (0, None, None, None)
    for job in (queries.price_snapshot, queries.price_by_source):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation") == 1
