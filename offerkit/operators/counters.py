"""Counters that a stage fills while its table is computed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def count_along(df: DataFrame, counts: Observation | None, **totals: Column) -> DataFrame:
    """The same rows; ``counts.get`` holds the named totals once an action has run.

    The totals are aggregates over the rows that pass here, so they need no
    pass of their own. Without ``counts`` nothing is added to the plan.
    """
    return df if counts is None else df.observe(counts, *[c.alias(name) for name, c in totals.items()])
