"""Single cleaning stages and summaries, run as jobs over whole tables, against row-by-row versions."""

from __future__ import annotations

import re
from collections import Counter

from offerkit import queries
from offerkit.sources.tables import read_table


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _raw(spark, folder) -> list[dict]:
    return [r.asDict() for r in read_table(spark, folder, "raw_listings").collect()]


def test_fill_not_specified(spark, tables):
    columns = ["processor", "ram", "storage", "gpu", "model_name"]
    want = Counter((r["listing_id"], *("Not Specified" if r[c] is None else r[c] for c in columns)) for r in _raw(spark, tables))
    assert _bag(queries.fill_not_specified(spark, tables)) == want
