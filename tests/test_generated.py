"""Generated titles and a stream restarted part-way, checked against plain versions."""

from __future__ import annotations

import math
import os
import subprocess
from collections import Counter
from hypothesis import strategies as st
from pyspark.sql import functions as F
from offerkit.plans import cleaning as plan
from offerkit.sources.tables import read_table
from offerkit.streaming import jobs

# Fragments that reach the title rules, plus awkward characters: Arabic-Indic
# digits, a non-breaking space, curly quotes, an en dash and Arabic letters.
TOKENS = [
    "Lenovo", "HP", "Intel", "Core", "i5", "i7-1235U", "Ultra", "7", "155H", "AMD", "Ryzen", "AI", "MAX+", "395",
    "Apple", "M4", "Pro", "Snapdragon", "X", "Elite", "N100", "A6-9220", "Celeron", "N4020", "RTX", "4060", "GTX1650",
    "GeForce", "NVIDIA", "MX550", "Radeon", "RX", "6500M", "Graphics", "780M", "Arc", "Iris", "Xe", "Plus", "UHD", "HD",
    "16GB", "16", "GB", "RAM", "DDR5", "LPDDR5X", "8G", "512GB", "SSD", "1TB", "NVMe", "HDD", "PCIe", "15.6\"", "14”",
    "13-inch", "15.6-Inch", "17.3", "inches", ",", "-", "/", "|", "(", ")", " ", "–", "١٦", "٤", "لابتوب", "  ", "\t",
]
titles = st.lists(st.lists(st.sampled_from(TOKENS), min_size=0, max_size=14).map(" ".join), min_size=50, max_size=120)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=1e-9)
    return a == b


def test_stream_restart_with_new_files(spark, small):
    raw = read_table(spark, small, "raw_listings")
    folder = subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()
    src, state = os.path.join(folder, "in"), os.path.join(folder, "state")
    part = F.col("listing_id") % 3
    raw.where(part == 0).write.parquet(os.path.join(src, "a"))
    # first run sees only part of the table, then stops
    first = jobs.clean_listings_stream(spark, os.path.join(src, "*"), state)
    assert first.count() > 0
    raw.where(part != 0).write.parquet(os.path.join(src, "b"))
    # restart from the same checkpoint: only the new files are read
    final = jobs.clean_listings_stream(spark, os.path.join(src, "*"), state)
    want = plan.clean_listings(raw)
    assert Counter(map(tuple, final.collect())) == Counter(map(tuple, want.select(*final.columns).collect()))


def test_card_stream_in_two_parts(spark, tables):
    cards = read_table(spark, tables, "card_rows")
    runs = read_table(spark, tables, "crawl_runs")
    folder = subprocess.run(["mktemp", "-d", "/tmp/run-XXXXXX"], capture_output=True, text=True, check=True).stdout.strip()
    src, state = os.path.join(folder, "in"), os.path.join(folder, "state")
    early = F.col("card_id") % 2 == 0
    cards.where(early).write.parquet(os.path.join(src, "a"))
    jobs.ingest_cards_stream(spark, os.path.join(src, "*"), runs, state)
    cards.where(~early).write.parquet(os.path.join(src, "b"))
    final = jobs.ingest_cards_stream(spark, os.path.join(src, "*"), runs, state)
    from offerkit.plans import ingest
    from offerkit.operators import crawl

    want = ingest.listings_from_cards(cards, runs).select("card_id", *crawl.RAW_COLUMNS)
    assert Counter(map(tuple, final.collect())) == Counter(map(tuple, want.select(*final.columns).collect()))
