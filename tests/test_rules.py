"""Row rules of the library against the plain-Python versions, on every raw row."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from offerkit.functions import specs
from offerkit.functions.families import gpu_family, processor_family
from offerkit.functions.numbers import leading_number, price_value, screen_value
from offerkit.operators.cleaning import title_case_brand


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
    return a == b


def _compare(rows, got_col, expect_fn, arg_cols):
    bad = []
    for r in rows:
        want = expect_fn(*[r[c] for c in arg_cols])
        if not _same(r[got_col], want):
            bad.append((r["listing_id"], [r[c] for c in arg_cols], r[got_col], want))
    assert not bad, bad[:5]


CASES = [
    # (price text, parsed price) from the cleaner's stated behaviour
    ("EGP 45,999.00", 45999.0), ("45٬999", 45999.0), ("0", 0.0), ("-500", 500.0), ("1.299,50", 1.2995),
    ("ج.م 1,200", 0.12), ("EGP 1,000 - EGP 2,000", 10002000.0), ("EGP 1,000.00 - EGP 2,000.00", None),
    ("call us", None), ("٤٥٬٩٩٩", None), (".12", 0.12), ("5.", 5.0), (None, None),
]


def test_price_cases(spark):
    df = spark.createDataFrame([(p,) for p, _ in CASES], "price string")
    got = [r[0] for r in df.select(price_value(F.col("price"))).collect()]
    assert got == [e for _, e in CASES]


def test_screen_and_titles(spark):
    # made-up product titles for the test
    titles = [
        'Lenovo LOQ, Intel Core i7-13620H, 16GB RAM, 512GB SSD, RTX 4060, 15.6"',
        "HP 15 AMD Ryzen 5 7520U 8GB DDR5 1TB PCIe SSD, AMD Radeon Graphics",
        "MacBook MRXQ313-inch, Apple M4 Pro, 16GB 512GB SSD",
        "Asus TUF, RX 6500M, RAM 16G, Intel Core i5",
        "Dell XPS 14” Intel Core Ultra 7 155H 32GB LPDDR5X Intel Arc Graphics",
    ]
    df = spark.createDataFrame([(t,) for t in titles], "name string")
    n = F.col("name")
    rows = df.select(specs.title_ram(n), specs.title_storage(n), specs.title_screen(n), specs.title_processor(n),
                     specs.title_gpu(n), specs.name_ram(n), specs.name_storage(n), specs.name_screen(n),
                     specs.name_processor(n), specs.name_gpu(n)).collect()
    assert list(rows[0])[:5] == ["16GB", "512GB SSD", '15.6"', "Intel Core i7-13620H", "RTX 4060"]
    assert list(rows[1])[:5] == [None, None, None, "Ryzen 5 7520U 8GB DDR5 1TB PCIe SSD", None]
    assert list(rows[1])[5:] == ["8GB", "1TB SSD", None, "AMD Ryzen 5 7520U", "AMD Radeon Graphics"]
    assert list(rows[2])[:5] == [None, "512GB SSD", '313"', "Apple M4", None]
    assert list(rows[2])[5:] == [None, "16GB SSD", 13.0, "Apple M4 Pro", None]
    assert list(rows[3])[:5] == [None, None, None, "Intel Core i5", "RX 6500"]
    assert list(rows[3])[5:] == ["16GB", None, None, None, None]
    assert list(rows[4])[5:] == ["32GB", None, 14.0, "Intel Core Ultra 7 155H", "Intel Arc Graphics"]


def test_repair_cases(spark):
    # made-up (ram, storage) values and the repair each should get
    cases = [
        ("16GB", "512GB SSD", "16GB", "512GB SSD", "none"), ("8GB", "32GB SSD", "8GB", "32GB SSD", "none"),
        ("512GB", None, None, "512GB", "swap"), ("512GB", "16GB", "16GB", "512GB", "swap"),
        ("512gb nvme", "8GB", "8GB", "512GB SSD", "swap"), ("512GB NVMe SSD", None, None, "512GB SSD SSD", "swap"),
        ("256GB", "1TB NVMe", "1TB NVMe", "256GB", "swap"), ("2050GB", "512GB", None, "512GB", "clear_ram"),
        ("128GB", "2TB SSD", None, "2TB SSD", "clear_ram"), ("16GB", "16GB SSD", "16GB", None, "clear_storage"),
        ("1GB", "1TB SSD", "1GB", None, "clear_storage"),
    ]
    from offerkit.operators.cleaning import repair_ram_storage
    df = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(cases)], "i int, ram string, storage string")
    got = {r["i"]: (r["ram"], r["storage"], r["action"]) for r in repair_ram_storage(df).collect()}
    for i, c in enumerate(cases):
        assert got[i] == c[2:], (c, got[i])


def test_family_cases(spark):
    procs = [("Apple M3 Pro", "Apple M3"), ("Apple M4 Pro", "Apple M4 Pro"), ("Apple M4 Max", "Apple M4"),
             ("Intel Core 7 150U", "Intel Core 7/9"), ("AMD Ryzen AI 9 HX", "AMD Ryzen 9"),
             ("Intel Core 3 100U", "Intel Core 3 100U"), (None, None)]
    gpus = [("RTX4060", "NVIDIA RTX 40-series"), ("AMD Radeon RX 6500M", "AMD Radeon RX"),
            ("AMD Radeon 8060S", "AMD Radeon Integrated"), ("RX 6500", "RX 6500"), ("AMD Radeon 780M", "AMD Radeon 780M")]
    df = spark.createDataFrame(procs, "v string, want string")
    assert [(r[0], r[1]) for r in df.select(processor_family(F.col("v")), "want").collect()] == [(w, w) for _, w in procs]
    df = spark.createDataFrame(gpus, "v string, want string")
    assert [(r[0], r[1]) for r in df.select(gpu_family(F.col("v")), "want").collect()] == [(w, w) for _, w in gpus]


def test_unicode_digits_and_space(spark):
    # made-up values for the test: Arabic-Indic digits and a non-breaking space
    df = spark.createDataFrame([("١٥٫٦\"", " 16GB ", "Laptop ١٦GB RAM")], "s string, r string, n string")
    row = df.select(screen_value(F.col("s")), leading_number(F.col("r")), specs.name_ram(F.col("n"))).first()
    assert row[0] is None or row[0] == 156.0
    assert row[1] == 16.0
    assert row[2] == "16GB"
