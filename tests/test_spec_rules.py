"""Specs read from listing names, storage labels and families, on cases worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from offerkit.functions import specs
from offerkit.functions.families import gpu_family, processor_family
from offerkit.operators.cleaning import normalise_storage_expr

# Listing names and values below are made up for the tests.
CASES = {
    specs.name_ram: [
        ("HP 15, 16GB RAM, 512GB SSD", "16GB"), ("Dell 8 GB DDR4", "8GB"), ("Asus RAM 32G black", "32GB"), ("Acer 64GB LPDDR5X", "64GB"),
        ("Lenovo 512GB RAM", None), ("HP 512GB SSD", None), ("", None), (None, None), ("RAM 0GB", None),
    ],
    specs.name_storage: [
        ("HP 8GB RAM 512GB SSD", "512GB SSD"), ("Dell 1 TB HDD", "1TB HDD"), ("Asus 1tb PCIe SSD", "1TB SSD"), ("Acer 256 gb NVMe", "256GB SSD"),
        ("Lenovo 16GB RAM", None), (None, None),
    ],
    specs.name_screen: [
        ("HP 15.6-inch laptop", 15.6), ("Dell 14\" FHD", 14.0), ("Asus 13 inches", 13.0), ("Acer 9.7 inch tablet", None), ("Lenovo 27 inch monitor", None), (None, None),
    ],
    specs.name_processor: [
        ("MacBook Apple M4 Pro 16GB", "Apple M4 Pro"), ("HP Intel Core i5-1235U 8GB", "Intel Core i5-1235U"), ("Asus AMD Ryzen 7 7840HS", "AMD Ryzen 7 7840HS"),
        ("Dell Intel  Celeron  N4020", "Intel Celeron N4020"), ("Lenovo Ryzen 5 5500U", "Ryzen 5 5500U"), ("Acer Intel N100", "Intel N100"), ("Laptop sleeve", None), (None, None),
    ],
    specs.name_gpu: [
        ("Asus NVIDIA GeForce RTX 4060 16GB", "NVIDIA GeForce RTX 4060"), ("HP GTX1650 8GB", "GTX1650"), ("Dell Intel Iris Xe Graphics", "Intel Iris Xe Graphics"),
        ("Acer AMD Radeon Graphics", "AMD Radeon Graphics"), ("Lenovo Intel Arc A350M", "Intel Arc A350M"), ("Laptop sleeve", None), (None, None),
    ],
    normalise_storage_expr: [
        ("512 GB  ssd", "512 GB SSD"), ("512GB NVMe", "512GB SSD"), (" 1TB hdd ", "1TB HDD"), ("512GB", "512GB"), (None, None),
    ],
    processor_family: [
        ("Apple M4 Pro", "Apple M4 Pro"), ("apple m4", "Apple M4"), ("Intel Core i5-1235U", "Intel Core i5"), ("Intel Core Ultra 7 155H", "Intel Core Ultra 7"),
        ("Ryzen AI 9 HX", "AMD Ryzen 9"), ("AMD Ryzen 5 7520U", "AMD Ryzen 5"), ("Intel N100", "Intel N-series"), ("Snapdragon X Elite", "Snapdragon X"),
        (" Kirin 990 ", "Kirin 990"), (None, None),
    ],
    gpu_family: [
        ("RTX 4060", "NVIDIA RTX 40-series"), ("NVIDIA GeForce GTX 1650", "NVIDIA GTX"), ("GeForce MX 550", "NVIDIA GeForce MX"),
        ("AMD Radeon RX 6500M", "AMD Radeon RX"), ("AMD Radeon Graphics", "AMD Radeon Integrated"), ("Intel UHD 620", "Intel UHD Graphics"), (" Mali ", "Mali"), (None, None),
    ],
}


@pytest.mark.parametrize("rule", CASES, ids=lambda r: r.__name__)
def test_worked_cases(spark, rule):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES[rule])], "i int, t string")
    got = [r.v for r in df.select("i", rule(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [want for _, want in CASES[rule]]


def test_title_rules_ignore_case_of_unusual_letters(spark):
    # Made-up names with letters that only equal plain ones when case is ignored.
    names = [("ſnapdragon x",), ("İntel uhd 620",), ("ıNTEL n100",), ("AMD radeon r5 Graphics",), ("HP",)]
    rows = spark.createDataFrame(names, "name string").select(specs.name_processor(F.col("name")), specs.name_gpu(F.col("name"))).collect()
    assert [tuple(r) for r in rows] == [
        ("ſnapdragon x", None), (None, "İntel uhd 620"), ("ıNTEL n100", None), (None, "radeon r5 Graphics"), (None, None)]
