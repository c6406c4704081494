"""Canonical processor and graphics families.

Each preset is an ordered list of (pattern, label); the first pattern that
occurs anywhere in the text (case ignored) gives the label. Text matching no
rule is kept trimmed, and NULL stays NULL. The list compiles to one
``CASE WHEN`` chain, so the rules run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerkit.functions.text import rx, utrim

# Processor families, in priority order (28 rules, 25 labels).
PROCESSOR_FAMILIES = [
    (r"apple\s+m1\b", "Apple M1"),
    (r"apple\s+m2\b", "Apple M2"),
    (r"apple\s+m3\b", "Apple M3"),
    (r"apple\s+m4\s+pro", "Apple M4 Pro"),
    (r"apple\s+m4\b", "Apple M4"),
    (r"apple\s+m5\b", "Apple M5"),
    (r"intel\s+core\s+ultra\s+9", "Intel Core Ultra 9"),
    (r"intel\s+core\s+ultra\s+7", "Intel Core Ultra 7"),
    (r"intel\s+core\s+ultra\s+5", "Intel Core Ultra 5"),
    (r"ultra\s+9", "Intel Core Ultra 9"),
    (r"ultra\s+7", "Intel Core Ultra 7"),
    (r"ultra\s+5", "Intel Core Ultra 5"),
    (r"core\s+i9", "Intel Core i9"),
    (r"core\s+i7", "Intel Core i7"),
    (r"core\s+i5", "Intel Core i5"),
    (r"core\s+i3", "Intel Core i3"),
    (r"intel\s+core\s+[79]\b", "Intel Core 7/9"),
    (r"intel\s+core\s+5\b", "Intel Core 5"),
    (r"ryzen\s+ai\s+max", "AMD Ryzen AI MAX"),
    (r"ryzen\s+(?:ai\s+)?9", "AMD Ryzen 9"),
    (r"ryzen\s+(?:ai\s+)?7", "AMD Ryzen 7"),
    (r"ryzen\s+(?:ai\s+)?5", "AMD Ryzen 5"),
    (r"ryzen\s+(?:ai\s+)?3", "AMD Ryzen 3"),
    (r"intel\s+celeron", "Intel Celeron"),
    (r"intel\s+pentium", "Intel Pentium"),
    (r"intel\s+n\d{3,4}", "Intel N-series"),
    (r"snapdragon", "Snapdragon X"),
    (r"amd\s+a[0-9]", "AMD A-series"),
]

# Graphics families, in priority order (14 rules, 13 labels).
GPU_FAMILIES = [
    (r"RTX\s*50[0-9]{2}", "NVIDIA RTX 50-series"),
    (r"RTX\s*40[0-9]{2}", "NVIDIA RTX 40-series"),
    (r"RTX\s*30[0-9]{2}", "NVIDIA RTX 30-series"),
    (r"RTX\s*20[0-9]{2}", "NVIDIA RTX 20-series"),
    (r"MX\s*\d{3}", "NVIDIA GeForce MX"),
    (r"GTX\s*\d{4}", "NVIDIA GTX"),
    (r"Radeon\s+RX\s*\d{4}", "AMD Radeon RX"),
    (r"AMD\s+Radeon\s+(?:Graphics|R[0-9]|8\d{3})", "AMD Radeon Integrated"),
    (r"Radeon\s+R[0-9]\s+Graphics", "AMD Radeon Integrated"),
    (r"Intel\s+Arc", "Intel Arc"),
    (r"Intel\s+Iris\s+Xe", "Intel Iris Xe"),
    (r"Intel\s+Iris\s+Plus", "Intel Iris Plus"),
    (r"Intel\s+UHD", "Intel UHD Graphics"),
    (r"Intel\s+HD\s+Graphics", "Intel HD Graphics"),
]


def family(c: Column, rules: list[tuple[str, str]]) -> Column:
    """Label of the first matching rule, else the trimmed text; NULL stays NULL."""
    expr = None
    for pattern, label in rules:
        cond = c.rlike(rx(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(utrim(c)))


def processor_family(c: Column) -> Column:
    return family(c, PROCESSOR_FAMILIES)


def gpu_family(c: Column) -> Column:
    return family(c, GPU_FAMILIES)
