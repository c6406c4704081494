"""Cleaning stages for listing tables, each a ``DataFrame -> DataFrame`` step.

All stages are narrow (one projection or filter each), so a chain of them
runs as one pipelined scan stage with no shuffle. Column names are
parameters with the laptop listing layout as default. Stages that drop, repair
or fill values take an ``Observation`` and count that work in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerkit.functions.families import GPU_FAMILIES, PROCESSOR_FAMILIES, gpu_family, processor_family
from offerkit.functions.numbers import (
    in_range,
    leading_number,
    price_value,
    rating_value,
    review_count,
    round_half_even_2,
    screen_value,
)
from offerkit.functions.specs import with_name_spec
from offerkit.functions.text import plain_decimal, plain_integer, squash_ws, title_case, utrim
from offerkit.operators.counters import count_along

NOT_SPECIFIED = "Not Specified"

FINAL_COLUMNS = [
    "name", "brand", "model_name", "source", "price", "rating", "reviews_count",
    "screen_size", "processor", "processor_detail", "ram", "storage", "gpu",
    "gpu_detail", "url", "image",
]
NUMERIC_FINAL = {"price": "double", "rating": "double", "reviews_count": "bigint", "screen_size": "double"}
SPEC_COLUMNS = ["ram", "storage", "screen_size", "processor", "gpu"]
SENTINEL_COLUMNS = ["processor", "processor_detail", "ram", "storage", "gpu", "gpu_detail", "model_name"]

# Repair actions of the RAM / storage stage.
ACTION_NONE, ACTION_SWAP, ACTION_CLEAR_RAM, ACTION_CLEAR_STORAGE = "none", "swap", "clear_ram", "clear_storage"


# ----------------------------------------------------------------- row drops

def _rows_with(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def drop_critical_nulls(
    df: DataFrame, subset: tuple[str, ...] = ("name", "price"), counts: Observation | None = None
) -> DataFrame:
    """Drop rows where any of ``subset`` is NULL; blank text survives. Counts ``dropped_missing``."""
    missing = F.greatest(F.lit(False), *[F.col(c).isNull() for c in subset])
    return count_along(df, counts, dropped_missing=_rows_with(missing)).dropna(subset=list(subset))


def clean_price(df: DataFrame, col: str = "price", counts: Observation | None = None) -> DataFrame:
    """Parse price text to a double and drop rows whose price does not parse. Counts ``dropped_price``."""
    parsed = df.withColumn(col, price_value(F.col(col)))
    return count_along(parsed, counts, dropped_price=_rows_with(F.col(col).isNull())).where(F.col(col).isNotNull())


# ------------------------------------------------------------ value repairs

def fill_ratings(df: DataFrame, rating: str = "rating", reviews: str = "reviews_count") -> DataFrame:
    """Numeric rating and review count, 0 where missing or not a number."""
    return df.withColumns({
        rating: F.coalesce(rating_value(F.col(rating)), F.lit(0.0)),
        reviews: F.coalesce(review_count(F.col(reviews)), F.lit(0).cast("bigint")),
    })


def parse_review_count(df: DataFrame, col: str = "reviews_count") -> DataFrame:
    """Review-count text such as '(1.2K)' to an integer, NULL when not a count."""
    return df.withColumn(col, review_count(F.col(col)))


def clean_screen_size(
    df: DataFrame, col: str = "screen_size", lo: float = 10.0, hi: float = 21.0, counts: Observation | None = None
) -> DataFrame:
    """Screen-size text to inches, NULL outside ``lo``..``hi``. Counts ``valid_screens``."""
    return count_along(df.withColumn(col, in_range(screen_value(F.col(col)), lo, hi)), counts, valid_screens=F.count(col))


def normalise_storage_expr(c: Column) -> Column:
    """Labelled storage upper-cased with single spaces and NVMe as SSD."""
    t = utrim(c)
    labelled = F.regexp_replace(F.upper(squash_ws(t)), "NVME", "SSD")
    return F.when(t.rlike(r"(?i)SSD|HDD|NVMe"), utrim(labelled)).otherwise(t)


def normalise_storage(df: DataFrame, col: str = "storage") -> DataFrame:
    return df.withColumn(col, normalise_storage_expr(F.col(col)))


def ram_storage_action(ram: Column, storage: Column, max_ram_gb: float = 128, small_gb: float = 64) -> Column:
    """Which repair applies: swap, clear_ram, clear_storage or none.

    RAM of ``max_ram_gb`` or more looks like a storage size: it is swapped with
    storage when storage is missing or a small unlabelled number, otherwise
    cleared. Small labelled storage equal to RAM is a RAM bleed and is cleared.
    Units are ignored, so '1TB NVMe' counts as 1.
    """
    r, s = leading_number(ram), leading_number(storage)
    labelled = F.coalesce(storage.rlike(r"(?i)SSD|HDD"), F.lit(False))
    big_ram = F.coalesce(r >= max_ram_gb, F.lit(False))
    small_unlabelled = F.coalesce((s <= small_gb) & ~labelled, F.lit(False))
    mirrored = labelled & F.coalesce((s <= small_gb) & (F.abs(s - r) < 1), F.lit(False))
    return (
        F.when(big_ram & (storage.isNull() | small_unlabelled), F.lit(ACTION_SWAP))
        .when(big_ram, F.lit(ACTION_CLEAR_RAM))
        .when(mirrored, F.lit(ACTION_CLEAR_STORAGE))
        .otherwise(F.lit(ACTION_NONE))
    )


def repair_ram_storage(
    df: DataFrame, ram: str = "ram", storage: str = "storage", action: str = "action", counts: Observation | None = None
) -> DataFrame:
    """Swap or clear RAM and storage values that bled into each other.

    One action column drives both values, so each row is read once. Counts
    ``swaps`` and ``clears``.
    """
    a = F.col(action)
    out = count_along(
        df.withColumn(action, ram_storage_action(F.col(ram), F.col(storage))), counts,
        swaps=_rows_with(a == ACTION_SWAP), clears=_rows_with(a.isin(ACTION_CLEAR_RAM, ACTION_CLEAR_STORAGE)),
    )
    return out.withColumns({
        ram: F.when(a == ACTION_SWAP, utrim(F.col(storage)))
        .when(a == ACTION_CLEAR_RAM, F.lit(None).cast("string"))
        .otherwise(F.col(ram)),
        storage: F.when(a == ACTION_SWAP, normalise_storage_expr(F.col(ram)))
        .when(a == ACTION_CLEAR_STORAGE, F.lit(None).cast("string"))
        .otherwise(F.col(storage)),
    })


def clear_mirrored_storage(df: DataFrame, ram: str = "ram", storage: str = "storage", flag: str = "cleared") -> DataFrame:
    """Clear small labelled storage that repeats the RAM size."""
    r, s = leading_number(F.col(ram)), leading_number(F.col(storage))
    labelled = F.coalesce(F.col(storage).rlike(r"(?i)SSD|HDD"), F.lit(False))
    hit = labelled & F.coalesce((s <= 64) & (F.abs(s - r) < 1), F.lit(False))
    return df.withColumn(flag, hit).withColumn(
        storage, F.when(F.col(flag), F.lit(None).cast("string")).otherwise(F.col(storage))
    )


def backfill_specs(df: DataFrame, name: str = "name", flags: bool = False, counts: Observation | None = None) -> DataFrame:
    """Fill NULL specs from the title; present values are never overwritten.

    With ``flags`` a boolean ``recovered_<spec>`` column marks each fill.
    Counts the fills of each spec under the same names.
    """
    specs = ["ram", "storage", "screen_size", "processor", "gpu"]
    for c in specs:
        df = with_name_spec(df, name, c, f"_found_{c}")
    df = count_along(df, counts, **{f"recovered_{c}": _rows_with(F.col(c).isNull() & F.col(f"_found_{c}").isNotNull()) for c in specs})
    if flags:
        df = df.withColumns({f"recovered_{c}": F.col(c).isNull() & F.col(f"_found_{c}").isNotNull() for c in specs})
    df = df.withColumns({c: F.coalesce(F.col(c), F.col(f"_found_{c}")) for c in specs})
    return df.drop(*[f"_found_{c}" for c in specs])


def _with_family(
    df: DataFrame, col: str, detail: str, label: Column, rules: list[tuple[str, str]], counts: Observation | None,
) -> DataFrame:
    df = df.withColumns({detail: F.col(col), col: label})
    labels = sorted({name for _, name in rules})
    totals = {name: F.count_if(F.col(col) == name) for name in labels}
    return count_along(df, counts, **totals, other=F.count_if(~F.col(col).isin(labels)))


def standardise_processor(
    df: DataFrame, col: str = "processor", detail: str = "processor_detail", counts: Observation | None = None,
) -> DataFrame:
    """Canonical processor family, the original text kept as detail. Counts rows per family, and texts without one as ``other``."""
    return _with_family(df, col, detail, processor_family(F.col(col)), PROCESSOR_FAMILIES, counts)


def standardise_gpu(df: DataFrame, col: str = "gpu", detail: str = "gpu_detail", counts: Observation | None = None) -> DataFrame:
    """Canonical graphics family, the original text kept as detail. Counts rows per family, and texts without one as ``other``."""
    return _with_family(df, col, detail, gpu_family(F.col(col)), GPU_FAMILIES, counts)


def fill_not_specified(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """'Not Specified' for still-missing text specs present in the table."""
    present = [c for c in (cols or SENTINEL_COLUMNS) if c in df.columns]
    return df.fillna(NOT_SPECIFIED, subset=present) if present else df


# --------------------------------------------------------------- final form

def title_case_brand(c: Column) -> Column:
    return title_case(utrim(c))


def _final_value(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    is_text = isinstance(df.schema[col].dataType, T.StringType)
    if col == "reviews_count":
        v = plain_integer(c) if is_text else c.cast("bigint")
    elif col in NUMERIC_FINAL:
        v = plain_decimal(c) if is_text else c.cast("double")
        if col == "price":
            v = round_half_even_2(v)
    elif col == "brand":
        v = title_case_brand(c)
    else:
        v = c
    return v.alias(col)


def finalise_schema(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final columns that exist, in final order, with final types.

    ``keep`` names extra columns (such as an id) to carry in front.
    """
    present = [c for c in FINAL_COLUMNS if c in df.columns]
    return df.select(*[F.col(k) for k in keep], *[_final_value(df, c) for c in present])

