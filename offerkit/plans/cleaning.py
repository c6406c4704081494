"""The listing cleaner: raw merged listings to the analysis table.

Stages, in order: drop rows without name or price, numeric rating and review
count, parse price (dropping failures), screen size, RAM/storage repair,
backfill specs from the title, processor and graphics families,
'Not Specified' sentinels, cheapest offer per configuration, final schema.

``cleaning_frame`` evaluates every row-local stage in one narrow projection
and keeps flag columns instead of dropping rows, so the clean table and all
per-stage counters come from the same expressions. Only the deduplication
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerkit.functions.families import gpu_family, processor_family
from offerkit.functions.numbers import in_range, price_value, rating_value, review_count, screen_value
from offerkit.functions.specs import MATCHED_SPECS, name_gpu, name_match, name_processor
from offerkit.functions.text import utrim
from offerkit.operators.cleaning import (
    ACTION_CLEAR_RAM,
    ACTION_CLEAR_STORAGE,
    ACTION_SWAP,
    NOT_SPECIFIED,
    SENTINEL_COLUMNS,
    finalise_schema,
    normalise_storage_expr,
    ram_storage_action,
)
from offerkit.operators.dedup import DEDUP_KEYS, dedup_cheapest, normalise_key

def with_raw_columns(raw: DataFrame) -> DataFrame:
    """Add missing optional text columns (brand, model_name) as NULL."""
    missing = {c: F.lit(None).cast("string") for c in ("brand", "model_name") if c not in raw.columns}
    return raw.withColumns(missing) if missing else raw


def cleaning_frame(raw: DataFrame) -> DataFrame:
    """Every raw row with its values after each row-local stage, plus flags.

    Flags: ``kept_names`` (passed the name/price check), ``reached`` (also
    has a parsed price, so it reaches every later stage), ``action`` of the
    RAM/storage repair, ``valid_screen`` and ``recovered_<spec>``.
    """
    s = with_raw_columns(raw)
    s = s.withColumns({
        "kept_names": F.col("name").isNotNull() & F.col("price").isNotNull(),
        "price": price_value(F.col("price")),
        "rating": F.coalesce(rating_value(F.col("rating")), F.lit(0.0)),
        "reviews_count": F.coalesce(review_count(F.col("reviews_count")), F.lit(0).cast("bigint")),
        "screen_size": in_range(screen_value(F.col("screen_size")), 10.0, 21.0),
    })
    s = s.withColumns({
        "reached": F.col("kept_names") & F.col("price").isNotNull(),
        "valid_screen": F.col("screen_size").isNotNull(),
        "action": ram_storage_action(F.col("ram"), F.col("storage")),
    })
    a = F.col("action")
    s = s.withColumns({
        "ram": F.when(a == ACTION_SWAP, utrim(F.col("storage")))
        .when(a == ACTION_CLEAR_RAM, F.lit(None).cast("string"))
        .otherwise(F.col("ram")),
        "storage": F.when(a == ACTION_SWAP, normalise_storage_expr(F.col("ram")))
        .when(a == ACTION_CLEAR_STORAGE, F.lit(None).cast("string"))
        .otherwise(F.col("storage")),
    })
    n = F.col("name")
    # long-text searches run once, only where the spec is missing
    s = s.withColumns({
        f"_m_{c}": F.when(F.col(c).isNull(), name_match(n, c)) for c in MATCHED_SPECS
    } | {
        "_v_processor": F.when(F.col("processor").isNull(), name_processor(n)),
        "_v_gpu": F.when(F.col("gpu").isNull(), name_gpu(n)),
    })
    found = {c: fn(F.col(f"_m_{c}")) for c, (_, fn) in MATCHED_SPECS.items()}
    found |= {"processor": F.col("_v_processor"), "gpu": F.col("_v_gpu")}
    s = s.withColumns({f"_f_{c}": e for c, e in found.items()})
    s = s.withColumns({f"recovered_{c}": F.col(c).isNull() & F.col(f"_f_{c}").isNotNull() for c in found})
    s = s.withColumns({c: F.coalesce(F.col(c), F.col(f"_f_{c}")) for c in found})
    s = s.drop(*[f"_m_{c}" for c in MATCHED_SPECS], "_v_processor", "_v_gpu", *[f"_f_{c}" for c in found])
    s = s.withColumns({
        "processor_detail": F.col("processor"),
        "processor": processor_family(F.col("processor")),
        "gpu_detail": F.col("gpu"),
        "gpu": gpu_family(F.col("gpu")),
    })
    return s


def fill_sentinels(df: DataFrame) -> DataFrame:
    return df.fillna(NOT_SPECIFIED, subset=[c for c in SENTINEL_COLUMNS if c in df.columns])


def dedup_input(raw: DataFrame) -> DataFrame:
    """Rows reaching the deduplication stage, sentinels filled."""
    return fill_sentinels(cleaning_frame(raw).where(F.col("reached")))


def clean_from_frame(
    frame: DataFrame, order: str = "listing_id", copy_id: str = "listing_id", keep: tuple[str, ...] = ("listing_id",),
) -> DataFrame:
    """The clean table from a ``cleaning_frame`` (computed here or stored earlier)."""
    carry = sorted({order, copy_id, *keep})
    staged = fill_sentinels(frame.where(F.col("reached")))
    staged = staged.select(*carry, *[c for c in STAGE_OUTPUT if c not in carry])
    kept = dedup_cheapest(staged, keys=DEDUP_KEYS, price="price", order=order, copy_id=copy_id)
    return finalise_schema(kept, keep=keep)


def clean_listings(
    raw: DataFrame, order: str = "listing_id", copy_id: str = "listing_id", keep: tuple[str, ...] = ("listing_id",),
) -> DataFrame:
    """The clean 16-column table, with ``keep`` columns in front.

    ``order`` breaks equal prices (lowest wins); ``copy_id`` identifies
    repeated copies of one raw row.
    """
    return clean_from_frame(cleaning_frame(raw), order, copy_id, keep)


STAGE_OUTPUT = [
    "name", "brand", "model_name", "source", "price", "rating", "reviews_count", "screen_size",
    "processor", "processor_detail", "ram", "storage", "gpu", "gpu_detail", "url", "image",
]


def dedup_stats(raw: DataFrame, order: str = "listing_id", copy_id: str = "listing_id") -> DataFrame:
    """Deduplication result with ``pool`` and ``group_rows`` per kept row."""
    carry = sorted({order, copy_id})
    staged = dedup_input(raw).select(*carry, *[c for c in STAGE_OUTPUT if c not in carry])
    return dedup_cheapest(staged, keys=DEDUP_KEYS, order=order, copy_id=copy_id, with_stats=True)


STAGE_METRIC_NAMES = [
    "dropped_missing", "dropped_price", "valid_screens", "swaps", "clears", "recovered_ram",
    "recovered_storage", "recovered_screen_size", "recovered_processor", "recovered_gpu",
]


def _metric_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """One-row aggregate to (metric, value) rows."""
    return df.unpivot([], [F.col(n).cast("bigint").alias(n) for n in names], "metric", "value")


def stage_metrics(raw: DataFrame) -> DataFrame:
    """Per-stage counters of the cleaner over ``raw``."""
    return stage_metrics_from_frame(cleaning_frame(raw))


def stage_metrics_from_frame(frame: DataFrame) -> DataFrame:
    """Per-stage counters: drops, valid screens, repairs, recoveries, duplicates.

    Each stage counts the rows reaching it. Duplicates removed are the rows
    reaching deduplication minus those it keeps: one per distinct known key
    plus every unknown-key row. All counters come from one pass; the distinct
    key count is aggregated partially before its shuffle.
    """
    s = normalise_key(fill_sentinels(frame))
    r = F.col("reached")
    known_key = F.when(r & F.col("all_known"), F.struct("key_brand", "key_processor", "key_ram", "key_storage"))
    counts = s.agg(
        F.count_if(~F.col("kept_names")).alias("dropped_missing"),
        F.count_if(F.col("kept_names") & F.col("price").isNull()).alias("dropped_price"),
        F.count_if(r & F.col("valid_screen")).alias("valid_screens"),
        F.count_if(r & (F.col("action") == ACTION_SWAP)).alias("swaps"),
        F.count_if(r & F.col("action").isin(ACTION_CLEAR_RAM, ACTION_CLEAR_STORAGE)).alias("clears"),
        *[F.count_if(r & F.col(f"recovered_{c}")).alias(f"recovered_{c}")
          for c in ("ram", "storage", "screen_size", "processor", "gpu")],
        F.count_if(r & F.col("all_known")).alias("_known_rows"),
        F.count_distinct(known_key).alias("_known_keys"),
    ).withColumn("duplicates_removed", F.col("_known_rows") - F.col("_known_keys"))
    return _metric_rows(counts, [*STAGE_METRIC_NAMES, "duplicates_removed"])

