"""Brand and model names read from titles, using a brand alias lookup.

The alias lookup (a word or phrase and the brand it stands for) is a small,
fixed lookup table. It is compiled into one regular expression whose
alternatives are ordered longest first, so at the leftmost position where any
alias occurs as a whole word the longest alias wins. The lookup's size is
checked before it is compiled; larger lookups are refused rather than
silently shipped to every task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.functions.text import utrim

MAX_ALIASES = 5000
# Tokens that end a model name read from a title.
MODEL_STOP_WORDS = ["laptop", "notebook", "with", "intel", "amd", "core", "ryzen", "apple", "nvidia"]
_EDGE_L = r"(?<![\p{L}\p{N}])"
_EDGE_R = r"(?![\p{L}\p{N}])"


def _alias_regex(alias: str) -> str:
    """Alias words, literal, with any white-space run between words."""
    return r"\s+".join(re.escape(w) for w in alias.split())


def load_aliases(aliases: DataFrame) -> list[tuple[str, str]]:
    """The (alias, brand) pairs of a bounded lookup table."""
    n = aliases.count()
    if n > MAX_ALIASES:
        raise ValueError(f"alias lookup has {n} rows, more than {MAX_ALIASES}; it must stay a small lookup table")
    return [(r["alias"], r["brand"]) for r in aliases.select("alias", "brand").collect()]


def _alias_key(c: Column) -> Column:
    return F.regexp_replace(F.lower(utrim(c)), r"(?U)\s+", " ")


_SEP = "\u0001"


def alias_pattern(pairs: list[tuple[str, str]]) -> str:
    """Whole-text pattern: group 1 the leftmost alias (longest first), group 2 the rest."""
    ordered = sorted({a.strip().lower() for a, _ in pairs}, key=lambda a: (-len(a), a))
    alt = "|".join(_alias_regex(a) for a in ordered)
    return rf"(?isU)^.*?{_EDGE_L}({alt}){_EDGE_R}(.*)$"


def alias_lookup(pairs: list[tuple[str, str]]) -> Column:
    return F.create_map(*[x for a, b in sorted({(" ".join(a.lower().split()), b) for a, b in pairs}) for x in (F.lit(a), F.lit(b))])


def with_alias_match(df: DataFrame, name: str, pairs: list[tuple[str, str]], prefix: str = "_alias") -> DataFrame:
    """Add ``<prefix>_text`` (alias as written), ``<prefix>_brand`` and ``<prefix>_rest``.

    The title is scanned once: the match is rewritten as alias, marker, rest
    in its own column, then split.
    """
    pattern = alias_pattern(pairs)
    # the pattern spans the whole text, so a title without an alias comes back unchanged
    rewritten = F.regexp_replace(F.col(name), pattern, "$1" + _SEP + "$2")
    staged = df.withColumn(f"{prefix}_m", F.when(rewritten.contains(_SEP), rewritten))
    parts = F.split(F.col(f"{prefix}_m"), _SEP, 2)
    staged = staged.withColumns({f"{prefix}_text": parts.getItem(0), f"{prefix}_rest": parts.getItem(1)})
    staged = staged.withColumn(f"{prefix}_brand", F.element_at(alias_lookup(pairs), _alias_key(F.col(f"{prefix}_text"))))
    return staged.drop(f"{prefix}_m")


def derive_brand(df: DataFrame, aliases: DataFrame, name: str = "name", brand: str = "brand") -> DataFrame:
    """Keep a non-blank stored brand, else the brand of the leftmost alias in the title."""
    pairs = load_aliases(aliases)
    stored = F.col(brand) if brand in df.columns else F.lit(None).cast("string")
    keep = stored.isNotNull() & (utrim(stored) != "")
    m = with_alias_match(df, name, pairs)
    found_brand = F.col("_alias_brand")
    out = m.withColumns({
        "derived": ~keep & found_brand.isNotNull(),
        brand: F.when(keep, stored).otherwise(found_brand),
    })
    return out.drop("_alias_text", "_alias_rest", "_alias_brand")


def _model_from(start: Column) -> Column:
    """Up to three title words before a delimiter, stop word or capacity."""
    head = F.regexp_extract(start, r"(?s)^(.*?)(?:,|\||\(| - |/|$)", 1)
    tokens = F.filter(F.split(utrim(head), r"(?U)\s+"), lambda t: t != "")
    stop = rf"(?iU)^(?:{'|'.join(MODEL_STOP_WORDS)})$|^\d+(?:GB|TB)"
    flags = F.transform(tokens, lambda t: t.rlike(stop))
    first_stop = F.array_position(flags, True)
    n = F.when(first_stop > 0, first_stop - 1).otherwise(F.size(tokens))
    n = F.least(n, F.lit(3))
    words = F.when(n > 0, F.slice(tokens, 1, n))
    joined = F.array_join(words, " ")
    return F.when(joined != "", joined)


def derive_model_name(
    df: DataFrame, aliases: DataFrame, name: str = "name", brand: str = "brand", model: str = "model_name"
) -> DataFrame:
    """Keep a non-blank stored model name, else the words after the brand in the title.

    With a stored brand the model follows that brand's own first whole-word
    occurrence; otherwise it follows the alias that names the brand, or starts
    at the alias when the alias is a product line rather than the brand.
    """
    pairs = load_aliases(aliases)
    n = F.col(name)
    df = with_alias_match(df, name, pairs)
    found, found_brand, rest = F.col("_alias_text"), F.col("_alias_brand"), F.col("_alias_rest")
    stored_brand = F.col(brand) if brand in df.columns else F.lit(None).cast("string")
    has_brand = stored_brand.isNotNull() & (utrim(stored_brand) != "")
    words = F.split(utrim(stored_brand), r"(?U)\s+")
    brand_rx = F.array_join(F.transform(words, lambda w: F.concat(F.lit(r"\Q"), w, F.lit(r"\E"))), r"\s+")
    own = F.concat(F.lit(rf"(?isU)^.*?{_EDGE_L}(?:"), brand_rx, F.lit(rf"){_EDGE_R}(.*)$"))
    own_rest = F.when(has_brand & F.regexp(n, own), F.call_function("regexp_extract", n, own, F.lit(1)))
    from_alias = F.when(
        _alias_key(found) == F.lower(found_brand), rest
    ).otherwise(F.concat(found, rest))
    start = F.when(has_brand, own_rest).otherwise(from_alias)
    stored_model = F.col(model) if model in df.columns else F.lit(None).cast("string")
    keep = stored_model.isNotNull() & (utrim(stored_model) != "")
    df = df.withColumn("_model_start", F.when(~keep, start))
    out = df.withColumn(model, F.when(keep, stored_model).otherwise(_model_from(F.col("_model_start"))))
    return out.drop("_alias_text", "_alias_rest", "_alias_brand", "_model_start")
