"""Hardware specs read from product titles.

Two passes exist. The ingest pass (``title_*``) runs when cards are captured
and keeps the text as written. The backfill pass (``name_*``) runs in the
cleaner, only where a spec is still missing, and normalises what it finds.
All matching ignores case; ``\\d`` and ``\\s`` are Unicode classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerkit.functions.numbers import in_range
from offerkit.functions.text import W, ascii_digits, clean_ws, first_match, rx, utrim

# ---------------------------------------------------------------- ingest pass

TITLE_RAM = rx(r"(\d+)\s?GB\s?RAM")
TITLE_STORAGE = rx(r"\d+\s?(?:TB|GB)\s?(?:SSD|HDD|NVMe)")
TITLE_SCREEN = rx(r"(\d+(?:\.\d+)?)\s?[\"'\- ]?(?:inch|\")")
TITLE_PROCESSOR = rx(
    rf"Intel\s?Core\s?i[3579][\-\s{W}]*|Ryzen\s?[3579][\-\s{W}]*|Apple\sM\d"
)
TITLE_GPU = rx(r"RTX\s?\d{3,4}|GTX\s?\d{3,4}|RX\s?\d{3,4}|Intel\s?UHD")


def title_ram(name: Column) -> Column:
    """Digits before 'GB RAM', written back as '<digits>GB'; no range check."""
    return F.concat(F.nullif(F.regexp_extract(name, TITLE_RAM, 1), F.lit("")), F.lit("GB"))


def title_storage(name: Column) -> Column:
    """Size, unit and SSD/HDD/NVMe label exactly as written."""
    return first_match(name, TITLE_STORAGE, 0)


def title_screen(name: Column) -> Column:
    """Number before 'inch' or a straight quote, written back as '<n>"'."""
    return F.concat(F.nullif(F.regexp_extract(name, TITLE_SCREEN, 1), F.lit("")), F.lit('"'))


def title_processor(name: Column) -> Column:
    """Intel Core i3-i9, Ryzen 3-9 (both running on) or Apple M + digit."""
    return utrim(first_match(name, TITLE_PROCESSOR, 0))


def title_gpu(name: Column) -> Column:
    """RTX, GTX or RX with 3-4 digits, or Intel UHD, as written."""
    return first_match(name, TITLE_GPU, 0)


# -------------------------------------------------------------- backfill pass

NAME_RAM = rx(
    rf"(?:RAM\s*)?(\d+)\s*G(?:B)?\s*(?:RAM|DDR[345X]?|LPDDR[{W}]*)"
    r"|(\d+)\s*GB\s*RAM"
    r"|RAM\s*(\d+)\s*G"
)
NAME_STORAGE = rx(r"(\d+)\s*(TB|GB)\s*(?:[A-Z0-9.]+\s*)?(?:SSD|HDD|NVMe|NVME)")
NAME_SCREEN = rx(
    r"(\d{1,2}(?:\.\d)?)\s*[-–]?\s*inch(?:es)?"
    r"|(\d{1,2}(?:\.\d)?)\s*[\"“”]"
)

# Processor patterns in priority order: the first pattern that matches
# anywhere in the name wins, whatever its position. Each stands behind a part
# that every match of it holds, see ``first_rule_match``.
NAME_PROCESSOR_RULES = [
    ("apple", r"Apple\s+M[1-5](?:\s+(?:Pro|Max|Ultra|Air))?"),
    ("ultra", rf"Intel\s+Core\s+Ultra\s+[579]\s+[{W}]+"),
    ("core", r"Intel\s+Core\s+i[3579][-\s]\d{4,5}[A-Z]*"),
    ("core", r"Intel\s+Core\s+i[3579](?=[\s,\-/|])"),
    ("core", r"Intel\s+Core\s+[5-9]\s+\d{3,6}[A-Z]*"),
    ("ultra", r"Intel\s+Core\s+Ultra\s+\d+"),
    ("ryzen", rf"AMD\s+Ryzen\s+(?:AI\s+)?[3579]\s+[{W}]+"),
    ("ryzen", r"AMD\s+Ryzen\s+AI\s+MAX\+?\s*\d*"),
    ("ryzen", rf"Ryzen\s+[3579]\s+[{W}]+"),
    ("celeron", rf"Intel\s+Celeron\s+[{W}]+"),
    ("pent", rf"Intel\s+Pentium\s+[{W}]+"),
    ("napdragon", rf"Snapdragon\s+X(?:\s+[{W}]+)?"),
    ("ntel", r"Intel\s+N\d{3,4}"),
    ("amd", rf"AMD\s+A\d[-\s]\d+[{W}]*"),
]

# Graphics patterns in priority order.
NAME_GPU_RULES = [
    ("rtx", r"NVIDIA\s+GeForce\s+RTX\s*\d{4}\s*(?:Ti|Super)?"),
    ("gtx", r"NVIDIA\s+GeForce\s+GTX\s*\d{4}\s*(?:Ti)?"),
    ("geforce", r"NVIDIA\s+GeForce\s+MX\s*\d+"),
    ("geforce", r"GeForce\s+RTX\s*\d{4}\s*(?:Ti|Super)?"),
    ("rtx", r"RTX\s*\d{4}\s*(?:Ti|Super)?"),
    ("gtx", r"GTX\s*\d{4}\s*(?:Ti)?"),
    ("radeon", r"AMD\s+Radeon\s+RX\s*\d{4}[MS]?"),
    ("radeon", rf"AMD\s+Radeon\s+(?:Graphics|\d+[{W}]*)"),
    ("radeon", r"Radeon\s+R[0-9]\s+Graphics"),
    ("arc", rf"Intel\s+Arc\s+[{W}]+"),
    ("ntel", r"Intel\s+Iris\s+Xe\s*(?:Graphics)?"),
    ("ntel", r"Intel\s+Iris\s+Plus\s*(?:Graphics)?"),
    ("uhd", r"Intel\s+UHD\s+(?:Graphics\s*)?\d*"),
    ("hd", r"Intel\s+HD\s+Graphics\s*\d*"),
]


def _groups(m: Column, pattern: str, groups: list[int]) -> list[Column]:
    """Groups read again from the short whole match ``m`` (NULL when no match).

    Equal to reading them in place, since these patterns have no anchors,
    boundaries or lookaround.
    """
    return [F.nullif(F.regexp_extract(m, pattern, g), F.lit("")) for g in groups]


def ram_from_match(m: Column, max_gb: int = 128) -> Column:
    """'<n>GB' from a RAM phrase match, kept only when 1 <= n <= max_gb."""
    n = ascii_digits(F.coalesce(*_groups(m, NAME_RAM, [1, 2, 3]))).try_cast("decimal(38,0)")
    return F.when(n.between(1, max_gb), F.concat(n.cast("bigint").cast("string"), F.lit("GB")))


def storage_from_match(m: Column) -> Column:
    """'<size><UNIT> SSD' or '... HDD' from a storage phrase match."""
    size, unit = _groups(m, NAME_STORAGE, [1, 2])
    kind = F.when(m.rlike(r"(?i)HDD"), F.lit("HDD")).otherwise(F.lit("SSD"))
    return F.concat(size, F.upper(unit), F.lit(" "), kind)


def screen_from_match(m: Column, lo: float = 10.0, hi: float = 21.0) -> Column:
    """Inches from a screen phrase match, kept only when lo <= x <= hi."""
    x = ascii_digits(F.coalesce(*_groups(m, NAME_SCREEN, [1, 2]))).try_cast("double")
    return in_range(x, lo, hi)


# Backfill specs that read a regex match first: (pattern, value from match).
MATCHED_SPECS = {
    "ram": (NAME_RAM, ram_from_match),
    "storage": (NAME_STORAGE, storage_from_match),
    "screen_size": (NAME_SCREEN, screen_from_match),
}


def name_match(name: Column, spec: str) -> Column:
    """The long-text search of a backfill spec, to be stored as its own column."""
    return F.regexp_substr(name, F.lit(MATCHED_SPECS[spec][0]))


def name_ram(name: Column, max_gb: int = 128) -> Column:
    """First RAM-like phrase as '<n>GB', kept only when 1 <= n <= max_gb."""
    return ram_from_match(name_match(name, "ram"), max_gb)


def name_storage(name: Column) -> Column:
    """First size + unit + label as '<size><UNIT> SSD' or '<size><UNIT> HDD'."""
    return storage_from_match(name_match(name, "storage"))


def name_screen(name: Column, lo: float = 10.0, hi: float = 21.0) -> Column:
    """First inch phrase as a number, kept only when lo <= x <= hi."""
    return screen_from_match(name_match(name, "screen_size"), lo, hi)


def with_name_spec(df, name: str, spec: str, out: str):
    """Add backfill spec ``spec`` of column ``name`` as ``out``, searching the title once.

    The search result is a column of its own; Spark keeps such a projection
    apart when later expressions read it several times, so the long text is
    scanned once per row.
    """
    extract = {"processor": name_processor, "gpu": name_gpu}
    if spec in extract:
        return df.withColumn(out, extract[spec](F.col(name)))
    tmp = f"_match_{out}"
    staged = df.withColumn(tmp, name_match(F.col(name), spec))
    return staged.withColumn(out, MATCHED_SPECS[spec][1](F.col(tmp))).drop(tmp)


def first_rule_match(name: Column, rules: list[tuple[str, str]]) -> Column:
    """Leftmost match of the first rule that matches, white space collapsed.

    A rule's pattern is only tried on names that hold its part. The parts have no
    letters i and s: patterns also accept the dotted capital I and the long s for
    them, which stay different in lower case.
    """
    folded = F.lower(name)
    picks = [F.when(folded.contains(part), first_match(name, rx(p), 0)) for part, p in rules]
    return clean_ws(F.coalesce(*picks))


def name_processor(name: Column) -> Column:
    return first_rule_match(name, NAME_PROCESSOR_RULES)


def name_gpu(name: Column) -> Column:
    return first_rule_match(name, NAME_GPU_RULES)
