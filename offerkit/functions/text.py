"""Unicode-aware text helpers built from Spark SQL expressions.

Java regular expressions default to ASCII character classes, while listing
text carries Arabic words, non-breaking spaces and Arabic-Indic digits.
Every pattern here is compiled with ``(?U)`` so that ``\\d``, ``\\s`` and
case folding follow Unicode, and word characters are spelled out as
letters, numbers and underscore.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word character: Unicode letters, numbers and underscore.
W = r"\p{L}\p{N}_"
WORD = "[" + W + "]"


def _decimal_digit_maps() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII and its ASCII value."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_NON_ASCII_DIGITS, _ASCII_VALUES = _decimal_digit_maps()


def rx(pattern: str, flags: str = "iU") -> str:
    """Prefix a pattern with inline flags (case-insensitive, Unicode)."""
    return f"(?{flags})" + pattern if flags else pattern


def ascii_digits(c: Column) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    return F.translate(c, _NON_ASCII_DIGITS, _ASCII_VALUES)


# Every character Python's str.isspace() accepts, for trimming without a regex.
WHITE_SPACE = "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def utrim(c: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def squash_ws(c: Column) -> Column:
    """Make each run of Unicode white space one space."""
    return F.regexp_replace(c, r"(?U)\s+", " ")


def clean_ws(c: Column) -> Column:
    """Collapse white-space runs, then trim."""
    return utrim(squash_ws(c))


def blank_to_null(c: Column) -> Column:
    """NULL when the text is NULL or only white space."""
    return F.when(utrim(c) != "", c)


def first_match(c: Column, pattern: str, group: int = 0) -> Column:
    """Group of the leftmost match of ``pattern``; NULL when nothing matches.

    ``regexp_extract`` returns '' both for no match and for an empty group, so
    a match test decides between the two. The whole match needs one pass.
    """
    if group == 0:
        return F.regexp_substr(c, F.lit(pattern))
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Works like Python's ``str.title``: the text is cut into runs of letters and
    runs of other characters; letter runs get an upper-case first letter and
    lower-case rest.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(fixed, ""))


def plain_decimal(c: Column) -> Column:
    """Trimmed text that is a plain ASCII decimal number, as a double."""
    t = utrim(c)
    return F.when(
        t.rlike(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double")
    )


def plain_integer(c: Column) -> Column:
    """Trimmed text that is a plain ASCII integer, as a bigint."""
    t = utrim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
