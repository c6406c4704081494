"""Parsing of prices, capacities, screen sizes, ratings and review counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerkit.functions.text import ascii_digits, plain_decimal, utrim

# Digits with at most one dot and at least one digit; a leading or trailing
# dot is allowed (".12" is 0.12, "5." is 5.0).
_DOTTED_NUMBER = r"^(?=.*[0-9])[0-9]*\.?[0-9]*$"


def _parse_dotted(s: Column) -> Column:
    return F.when(s.rlike(_DOTTED_NUMBER), s.try_cast("double"))


def price_value(c: Column) -> Column:
    """Price text to a number the way the cleaner reads it.

    Every character except decimal digits and '.' is deleted, so signs are
    lost, ranges fuse and dots from currency text count. What is left must be
    ASCII digits with at most one dot; non-ASCII digits make it unparseable.
    """
    return _parse_dotted(F.regexp_replace(c, r"(?U)[^\d.]", ""))


def screen_value(c: Column) -> Column:
    """Screen-size text to inches: any decimal digit at its value, plus '.'."""
    return _parse_dotted(F.regexp_replace(ascii_digits(c), r"[^0-9.]", ""))


def in_range(x: Column, lo: float, hi: float) -> Column:
    return F.when((x >= lo) & (x <= hi), x)


def leading_number(c: Column) -> Column:
    """Number at the very start of the trimmed text, ignoring any unit."""
    m = F.regexp_extract(utrim(c), r"(?U)^(\d+(?:\.\d+)?)", 1)
    return F.when(m != "", ascii_digits(m).try_cast("double"))


def review_count(c: Column) -> Column:
    """Review-count text such as '(1.2K)' or '(1,234)' to an integer.

    Brackets, commas and white space are removed; plain ASCII digits are the
    count, a decimal number followed by k or K is multiplied by 1000 and
    truncated (computed in decimal arithmetic so 1.001K is 1001).
    """
    s = F.regexp_replace(c, r"(?U)[(),\s]", "")
    thousands = F.regexp_extract(s, r"^([0-9]+(?:\.[0-9]*)?|\.[0-9]+)[kK]$", 1)
    return (
        F.when(s.rlike(r"^[0-9]+$"), s.try_cast("decimal(38,0)").try_cast("bigint"))
        .when(
            thousands != "",
            (thousands.try_cast("decimal(38,12)") * F.lit(1000)).try_cast("bigint"),
        )
    )


def rating_value(c: Column) -> Column:
    """Rating text read as a decimal number, else NULL."""
    return plain_decimal(c)


def round_half_even_2(c: Column) -> Column:
    """Two decimal places as the output file shows them: rint(x * 100) / 100."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def pct_1(num: Column, den: Column) -> Column:
    """num * 100 / den rounded half-even to one decimal; NULL on zero division.

    Computed in decimal arithmetic so that exact ties such as 12.35 round to
    the even digit, as the rational value would.
    """
    q = F.try_divide(
        num.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"), den.cast("decimal(20,0)")
    )
    return F.bround(q, 1).cast("double")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
