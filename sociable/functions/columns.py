"""Scalar column helpers built from Spark SQL functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: space, tab, carriage return, line feed.
BLANKS = " \t\r\n"


def trim_blanks(col: Column | str) -> Column:
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(BLANKS))


def normalize_role(col: Column | str) -> Column:
    """Lower-cased, trimmed role; empty text becomes null."""
    return F.nullif(F.lower(trim_blanks(col)), F.lit(""))


def normalize_label(col: Column | str) -> Column:
    """Lower-cased, trimmed edge label such as 'trusts' or 'distrusts'."""
    return F.lower(trim_blanks(col))


def clean_age(col: Column | str, low: int = 0, high: int = 130) -> Column:
    """Age when within ``low..high``, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.between(low, high), c)


def canonical_pair(a: str = "src", b: str = "dst") -> tuple[Column, Column]:
    """``(least(a, b), greatest(a, b))`` as columns ``src`` and ``dst``."""
    return F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")


def half_up_count(population: Column, fraction: float) -> Column:
    """``round(population * fraction)`` with halves rounded up, as a bigint."""
    return F.floor(population * F.lit(fraction) + F.lit(0.5)).cast("bigint")


def md5_bucket(seed: int, a: Column | str, b: Column | str, modulus: int = 100) -> Column:
    """First 8 hex digits of md5('seed:a:b') read as an unsigned integer, modulo ``modulus``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(a) if isinstance(a, str) else a,
                       F.col(b) if isinstance(b, str) else b)
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def xml_escape(col: Column | str) -> Column:
    """Escape the five XML special characters for use in an attribute value."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, escaped in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def utc_day(ts: str = "event_time") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    day_number = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day_number)


def utc_month(ts: str = "event_time") -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
