"""Text expressions: trimming, date-shape checks, number parsing, name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date as four, two and two ASCII digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 at both ends; tabs, no-break spaces and case stay."""
    return F.trim(_col(c).cast("string"))


def is_iso_date(c: Column | str) -> Column:
    """True when the text has the shape YYYY-MM-DD (shape only, not validity)."""
    return F.coalesce(_col(c).rlike(ISO_DATE_PATTERN), F.lit(False))


def is_decimal(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column | str) -> Column:
    """The trimmed text as a double when it is a decimal number, else NULL."""
    t = trim_spaces(c)
    return F.when(is_decimal(t), t.try_cast("double"))


def normalize_name(c: Column | str) -> Column:
    """Lower case, white space of any kind collapsed to one space and stripped."""
    collapsed = F.regexp_replace(F.lower(_col(c)), r"(?U)\s+", " ")
    return F.trim(collapsed)


def to_folder(c: Column | str) -> Column:
    """A partition value as its folder is named: '' becomes '~', since Spark stores it like NULL.

    A value of tildes alone gets one more, so that `from_folder` restores every value.
    """
    c = _col(c)
    return F.when(c.rlike(r"^~*\z"), F.concat(c, F.lit("~"))).otherwise(c)


def from_folder(c: Column | str) -> Column:
    """The partition value that `to_folder` stored."""
    c = _col(c)
    return F.when(c.rlike(r"^~+\z"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def zero_pad(c: Column | str, width: int = 4) -> Column:
    """Zero-pad a number to at least `width` digits; longer numbers stay whole."""
    return F.format_string(f"%0{width}d", _col(c))
