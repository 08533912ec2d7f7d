"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DDTHH:MM:SSZ' as a UTC instant; anything else is NULL."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(c.rlike(ISO_UTC_PATTERN), parsed)


def micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_col(c))


def date_start_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of 00:00 UTC of a 'YYYY-MM-DD' text."""
    d = F.try_to_date(_col(c), "yyyy-MM-dd")
    return F.unix_date(d).cast("long") * F.lit(86_400_000_000)
