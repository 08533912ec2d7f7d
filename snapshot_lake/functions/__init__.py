"""Column expressions shared by the operators; all are built-in Spark functions."""

from snapshot_lake.functions.text import (
    is_iso_date,
    normalize_name,
    parse_decimal,
    trim_spaces,
    zero_pad,
)
from snapshot_lake.functions.time import (
    date_start_micros,
    iso_utc_timestamp,
    micros,
)

__all__ = [
    "date_start_micros",
    "is_iso_date",
    "iso_utc_timestamp",
    "micros",
    "normalize_name",
    "parse_decimal",
    "trim_spaces",
    "zero_pad",
]
