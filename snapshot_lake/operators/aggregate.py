"""Gold counts and the roll-ups queries take from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake import spec


def gold_counts(silver: DataFrame, dims: Sequence[str] = ("ingestion_date", "country", "state", "brewery_type")) -> DataFrame:
    """Rows per (date, country, state, type); NULL is a group of its own."""
    counted = silver.groupBy(*dims).agg(F.count(F.lit(1)).alias("breweries_count"))
    return counted.select(*[c for c in spec.GOLD_COLUMNS if c in counted.columns])
