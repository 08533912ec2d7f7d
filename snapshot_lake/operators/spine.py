"""Dense integer ranges per key, generated in bounded chunks across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense_range(bounds: DataFrame, keys: Sequence[str], lo: str, hi: str, out: str, chunk: int = 10_000) -> DataFrame:
    """One row per key and integer in [lo, hi].

    Each range is first cut into chunks of at most `chunk` values and the
    chunks are spread over tasks, so a key with a huge range never becomes a
    single task emitting all of it.
    """
    b = bounds.where(F.col(lo) <= F.col(hi)).select(*keys, F.col(lo).cast("long").alias("_lo"), F.col(hi).cast("long").alias("_hi"))
    chunks = b.select(
        *keys, "_lo", "_hi",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_hi") - F.col("_lo")) / chunk).cast("long"))).alias("_c"),
    ).repartition(*keys, "_c")
    start = F.col("_lo") + F.col("_c") * chunk
    end = F.least(F.col("_hi"), start + (chunk - 1))
    return chunks.select(*keys, F.explode(F.sequence(start, end)).alias(out))
