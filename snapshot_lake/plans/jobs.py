"""The daily jobs: Bronze records to Silver, Silver to Gold, and backfills.

Jobs take their inputs as DataFrames or table roots and return what they
wrote as a small summary; only scalars (a date, a row count) come back to
the Spark driver.
"""

from __future__ import annotations

import argparse
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.functions.text import is_iso_date
from snapshot_lake.lake import partition_folders
from snapshot_lake.operators.aggregate import gold_counts
from snapshot_lake.operators.clean import silver_history_of_stored, silver_partition_weights, silver_rows, silver_transform
from snapshot_lake.plans import layers
from snapshot_lake.sources.listing import SnapshotNotFound


@dataclass
class JobResult:
    ingestion_date: str | None
    rows_written: int
    rows_per_date: dict[str, int] = field(default_factory=dict)


def latest_run_date(records: DataFrame) -> str:
    """Greatest run_date shaped YYYY-MM-DD among Bronze records; error if none."""
    latest = records.where(is_iso_date("run_date")).agg(F.max("run_date").alias("d")).first()["d"]
    if latest is None:
        raise SnapshotNotFound("no well-formed run_date among the Bronze records")
    return latest


def latest_silver_date(spark: SparkSession, silver_root: str) -> str:
    """Greatest ingestion_date of a Silver table, from its folders; no data file is listed."""
    held = partition_folders(spark, silver_root, "ingestion_date")
    if not held:
        raise SnapshotNotFound(f"no snapshot folder under {silver_root}")
    dated = [d for d in held if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", d)]
    if not dated:
        raise SnapshotNotFound(f"no well-formed YYYY-MM-DD snapshot folder under {silver_root}")
    return max(dated)


def bronze_to_silver(
    spark: SparkSession,
    records: DataFrame,
    silver_root: str,
    ingestion_date: str | None = None,
    replace: str = "partitions",
) -> JobResult:
    """Clean one snapshot and write it to Silver; the latest date by default.

    replace='partitions' overwrites only the (country, state) partitions the
    snapshot has; replace='date' also removes partitions of that date that
    the new snapshot no longer has.
    """
    d = ingestion_date or latest_run_date(records)
    rows = silver_rows(records, d)
    weights = silver_partition_weights(records.where(F.col("run_date") == F.lit(d)))
    if replace == "date":
        n = layers.replace_date(rows, silver_root, d, layers.file_buckets(weights, ["country", "state"]))
    else:
        n = layers.write_silver(rows, silver_root, buckets=layers.file_buckets(weights, spec.PARTITION_KEYS))
    return JobResult(d, n, {d: n})


def silver_to_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    ingestion_date: str | None = None,
    fmt: str = "parquet",
) -> JobResult:
    """Count one Silver date per country, state and type and write it to Gold."""
    d = ingestion_date or latest_silver_date(spark, silver_root)
    counts = gold_counts(layers.read_silver(spark, silver_root, d))
    n = layers.write_gold(counts, gold_root, fmt=fmt)
    return JobResult(d, n, {d: n})


def silver_backfill(spark: SparkSession, records: DataFrame, silver_root: str) -> JobResult:
    """Rebuild Silver for every well-formed run date in one distributed pass."""
    buckets = layers.file_buckets(silver_partition_weights(records), spec.PARTITION_KEYS)
    counts = layers.write_counted(silver_history_of_stored(records), silver_root, spec.PARTITION_KEYS, buckets=buckets)
    return JobResult(None, sum(counts.values()), counts)


def gold_backfill(spark: SparkSession, silver_root: str, gold_root: str, fmt: str = "parquet") -> JobResult:
    """Rebuild Gold counts for every Silver date in one job."""
    n = layers.write_gold(gold_counts(layers.read_silver(spark, silver_root)), gold_root, fmt=fmt)
    return JobResult(None, n)


def discover_only(records: DataFrame, ingestion_date: str | None = None) -> DataFrame:
    """What the Silver job would write for a date: input rows and Silver rows.

    Nothing is written.  Both counts come from one read of that date's records.
    """
    d = ingestion_date or latest_run_date(records)
    snapshot = records.where(F.col("run_date") == F.lit(d))
    input_rows = snapshot.count()
    silver = silver_transform(snapshot.select(*spec.BRONZE_FIELDS))
    return silver.agg(F.count(F.lit(1)).alias("silver_rows")).select(
        F.lit(d).alias("run_date"), F.lit(input_rows).cast("long").alias("input_rows"), "silver_rows"
    )


def parse_job_args(argv: list[str] | None = None) -> argparse.Namespace:
    """Arguments of the Silver job: an optional date and discover-only mode."""
    p = argparse.ArgumentParser(prog="silver-job", description="Clean a Bronze snapshot into Silver.")
    p.add_argument("--ingestion_date", "--ingestion-date", dest="ingestion_date", default=None)
    p.add_argument("--discover_only", "--discover-only", dest="discover_only", action="store_true")
    p.add_argument("--records", default=None, help="Bronze records table (Parquet)")
    p.add_argument("--silver_root", "--silver-root", dest="silver_root", default=None)
    return p.parse_args(argv)


def silver_job_main(spark: SparkSession, records: DataFrame, argv: list[str] | None = None, silver_root: str | None = None):
    """Run the Silver job from command-line style arguments."""
    args = parse_job_args(argv)
    if args.discover_only:
        return discover_only(records, args.ingestion_date)
    root = args.silver_root or silver_root
    if root is None:
        raise ValueError("a Silver root is required unless --discover_only is given")
    return bronze_to_silver(spark, records, root, args.ingestion_date)
