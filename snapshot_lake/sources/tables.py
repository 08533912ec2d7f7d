"""Load the lake's input tables from a folder of Parquet files, one per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def brewery_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records: one row per page element with run_date, page and landed_at."""
    return read_table(spark, tables_dir, "brewery_records")


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page files as landed: object_key, run_date, page, landed_at and the raw body."""
    return read_table(spark, tables_dir, "landed_pages")


def run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-change events of pipeline runs with their nested detail."""
    return read_table(spark, tables_dir, "run_events")


def object_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects of the lake's buckets: key, bucket, size and last write."""
    return read_table(spark, tables_dir, "object_listing")


def bus_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of the event bus: delivery_id, received_at and the raw JSON body."""
    return read_table(spark, tables_dir, "bus_events")
