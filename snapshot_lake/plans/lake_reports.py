"""Reports over the lake's object listing: snapshot discovery, inventory, small files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.sources.listing import latest_complete_run_date, latest_in_listing
from snapshot_lake.sources.tables import landed_pages, object_listing

TARGET_FILE_BYTES = 134_217_728


def lake_inventory(listing: DataFrame) -> DataFrame:
    """Objects, bytes and newest write per bucket, dataset and date folder."""
    key = F.col("object_key")
    pattern = r"(?:^|/)(?:run_date|ingestion_date)=([^/]*)"
    folder = F.when(key.rlike(pattern), F.regexp_extract(key, pattern, 1))
    return (
        listing.select(
            "bucket",
            F.substring_index(key, "/", 1).alias("dataset"),
            folder.alias("date_folder"),
            "size_bytes",
            "last_modified",
        )
        .groupBy("bucket", "dataset", "date_folder")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum("size_bytes").cast("long").alias("bytes"),
            F.max("last_modified").alias("newest"),
        )
    )


def small_files(listing: DataFrame, bucket: str, dataset: str, target: int = TARGET_FILE_BYTES) -> DataFrame:
    """Silver partitions with two or more data files whose mean size is under target."""
    pattern = "^" + re.escape(dataset) + r"/ingestion_date=([^/]*)/country=([^/]*)/state=([^/]*)/[^/]*\.parquet\z"
    key = F.col("object_key")
    files = listing.where((F.col("bucket") == F.lit(bucket)) & key.rlike(pattern)).select(
        F.regexp_extract(key, pattern, 1).alias("ingestion_date"),
        F.regexp_extract(key, pattern, 2).alias("country"),
        F.regexp_extract(key, pattern, 3).alias("state"),
        "size_bytes",
    )
    return (
        files.groupBy("ingestion_date", "country", "state")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("long").alias("total_bytes"))
        .withColumn("mean_bytes", F.col("total_bytes") / F.col("files"))
        .where((F.col("files") >= 2) & (F.col("mean_bytes") < F.lit(float(target))))
    )


def run_latest_bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest well-formed run_date folder of the dataset in the Bronze bucket."""
    _, df = latest_in_listing(
        object_listing(spark, tables_dir), spec.BRONZE_BUCKET, spec.DATASET, "run_date", "latest_run_date"
    )
    return df


def run_latest_silver_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest well-formed ingestion_date folder of the dataset in the Silver bucket."""
    _, df = latest_in_listing(
        object_listing(spark, tables_dir),
        spec.SILVER_BUCKET,
        spec.DATASET,
        "ingestion_date",
        "latest_ingestion_date",
        require_rest=False,
    )
    return df


def run_latest_complete_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest run date whose Bronze folder holds its manifest."""
    return latest_complete_run_date(object_listing(spark, tables_dir), spec.BRONZE_BUCKET, spec.DATASET)


def run_lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake_inventory(object_listing(spark, tables_dir))


def run_small_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return small_files(object_listing(spark, tables_dir), spec.SILVER_BUCKET, spec.DATASET)


LATEST_BRONZE_SNAPSHOT_SQL = f"""
SELECT max(d) AS latest_run_date FROM (
  SELECT regexp_extract(object_key, '^{spec.DATASET}/run_date=([^/]*)/', 1) AS d
  FROM object_listing
  WHERE bucket = '{spec.BRONZE_BUCKET}' AND starts_with(object_key, '{spec.DATASET}/run_date=')
    AND regexp_matches(object_key, '^{spec.DATASET}/run_date=[^/]*/')
) WHERE regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"""

LATEST_SILVER_SNAPSHOT_SQL = f"""
SELECT max(d) AS latest_ingestion_date FROM (
  SELECT regexp_extract(object_key, '^{spec.DATASET}/ingestion_date=([^/]*)', 1) AS d
  FROM object_listing
  WHERE bucket = '{spec.SILVER_BUCKET}' AND starts_with(object_key, '{spec.DATASET}/ingestion_date=')
) WHERE regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"""

LATEST_COMPLETE_SNAPSHOT_SQL = f"""
SELECT max(regexp_extract(object_key, '^{spec.DATASET}/run_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/manifest\\.json$', 1))
       AS latest_run_date
FROM object_listing
WHERE bucket = '{spec.BRONZE_BUCKET}'
  AND regexp_full_match(object_key, '{spec.DATASET}/run_date=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/manifest\\.json')
HAVING count(*) > 0"""

LAKE_INVENTORY_SQL = r"""
SELECT bucket, split_part(object_key, '/', 1) AS dataset,
       CASE WHEN regexp_matches(object_key, '(^|/)(run_date|ingestion_date)=')
            THEN regexp_extract(object_key, '(^|/)(run_date|ingestion_date)=([^/]*)', 3) END AS date_folder,
       count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes, max(last_modified) AS newest
FROM object_listing GROUP BY ALL"""

SMALL_FILES_REPORT_SQL = f"""
SELECT ingestion_date, country, state, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       sum(size_bytes) / count(*) AS mean_bytes
FROM (
  SELECT regexp_extract(object_key, '^{spec.DATASET}/ingestion_date=([^/]*)/country=([^/]*)/state=([^/]*)/[^/]*\\.parquet$', 1) AS ingestion_date,
         regexp_extract(object_key, '^{spec.DATASET}/ingestion_date=([^/]*)/country=([^/]*)/state=([^/]*)/[^/]*\\.parquet$', 2) AS country,
         regexp_extract(object_key, '^{spec.DATASET}/ingestion_date=([^/]*)/country=([^/]*)/state=([^/]*)/[^/]*\\.parquet$', 3) AS state,
         size_bytes
  FROM object_listing
  WHERE bucket = '{spec.SILVER_BUCKET}'
    AND regexp_matches(object_key, '^{spec.DATASET}/ingestion_date=[^/]*/country=[^/]*/state=[^/]*/[^/]*\\.parquet$')
) GROUP BY ALL
HAVING count(*) >= 2 AND sum(size_bytes) / count(*) < {TARGET_FILE_BYTES}"""


def partition_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files and bytes per (ingestion_date, country, state) folder of a written table.

    Spark lists the files (binaryFile with only path and length selected reads
    no content); values are taken from the folder names as written.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path", "length")
    )
    pattern = r"/ingestion_date=([^/]*)/country=([^/]*)/state=([^/]*)/[^/]*$"
    return (
        files.select(
            *[F.regexp_extract("path", pattern, i).alias(c) for i, c in enumerate(spec.PARTITION_KEYS, start=1)],
            "length",
        )
        .groupBy(*spec.PARTITION_KEYS)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
    )


def run_silver_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per partition of the lake's Silver table."""
    from snapshot_lake.plans.lake_tables import lake_tables

    return partition_files(spark, lake_tables(spark, tables_dir)["silver"])


def listing_vs_landing(listing: DataFrame, pages: DataFrame, bucket: str, dataset: str) -> DataFrame:
    """Per run date: pages in the bucket listing, pages landed, and pages only in one of them."""
    pattern = "^" + re.escape(dataset) + r"/run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/page=([0-9]+)/[^/]+$"
    key = F.col("object_key")
    listed = (
        listing.where((F.col("bucket") == F.lit(bucket)) & key.rlike(pattern))
        .select(F.regexp_extract(key, pattern, 1).alias("run_date"), F.regexp_extract(key, pattern, 2).cast("int").alias("page"))
        .distinct()
        .withColumn("in_listing", F.lit(True))
    )
    landed = (
        pages.where(F.col("run_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
        .select("run_date", "page")
        .distinct()
        .withColumn("in_landing", F.lit(True))
    )
    both = listed.join(landed, ["run_date", "page"], "full_outer")
    return both.groupBy("run_date").agg(
        F.count(F.col("in_listing")).alias("listed_pages"),
        F.count(F.col("in_landing")).alias("landed_pages"),
        F.count(F.when(F.col("in_landing").isNull(), True)).alias("only_listed"),
        F.count(F.when(F.col("in_listing").isNull(), True)).alias("only_landed"),
    )


def run_listing_vs_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze page objects in the lake listing against the landed pages, per run date."""
    return listing_vs_landing(object_listing(spark, tables_dir), landed_pages(spark, tables_dir), spec.BRONZE_BUCKET, spec.DATASET)


LISTING_VS_LANDING_SQL = f"""
WITH l AS (
  SELECT DISTINCT regexp_extract(object_key, '^{spec.DATASET}/run_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/page=([0-9]+)/[^/]+$', 1) AS run_date,
         CAST(regexp_extract(object_key, '^{spec.DATASET}/run_date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/page=([0-9]+)/[^/]+$', 2) AS INTEGER) AS page
  FROM object_listing
  WHERE bucket = '{spec.BRONZE_BUCKET}'
    AND regexp_matches(object_key, '^{spec.DATASET}/run_date=[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/page=[0-9]+/[^/]+$')
), p AS (
  SELECT DISTINCT run_date, page FROM landed_pages
  WHERE regexp_full_match(run_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
)
SELECT coalesce(l.run_date, p.run_date) AS run_date, count(l.page) AS listed_pages, count(p.page) AS landed_pages,
       count(*) FILTER (WHERE p.page IS NULL) AS only_listed, count(*) FILTER (WHERE l.page IS NULL) AS only_landed
FROM l FULL OUTER JOIN p ON l.run_date = p.run_date AND l.page = p.page
GROUP BY 1"""
