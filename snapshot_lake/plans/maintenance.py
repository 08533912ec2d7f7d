"""Table maintenance and model jobs over the lake's Silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.lake import run_folder
from snapshot_lake.operators.classify import fill_missing_types
from snapshot_lake.operators.graph import duplicate_clusters
from snapshot_lake.plans import layers
from snapshot_lake.plans.daily import silver_of
from snapshot_lake.plans.lake_tables import lake_tables


def compact(spark: SparkSession, source_root: str, target_root: str, max_files: int = 1) -> int:
    """Rewrite a Silver table into at most `max_files` files per partition.

    The rows go to a new location; readers switch by pointing the catalog
    view at it (`publish`), so they see either the old or the new files.
    Rows of a partition are spread over `max_files` tasks by a hash of the
    row, so a large partition is written by several tasks when allowed.
    """
    df = layers.read_silver(spark, source_root)
    keys = spec.PARTITION_KEYS
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if max_files > 1:
        salt = F.pmod(F.xxhash64(*spec.SILVER_DATA_COLUMNS), F.lit(max_files))
        df = df.repartition(tasks, *keys, salt)
    else:
        df = df.repartition(tasks, *keys)
    obs_rows = layers.write_partitioned(df, target_root, keys, replace="all")
    return obs_rows


def publish(spark: SparkSession, view: str, location: str) -> None:
    """Point a session view at a Silver location in one catalog update.

    Readers resolve the view when their query starts, so each sees either the
    old or the new files of every partition, never both.
    """
    layers.read_silver(spark, location).createOrReplaceTempView(view)


def run_silver_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's Silver rewritten with one file per partition and published."""
    source = lake_tables(spark, tables_dir)["silver"]
    target = run_folder(spark, "silver_compacted")
    view = f"silver_{target.rsplit('/', 1)[-1][:12]}"
    publish(spark, view, source)
    compact(spark, source, target, max_files=1)
    publish(spark, view, target)
    return spark.table(view).select(*spec.SILVER_COLUMNS)


def run_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of ids sharing a phone or website on the latest snapshot."""
    return duplicate_clusters(silver_of(spark, tables_dir))


def run_brewery_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted types for Silver rows of the latest snapshot that have none."""
    return fill_missing_types(silver_of(spark, tables_dir))


def run_nearest_breweries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest other breweries of every located brewery on the latest snapshot."""
    from snapshot_lake.operators.geo import located, nearest_neighbours

    return nearest_neighbours(located(silver_of(spark, tables_dir)), k=3)


# DuckDB statement over the input tables that states the nearest neighbours by
# comparing every pair of located breweries (fine for checking small inputs).

def _nearest_sql() -> str:
    from snapshot_lake.operators.geo import EARTH_RADIUS_KM
    from snapshot_lake.plans.daily import SILVER_OF_DATE_SQL

    pts = f"""(SELECT id, latitude AS lat, longitude AS lon FROM ({SILVER_OF_DATE_SQL})
      WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""
    dist = (
        f"2 * {EARTH_RADIUS_KM} * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + "
        "cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))"
    )
    return f"""
SELECT id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM (
  SELECT a.id, b.id AS neighbor_id, {dist} AS distance_km,
         row_number() OVER (PARTITION BY a.id ORDER BY {dist}, b.id) AS rank
  FROM {pts} AS a JOIN {pts} AS b ON a.id <> b.id
) WHERE rank <= 3"""


NEAREST_BREWERIES_SQL = _nearest_sql()
