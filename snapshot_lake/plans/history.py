"""Backfills, catalog tables and history over all Silver and Gold dates."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_lake import spec
from snapshot_lake.lake import partition_folders, run_folder
from snapshot_lake.operators import history
from snapshot_lake.plans import jobs, layers
from snapshot_lake.plans.daily import cleaning_sql
from snapshot_lake.plans.lake_tables import adopt, lake_tables
from snapshot_lake.sources import catalog
from snapshot_lake.sources.tables import brewery_records

RANGE_LO = "2025-08-05"
RANGE_HI = "2025-08-10"


def _silver_written(spark: SparkSession, tables_dir: str) -> str:
    return lake_tables(spark, tables_dir)["silver"]


def _gold_written(spark: SparkSession, tables_dir: str) -> str:
    return lake_tables(spark, tables_dir, ("silver", "gold"))["gold"]


def run_silver_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt for every well-formed run date in one job, read back."""
    root = run_folder(spark, "silver")
    jobs.silver_backfill(spark, brewery_records(spark, tables_dir), root)
    adopt(spark, tables_dir, "silver", root)
    return layers.read_silver(spark, root)


def run_gold_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt for every date of the lake's Silver table, read back."""
    gold_root = run_folder(spark, "gold")
    jobs.gold_backfill(spark, _silver_written(spark, tables_dir), gold_root)
    adopt(spark, tables_dir, "gold", gold_root)
    return layers.read_gold(spark, gold_root)


def run_gold_history_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of totals per country and state."""
    return history.totals_trend(layers.read_gold(spark, _gold_written(spark, tables_dir)))


def run_gold_type_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts by type in lower case, and how far other spellings split them."""
    return history.fold_types(layers.read_gold(spark, _gold_written(spark, tables_dir)))


def run_type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How breweries move between types over all Silver dates, per country."""
    return history.type_transitions(layers.read_silver(spark, _silver_written(spark, tables_dir)))


def fill_snapshot_gaps(spark: SparkSession, silver: DataFrame, base: str) -> DataFrame:
    """Write Silver with the gaps of partial snapshots filled, and Gold counted from it, below `base`; returns that Gold.

    Silver itself stays as it is.
    """
    filled, root = history.fill_gaps(silver), f"{base}/silver_filled"
    layers.write_partitioned(filled, root, buckets=layers.file_buckets(filled, spec.PARTITION_KEYS))
    keys = ["ingestion_date", "country", "state", "brewery_type"]
    counts = spark.read.schema(filled.schema).parquet(root).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("breweries_count"), F.count_if("carried").alias("carried_count")
    )
    layers.write_partitioned(counts, f"{base}/gold_filled")
    return spark.read.schema(counts.schema).parquet(f"{base}/gold_filled").select(*counts.columns)


def run_snapshot_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts with breweries carried over the dates on which a partial snapshot lost them."""
    return fill_snapshot_gaps(spark, layers.read_silver(spark, _silver_written(spark, tables_dir)), run_folder(spark, "gaps"))


def run_gold_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written Gold totals against written Silver row counts."""
    silver_root, gold_root = _silver_written(spark, tables_dir), _gold_written(spark, tables_dir)
    return history.reconcile(layers.read_silver(spark, silver_root), layers.read_gold(spark, gold_root))


def run_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.changes(layers.read_silver(spark, _silver_written(spark, tables_dir)))


_SILVER_FIELDS = {f.name: f for f in spec.SILVER_SCHEMA.fields}

DIFFERENCE_SCHEMA = T.StructType([_SILVER_FIELDS.get(c, T.StructField(c, T.StringType())) for c in history.DIFFERENCE_COLUMNS])


def record_differences(spark: SparkSession, silver_root: str, root: str, dates: Collection[str] | None = None) -> list[str]:
    """Merge Silver dates into the table of differences below `root`; returns the dates merged.

    By default these are the dates not merged yet, so a run after a stop goes on
    where the last one ended.  Each date has a folder with only the ids that
    differ from the Silver date before, and merging it again replaces that folder.
    Only the dates asked for and their neighbours are read: the date after a
    merged one is compared anew, so a date that comes late falls into place.
    """
    known = sorted(partition_folders(spark, silver_root, "ingestion_date"))
    merged, following = partition_folders(spark, root, "ingestion_date"), dict(pairwise(known))
    asked = set(known).difference(merged) if dates is None else set(known).intersection(dates)
    due = sorted(asked | {following[d] for d in asked if following.get(d) in merged})
    if not due:
        return []
    silver = layers.scan_dates(spark, silver_root, spec.SILVER_SCHEMA, lambda d: d in due or following.get(d) in due)
    found = history.differences(silver).where(F.col("ingestion_date").isin(due))
    # A row without an id marks the date as merged, also where nothing differs.
    marks = spark.createDataFrame([(d,) for d in due], "ingestion_date string")
    layers.write_partitioned(
        found.unionByName(marks, allowMissingColumns=True), root, ["ingestion_date"], buckets=layers.file_buckets(silver, ["ingestion_date"])
    )
    return due


def read_differences(spark: SparkSession, root: str) -> DataFrame:
    return layers.scan_dates(spark, root, DIFFERENCE_SCHEMA, lambda d: True).select(*history.DIFFERENCE_COLUMNS)


def brewery_versions(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of each brewery over the merged dates."""
    return history.versions(read_differences(spark, root))


def current_breweries(spark: SparkSession, root: str) -> DataFrame:
    """One row per brewery ever seen, as the merged dates left it."""
    return history.current_rows(read_differences(spark, root), max(partition_folders(spark, root, "ingestion_date"), default=""))


def run_brewery_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of each brewery: all dates but the last merged at once, then the last as a daily run does."""
    return brewery_versions(spark, _merge_as_days_come(spark, tables_dir))


def run_current_breweries_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current brewery table after merging every Silver date."""
    return current_breweries(spark, _merge_as_days_come(spark, tables_dir))


def _merge_as_days_come(spark: SparkSession, tables_dir: str) -> str:
    silver_root, root = _silver_written(spark, tables_dir), run_folder(spark, "differences")
    record_differences(spark, silver_root, root, sorted(partition_folders(spark, silver_root, "ingestion_date"))[:-1])
    record_differences(spark, silver_root, root)
    return root


def run_date_bounded_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of 2025-08-05 through 2025-08-10, reading only those dates."""
    return layers.read_silver_between(spark, _silver_written(spark, tables_dir), RANGE_LO, RANGE_HI)


def _run_tag() -> str:
    return uuid.uuid4().hex[:12]


def run_catalog_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver registered as an external partitioned table and read by name."""
    root = _silver_written(spark, tables_dir)
    name = catalog.register_silver(spark, root, table=f"open_breweries_{_run_tag()}")
    catalog.register_silver(spark, root, table=name.split(".")[1])
    return spark.table(name).select(*spec.SILVER_COLUMNS)


def run_catalog_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold registered as an external partitioned Parquet table and read by name."""
    gold_root = _gold_written(spark, tables_dir)
    name = catalog.register_gold(spark, gold_root, table=f"open_breweries_agg_{_run_tag()}")
    return spark.table(name).select(*spec.GOLD_COLUMNS)


def run_catalog_recover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows visible by name before and after recovering partitions."""
    root = _silver_written(spark, tables_dir)
    name = catalog.register_silver(spark, root, table=f"open_breweries_{_run_tag()}", recover=False)
    before = spark.table(name).count()
    catalog.recover_partitions(spark, name)
    catalog.recover_partitions(spark, name)
    after = spark.table(name).count()
    return spark.createDataFrame([("before", before), ("after", after)], "phase string, row_count bigint")


# DuckDB statements over the input tables that state what the queries above
# return; the tests compare each query with its statement.

_ISO = "regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
_ATTRS = list(spec.ATTRIBUTE_COLUMNS)


def _differs(a: str, b: str) -> str:
    return " OR ".join(f"{a}.{c} IS DISTINCT FROM {b}.{c}" for c in _ATTRS)


SILVER_BACKFILL_SQL = f"""
SELECT id, name, brewery_type, street, city, postal_code, longitude, latitude, phone, website_url,
       run_date AS ingestion_date, nullif(country, '') AS country, nullif(state, '') AS state
FROM ({cleaning_sql(_ISO, snapshot_col='run_date')})"""

GOLD_BACKFILL_SQL = f"""
SELECT brewery_type, CAST(count(*) AS BIGINT) AS breweries_count, ingestion_date, country, state
FROM ({SILVER_BACKFILL_SQL}) GROUP BY ALL"""

GOLD_HISTORY_TREND_SQL = f"""
WITH t AS (
  SELECT ingestion_date, country, state, CAST(sum(breweries_count) AS BIGINT) AS total
  FROM ({GOLD_BACKFILL_SQL}) GROUP BY ALL
), d AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS prev_d FROM (SELECT DISTINCT ingestion_date AS d FROM t)
)
SELECT t.ingestion_date, t.country, t.state, t.total,
       CASE WHEN d.prev_d IS NOT NULL THEN coalesce(p.total, 0) END AS previous_total,
       t.total - CASE WHEN d.prev_d IS NOT NULL THEN coalesce(p.total, 0) END AS delta
FROM t JOIN d ON t.ingestion_date = d.d
LEFT JOIN t AS p ON p.ingestion_date = d.prev_d AND p.country IS NOT DISTINCT FROM t.country
                AND p.state IS NOT DISTINCT FROM t.state"""

GOLD_TYPE_NORMALIZATION_SQL = f"""
SELECT ingestion_date, country, state, lower(brewery_type) AS brewery_type, CAST(sum(breweries_count) AS BIGINT) AS breweries_count,
       count(DISTINCT brewery_type) AS spellings,
       CAST(coalesce(sum(breweries_count) FILTER (WHERE brewery_type <> lower(brewery_type)), 0) AS BIGINT) AS respelled_count
FROM ({GOLD_BACKFILL_SQL}) AS g GROUP BY ingestion_date, country, state, lower(g.brewery_type)"""

GOLD_RECONCILE_SQL = f"""
SELECT ingestion_date, country, state, count(*) AS silver_rows, count(*) AS gold_total, true AS equal
FROM ({SILVER_BACKFILL_SQL}) GROUP BY ALL"""

_SILVER_IDS = f"(SELECT * FROM ({SILVER_BACKFILL_SQL}) WHERE id IS NOT NULL)"

TYPE_TRANSITIONS_SQL = f"""
WITH r AS (SELECT id, country, lower(brewery_type) AS to_type, lag(lower(brewery_type)) OVER (PARTITION BY id ORDER BY ingestion_date) AS from_type
           FROM {_SILVER_IDS} WHERE brewery_type IS NOT NULL)
SELECT country, from_type, to_type, count(*) AS moves, count(DISTINCT id) AS breweries FROM r WHERE from_type <> to_type GROUP BY ALL"""

SNAPSHOT_GAP_FILL_SQL = f"""
WITH s AS ({SILVER_BACKFILL_SQL}),
d AS (SELECT DISTINCT ingestion_date AS d FROM s),
span AS (SELECT id, min(ingestion_date) AS lo, max(ingestion_date) AS hi FROM s WHERE id IS NOT NULL GROUP BY id),
gaps AS (SELECT id, d FROM span JOIN d ON d > lo AND d < hi EXCEPT SELECT id, ingestion_date FROM s),
filled AS (
  SELECT ingestion_date, country, state, brewery_type, 0 AS carried FROM s
  UNION ALL
  SELECT d, country, state, brewery_type, 1 FROM gaps JOIN s ON s.id = gaps.id AND s.ingestion_date < d
  QUALIFY row_number() OVER (PARTITION BY gaps.id, d ORDER BY s.ingestion_date DESC) = 1)
SELECT ingestion_date, country, state, brewery_type, count(*) AS breweries_count, CAST(sum(carried) AS BIGINT) AS carried_count
FROM filled GROUP BY ALL"""

SNAPSHOT_CHANGES_SQL = f"""
WITH s AS {_SILVER_IDS},
d AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev_d FROM (SELECT DISTINCT ingestion_date AS d FROM ({SILVER_BACKFILL_SQL}))),
cur AS (SELECT d.d AS dt, d.prev_d AS prev, s.* FROM s JOIN d ON s.ingestion_date = d.d WHERE d.prev_d IS NOT NULL),
pr AS (SELECT d.d AS dt, d.prev_d AS prev, s.* FROM s JOIN d ON s.ingestion_date = d.prev_d)
SELECT coalesce(c.dt, p.dt) AS ingestion_date, coalesce(c.prev, p.prev) AS previous_date,
       coalesce(c.id, p.id) AS id,
       CASE WHEN p.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur AS c FULL OUTER JOIN pr AS p ON c.dt = p.dt AND c.id = p.id
WHERE p.id IS NULL OR c.id IS NULL OR {_differs('c', 'p')}"""

BREWERY_SCD2_SQL = f"""
WITH s AS {_SILVER_IDS},
d AS (SELECT d, row_number() OVER (ORDER BY d) AS idx, lead(d) OVER (ORDER BY d) AS next_d
      FROM (SELECT DISTINCT ingestion_date AS d FROM ({SILVER_BACKFILL_SQL}))),
x AS (SELECT s.*, d.idx FROM s JOIN d ON s.ingestion_date = d.d),
y AS (SELECT *, lag(idx) OVER w AS p_idx, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in _ATTRS)}
      FROM x WINDOW w AS (PARTITION BY id ORDER BY idx)),
z AS (SELECT *, sum(CASE WHEN p_idx = idx - 1 AND NOT ({' OR '.join(f'{c} IS DISTINCT FROM p_{c}' for c in _ATTRS)})
                         THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS v
      FROM y),
g AS (SELECT id, v, min(ingestion_date) AS valid_from, max(idx) AS end_idx,
             {', '.join(f'any_value({c}) AS {c}' for c in _ATTRS)}
      FROM z GROUP BY id, v)
SELECT g.id, g.valid_from, d.next_d AS valid_to, d.next_d IS NULL AS is_current,
       {', '.join(f'g.{c}' for c in _ATTRS)}
FROM g JOIN d ON d.idx = g.end_idx"""

CURRENT_BREWERIES_UPSERT_SQL = f"""
WITH s AS {_SILVER_IDS}
SELECT id, {', '.join(f'arg_max_null({c}, ingestion_date) AS {c}' for c in _ATTRS)},
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       max(ingestion_date) = (SELECT max(ingestion_date) FROM ({SILVER_BACKFILL_SQL})) AS active
FROM s GROUP BY id"""

DATE_BOUNDED_SCAN_SQL = f"""
SELECT * FROM ({SILVER_BACKFILL_SQL}) WHERE ingestion_date BETWEEN '{RANGE_LO}' AND '{RANGE_HI}'"""

CATALOG_SILVER_SQL = SILVER_BACKFILL_SQL

CATALOG_GOLD_SQL = GOLD_BACKFILL_SQL

CATALOG_RECOVER_SQL = f"""
SELECT 'before' AS phase, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'after', count(*) FROM ({SILVER_BACKFILL_SQL})"""
