"""The daily Silver and Gold layers and the queries served from them.

Functions named `run_*` take a session and the folder holding the lake's input
tables and return a DataFrame; jobs that write use a fresh folder under the
cluster's shared root.  Queries that only read "Silver of D" read the written
table of that date, which the first of them builds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.lake import run_folder
from snapshot_lake.operators.clean import dedup_by_name, silver_transform
from snapshot_lake.plans import jobs, layers, queries
from snapshot_lake.plans.lake_tables import table_of_date
from snapshot_lake.sources.tables import brewery_records

SNAPSHOT_DATE = "2025-08-16"
COUNTRY = "United States"
STATE = "California"
LISTED_STATES = ["California", "Texas", "New York", "Florida", "Colorado"]


def silver_of(spark: SparkSession, tables_dir: str, ingestion_date: str = SNAPSHOT_DATE) -> DataFrame:
    """Silver of one date from the written table, so that filters on place read only their partitions."""
    return layers.read_silver(spark, table_of_date(spark, tables_dir, "silver", ingestion_date), ingestion_date)


def gold_of(spark: SparkSession, tables_dir: str, ingestion_date: str = SNAPSHOT_DATE) -> DataFrame:
    """Gold of one date from the written table."""
    return layers.read_gold(spark, table_of_date(spark, tables_dir, "gold", ingestion_date), ingestion_date)


def run_silver_transform(spark: SparkSession, tables_dir: str, ingestion_date: str = SNAPSHOT_DATE) -> DataFrame:
    """Clean one Bronze snapshot: trim, parse coordinates, default place, latest per id."""
    records = brewery_records(spark, tables_dir)
    return silver_transform(records.where(F.col("run_date") == ingestion_date).select(*spec.BRONZE_FIELDS))


def run_dedup_by_name(spark: SparkSession, tables_dir: str, ingestion_date: str = SNAPSHOT_DATE) -> DataFrame:
    """Clean a snapshot as if it had no version column: the greatest name wins."""
    records = brewery_records(spark, tables_dir)
    return dedup_by_name(records.where(F.col("run_date") == ingestion_date).select(*spec.BRONZE_FIELDS))


def run_bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Silver job on the latest snapshot; returns the table read back."""
    root = run_folder(spark, "silver")
    result = jobs.bronze_to_silver(spark, brewery_records(spark, tables_dir), root)
    return layers.read_silver(spark, root, result.ingestion_date)


def run_silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Gold job: Silver job first, then counts of the latest Silver date."""
    base = run_folder(spark, "daily")
    silver_root, gold_root = f"{base}/silver", f"{base}/gold"
    jobs.bronze_to_silver(spark, brewery_records(spark, tables_dir), silver_root)
    result = jobs.silver_to_gold(spark, silver_root, gold_root)
    return layers.read_gold(spark, gold_root, result.ingestion_date)


def run_silver_job_discover_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver job with --discover_only: the date and counts it would write."""
    return jobs.silver_job_main(spark, brewery_records(spark, tables_dir), ["--discover_only"])


def run_partition_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All Silver rows of 2025-08-16 / Germany / Bayern."""
    return queries.partition_slice(silver_of(spark, tables_dir), SNAPSHOT_DATE, "Germany", "Bayern")


def run_silver_slice_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.silver_slice_preview(silver_of(spark, tables_dir), SNAPSHOT_DATE, COUNTRY, STATE, 10)


def run_silver_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.silver_preview(silver_of(spark, tables_dir), SNAPSHOT_DATE, 20)


def run_top_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.top_segments(gold_of(spark, tables_dir), SNAPSHOT_DATE, 20)


def run_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.top_states(gold_of(spark, tables_dir), SNAPSHOT_DATE, COUNTRY, LISTED_STATES, 10)


def run_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.top_cities(silver_of(spark, tables_dir), SNAPSHOT_DATE, COUNTRY, STATE, 3, 20)


def run_types_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.types_per_state(gold_of(spark, tables_dir), SNAPSHOT_DATE, COUNTRY)


def run_gold_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.gold_rollup(gold_of(spark, tables_dir), SNAPSHOT_DATE)


# DuckDB statements over the input tables that state what the queries above
# return; the tests compare each query with its statement.

def cleaning_sql(where: str, with_version: bool = True, snapshot_col: str = "") -> str:
    decimal = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
    coord = (
        "CASE WHEN regexp_full_match(trim({c}, ' '), " + decimal + ") "
        "THEN CAST(trim({c}, ' ') AS DOUBLE) END AS {c}"
    )
    order = ["updated_at"] if with_version else []
    order += ["name", "brewery_type", "street", "city", "state", "postal_code", "country",
              "longitude", "latitude", "phone", "website_url"]
    snap = f"{snapshot_col}, " if snapshot_col else ""
    part = f"{snapshot_col}, " if snapshot_col else ""
    return f"""
SELECT {snap}id, name, brewery_type, street, city, state, postal_code, country,
       longitude, latitude, phone, website_url
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY {part}id ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in order)}) AS rn
  FROM (
    SELECT {snap}trim(id, ' ') AS id, trim(name, ' ') AS name, trim(brewery_type, ' ') AS brewery_type,
           trim(street, ' ') AS street, trim(city, ' ') AS city,
           coalesce(trim(state, ' '), 'Unknown') AS state, trim(postal_code, ' ') AS postal_code,
           coalesce(trim(country, ' '), 'Unknown') AS country,
           {coord.format(c='longitude')}, {coord.format(c='latitude')},
           trim(phone, ' ') AS phone, trim(website_url, ' ') AS website_url
           {', updated_at' if with_version else ''}
    FROM brewery_records WHERE {where}
  )
) WHERE rn = 1"""


SILVER_TRANSFORM_SQL = cleaning_sql(f"run_date = '{SNAPSHOT_DATE}'")

DEDUP_BY_NAME_SQL = cleaning_sql(f"run_date = '{SNAPSHOT_DATE}'", with_version=False)

SILVER_OF_DATE_SQL = f"""
SELECT id, name, brewery_type, street, city, postal_code, longitude, latitude, phone, website_url,
       '{SNAPSHOT_DATE}' AS ingestion_date, nullif(country, '') AS country, nullif(state, '') AS state
FROM ({SILVER_TRANSFORM_SQL})"""

GOLD_OF_DATE_SQL = f"""
SELECT brewery_type, CAST(count(*) AS BIGINT) AS breweries_count, ingestion_date, country, state
FROM ({SILVER_OF_DATE_SQL}) GROUP BY ALL"""

BRONZE_TO_SILVER_SQL = f"""
SELECT * FROM ({SILVER_OF_DATE_SQL})
WHERE ingestion_date = (SELECT max(run_date) FROM brewery_records
                        WHERE regexp_full_match(run_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))"""

SILVER_TO_GOLD_SQL = GOLD_OF_DATE_SQL

PARTITION_SLICE_SQL = f"""
SELECT * FROM ({SILVER_OF_DATE_SQL}) WHERE country = 'Germany' AND state = 'Bayern'"""

TOP_SEGMENTS_SQL = f"""
SELECT country, state, brewery_type, breweries_count FROM ({GOLD_OF_DATE_SQL})
ORDER BY breweries_count DESC, country ASC NULLS LAST, state ASC NULLS LAST,
         brewery_type ASC NULLS LAST
LIMIT 20"""

TOP_STATES_SQL = f"""
SELECT state, CAST(sum(breweries_count) AS BIGINT) AS total_breweries FROM ({GOLD_OF_DATE_SQL})
WHERE country = '{COUNTRY}' AND state IN ({', '.join("'" + s + "'" for s in LISTED_STATES)})
GROUP BY state ORDER BY total_breweries DESC, state ASC NULLS LAST LIMIT 10"""

TOP_CITIES_SQL = f"""
SELECT city, count(*) AS breweries FROM ({SILVER_OF_DATE_SQL})
WHERE country = '{COUNTRY}' AND state = '{STATE}'
GROUP BY city HAVING count(*) >= 3
ORDER BY breweries DESC, city ASC NULLS LAST LIMIT 20"""

TYPES_PER_STATE_SQL = f"""
SELECT state, brewery_type, CAST(sum(breweries_count) AS BIGINT) AS total FROM ({GOLD_OF_DATE_SQL})
WHERE country = '{COUNTRY}' GROUP BY state, brewery_type
ORDER BY state ASC NULLS LAST, total DESC NULLS LAST, brewery_type ASC NULLS LAST"""

GOLD_ROLLUP_SQL = f"""
SELECT country, state, CAST(sum(breweries_count) AS BIGINT) AS total_breweries
FROM ({GOLD_OF_DATE_SQL}) GROUP BY country, state"""

SILVER_JOB_DISCOVER_ONLY_SQL = f"""
SELECT '{SNAPSHOT_DATE}' AS run_date,
       (SELECT count(*) FROM brewery_records WHERE run_date = '{SNAPSHOT_DATE}') AS input_rows,
       (SELECT count(*) FROM ({SILVER_TRANSFORM_SQL})) AS silver_rows"""
