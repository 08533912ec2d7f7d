"""Single steps of the pipeline, each run on its own over the input tables.

The daily jobs chain these steps; running one alone shows what it does to
the data (for example the Bronze records after trimming only) and lets each
be checked and timed by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.lake import run_folder
from snapshot_lake.operators.aggregate import gold_counts
from snapshot_lake.operators.clean import (
    cast_coordinates,
    fill_defaults,
    keep_latest,
    select_present,
    silver_history,
    silver_rows,
    trim_strings,
)
from snapshot_lake.plans import jobs, layers, refresh, sql_queries
from snapshot_lake.plans.daily import COUNTRY, LISTED_STATES, SNAPSHOT_DATE
from snapshot_lake.plans.events import alert_messages, failed_runs
from snapshot_lake.sources import bronze, catalog
from snapshot_lake.sources.events import read_run_events
from snapshot_lake.sources.tables import brewery_records, landed_pages


def run_trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records with every text field trimmed of U+0020 at both ends."""
    return trim_strings(brewery_records(spark, tables_dir))


def run_cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records with coordinates parsed to double (NULL when not a number)."""
    return cast_coordinates(brewery_records(spark, tables_dir))


def run_fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed Bronze records with a NULL country or state set to 'Unknown'."""
    return fill_defaults(trim_strings(brewery_records(spark, tables_dir)))


def run_select_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver output columns that the Bronze records carry, in Silver order."""
    return select_present(brewery_records(spark, tables_dir), spec.CLEAN_COLUMNS)


def run_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run date and trimmed id: the latest version, cleaned."""
    records = fill_defaults(cast_coordinates(trim_strings(brewery_records(spark, tables_dir))))
    return keep_latest(records, ["run_date", "id"], ["updated_at", "name"], ["run_date", *spec.CLEAN_COLUMNS])


def run_gold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per date, country, state and type over every Silver date."""
    return gold_counts(silver_history(brewery_records(spark, tables_dir)))


def run_city_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with at least three breweries on the latest snapshot, in every place."""
    silver = silver_rows(brewery_records(spark, tables_dir), SNAPSHOT_DATE)
    return (
        silver.groupBy("country", "state", "city")
        .agg(F.count(F.lit(1)).alias("breweries"))
        .where(F.col("breweries") >= 3)
    )


def run_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed, timed-out or aborted status events of the pipeline's state machine."""
    return failed_runs(read_run_events(spark, tables_dir))


def run_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows for the pipeline's failed runs, before delivery."""
    return alert_messages(read_run_events(spark, tables_dir))


def run_bronze_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest date's landed page files read as JSON, bad pages kept as flagged rows."""
    pages = landed_pages(spark, tables_dir)
    d = bronze.latest_page_date(pages)
    root = run_folder(spark, "bronze_files")
    bronze.write_pages(pages.where(F.col("run_date") == d), root)
    return bronze.scan_landed_files(spark, root, d)


def run_silver_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the latest date written twice; the second write replaces the first."""
    root = run_folder(spark, "silver_overwrite")
    records = brewery_records(spark, tables_dir)
    first = jobs.bronze_to_silver(spark, records, root)
    jobs.bronze_to_silver(spark, records, root)
    return layers.read_silver(spark, root, first.ingestion_date)


def run_silver_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the latest date written and scanned back with the declared schema."""
    root = run_folder(spark, "silver_roundtrip")
    result = jobs.bronze_to_silver(spark, brewery_records(spark, tables_dir), root)
    return layers.read_silver(spark, root, result.ingestion_date)


def run_gold_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold of every date written, then the latest date rewritten; all dates remain."""
    root = run_folder(spark, "gold_overwrite")
    gold = gold_counts(silver_history(brewery_records(spark, tables_dir)))
    layers.write_gold(gold, root)
    layers.write_gold(gold.where(F.col("ingestion_date") == SNAPSHOT_DATE), root)
    return layers.read_gold(spark, root)


def run_state_list_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the listed states through SQL: a bound list joined to catalog Gold."""
    base = run_folder(spark, "state_list_join")
    silver_root, gold_root = f"{base}/silver", f"{base}/gold"
    jobs.bronze_to_silver(spark, brewery_records(spark, tables_dir), silver_root, SNAPSHOT_DATE)
    jobs.silver_to_gold(spark, silver_root, gold_root, SNAPSHOT_DATE)
    tag = base.rsplit("/", 1)[-1][:12]
    silver = catalog.register_silver(spark, silver_root, table=f"open_breweries_{tag}")
    gold = catalog.register_gold(spark, gold_root, table=f"open_breweries_agg_{tag}")
    return sql_queries.run_sql(spark, sql_queries.TOP_STATES, silver, gold, d=SNAPSHOT_DATE, country=COUNTRY, states=F.array(*map(F.lit, LISTED_STATES)))


def run_layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written per layer by a one-date refresh of the latest landed date."""
    report = refresh.full_refresh(spark, landed_pages(spark, tables_dir), run_folder(spark, "layer_counts"))
    rows = [(report.run_date, layer, int(n)) for layer, n in report.rows.items()]
    return spark.createDataFrame(rows, "run_date string, layer string, rows bigint")


# DuckDB statement over the input tables for the step that has no twin elsewhere.

def _city_threshold_sql() -> str:
    from snapshot_lake.plans.daily import SILVER_OF_DATE_SQL

    return f"""
SELECT country, state, city, count(*) AS breweries FROM ({SILVER_OF_DATE_SQL})
GROUP BY country, state, city HAVING count(*) >= 3"""


CITY_THRESHOLD_SQL = _city_threshold_sql()
