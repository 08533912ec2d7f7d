"""One-date refresh from the API or landed pages through Bronze, Silver and Gold.

Stages run in order and the first failure stops the refresh, reported with
the stage's name; every stage reads what the previous one wrote, so a rerun
repeats the same steps and replaces the same partitions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.lake import ensure_checkpoint_dir, layer_paths, run_folder
from snapshot_lake.operators.aggregate import gold_counts
from snapshot_lake.operators.clean import as_stored, silver_history, silver_transform, stamp
from snapshot_lake.plans import layers
from snapshot_lake.plans.daily import COUNTRY, SNAPSHOT_DATE, gold_of
from snapshot_lake.plans.history import SILVER_BACKFILL_SQL
from snapshot_lake.plans.landing import BRONZE_SCAN_ALL_FULL_SQL, INGEST_MANIFEST_SQL
from snapshot_lake.plans.queries import types_per_state
from snapshot_lake.sources import bronze
from snapshot_lake.sources.paged_api import landed, read_pages
from snapshot_lake.sources.tables import landed_pages


class NothingServed(RuntimeError):
    """The date has no record, not even an unreadable page, so there is nothing to build."""


class RefreshFailed(RuntimeError):
    """A refresh that ended early: the stage that stopped it, its cause and what was done until then."""

    def __init__(self, stage: str, cause: Exception, report: RefreshReport | None = None):
        super().__init__(f"refresh stopped at stage {stage!r}: {cause}")
        self.stage = stage
        self.cause = cause
        self.report = report


@dataclass
class RefreshReport:
    run_date: str
    rows: dict[str, int] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def _stage(name: str, fn, report: RefreshReport | None = None):
    """The result of one stage; any failure names it."""
    try:
        return fn()
    except Exception as exc:
        raise RefreshFailed(name, exc, report) from exc


def full_refresh(
    spark: SparkSession, pages: DataFrame, base: str, run_date: str | None = None, per_page: int = spec.PER_PAGE
) -> RefreshReport:
    """Land pages and the manifest of one date, then build its Silver and Gold in place of what they held.

    The date asked for counts, whether or not it has pages.  Without any, its
    manifest says so, what the layers held of it goes, and the refresh stops at
    stage 'silver' with `NothingServed`.
    """
    paths = layer_paths(base)
    d = _stage("discover", lambda: run_date or bronze.latest_page_date(pages))
    report = RefreshReport(d, paths=paths)
    day = pages.where(F.col("run_date") == F.lit(d))
    report.rows |= _stage("land", lambda: land(spark, day, paths, [d], per_page)[d], report)

    def silver() -> int:
        records = bronze.page_records(bronze.read_pages(spark, paths["bronze"], [d]), keep=())
        rows = as_stored(stamp(silver_transform(records.select(*spec.BRONZE_FIELDS)), d))
        return layers.replace_date(rows, paths["silver"], d, layers.file_buckets(rows, ["country", "state"]))

    def gold() -> int:
        return layers.replace_date(gold_counts(layers.read_silver(spark, paths["silver"], d)), paths["gold"], d)

    report.rows["silver"] = _stage("silver", silver, report)
    report.rows["gold"] = _stage("gold", gold, report)
    if not report.rows["silver"]:
        raise RefreshFailed("silver", NothingServed(f"no records of {d}"), report)
    return report


def land(spark: SparkSession, pages: DataFrame, paths: dict[str, str], dates: list[str], per_page: int) -> dict[str, dict[str, int]]:
    """Write the pages and manifests of `dates`, with or without pages; each manifest's counts of pages and records."""
    bronze.write_pages(pages, paths["bronze"], dates)
    bronze.write_manifests(bronze.manifest(pages, per_page, dates), paths["manifests"])
    written = bronze.read_manifests(spark, paths["manifests"]).where(F.col("run_date").isin(dates)).collect()  # one row per date
    return {row["run_date"]: {"bronze_pages": int(row["pages"]), "bronze_records": int(row["records"])} for row in written}


# Many dates at once -----------------------------------------------------------

PERIOD_SCHEMA = "run_date string, pages bigint, records bigint, silver_rows bigint, gold_rows bigint"


def calendar_days(first: str, last: str) -> list[str]:
    """Every day from `first` to `last`, both included, as YYYY-MM-DD."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(start + dt.timedelta(n)).isoformat() for n in range((end - start).days + 1)]


def period_refresh(spark: SparkSession, pages: DataFrame, base: str, first: str, last: str, per_page: int = spec.PER_PAGE) -> dict[str, RefreshReport]:
    """Refresh every calendar day of a period from landed pages to Gold; one report per day.

    Each stage handles all days in one pass over their pages, with the result
    that `full_refresh` has for each day alone.  A day without records ends
    after its manifest: its report has no Silver or Gold rows, nor have the
    layers, and the other days go on.  Pages of other dates are ignored.
    """
    paths, dates = layer_paths(base), calendar_days(first, last)
    landed_rows = _stage("land", lambda: land(spark, pages.where(F.col("run_date").isin(dates)), paths, dates, per_page))

    def silver() -> tuple[DataFrame, dict[str, int]]:
        records = bronze.page_records(bronze.read_pages(spark, paths["bronze"], dates), keep=("run_date",))
        rows = silver_history(records).checkpoint()
        return rows, layers.replace_dates(rows, paths["silver"], dates, layers.file_buckets(rows, spec.PARTITION_KEYS))

    ensure_checkpoint_dir(spark)
    rows, silver_rows = _stage("silver", silver)
    gold_rows = _stage("gold", lambda: layers.replace_dates(gold_counts(rows).checkpoint(), paths["gold"], dates))
    return {
        d: RefreshReport(d, landed_rows[d] | ({"silver": silver_rows[d], "gold": gold_rows[d]} if d in silver_rows else {}), paths)
        for d in dates
    }


def run_period_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, records, Silver and Gold rows of every day of August 2025, refreshed in one job."""
    reports = period_refresh(spark, landed_pages(spark, tables_dir), run_folder(spark, "period"), "2025-08-01", "2025-08-31")
    names = ("bronze_pages", "bronze_records", "silver", "gold")
    return spark.createDataFrame([(d, *map(r.rows.get, names)) for d, r in reports.items()], PERIOD_SCHEMA)


# From the API -----------------------------------------------------------------

def fetch(spark: SparkSession, url_template: str, run_date: str, base: str, per_page: int = spec.PER_PAGE, **options) -> DataFrame:
    """Every page of the API, fetched once into a staging table that later stages read."""
    staging = f"{base}/fetched/{uuid.uuid4().hex}"
    landed(read_pages(spark, url_template, per_page, **options), run_date).write.parquet(staging)
    return spark.read.parquet(staging)


def ingest(spark: SparkSession, url_template: str, run_date: str, base: str, per_page: int = spec.PER_PAGE, **options) -> RefreshReport:
    """Fetch every page of the API and land it with its manifest."""
    paths = layer_paths(base)
    pages = _stage("fetch", lambda: fetch(spark, url_template, run_date, base, per_page, **options))
    return RefreshReport(run_date, _stage("land", lambda: land(spark, pages, paths, [run_date], per_page)[run_date]), paths)


def api_refresh(spark: SparkSession, url_template: str, run_date: str, base: str, per_page: int = spec.PER_PAGE, **options) -> RefreshReport:
    """From the API to Gold in one job: fetch every page, land it, and build the date's Silver and Gold.

    `options` go to the paged source, such as `requests_per_second`.
    """
    pages = _stage("fetch", lambda: fetch(spark, url_template, run_date, base, per_page, **options))
    return full_refresh(spark, pages, base, run_date, per_page)


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the latest landed date end to end; the Gold rows of that date."""
    report = full_refresh(spark, landed_pages(spark, tables_dir), run_folder(spark, "refresh"))
    return layers.read_gold(spark, report.paths["gold"], report.run_date)


def export_result(df: DataFrame, location: str, fmt: str = "parquet") -> DataFrame:
    """Write a result to `location` in Parquet, JSON or CSV (with header), replacing it."""
    layers.export_result(df, location, fmt)
    return layers.read_export(df.sparkSession, location, df.schema, fmt)


def run_result_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries per state and type for the United States, exported and read back."""
    result = types_per_state(gold_of(spark, tables_dir), SNAPSHOT_DATE, COUNTRY)
    location = f"{run_folder(spark, 'exports')}/types_per_state"
    export_result(result, location, "parquet")
    return export_result(result, location, "parquet")


# DuckDB statement over the input tables that states the refresh's Gold rows.

def _full_refresh_sql() -> str:
    decimal = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

    def coord(c: str) -> str:
        return f"CASE WHEN regexp_full_match(trim({c}, ' '), {decimal}) THEN CAST(trim({c}, ' ') AS DOUBLE) END AS {c}"

    order = ["updated_at", "name", "brewery_type", "street", "city", "state", "postal_code", "country",
             "longitude", "latitude", "phone", "website_url"]
    latest = "(SELECT max(run_date) FROM landed_pages WHERE regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))"
    return f"""
SELECT brewery_type, CAST(count(*) AS BIGINT) AS breweries_count, {latest} AS ingestion_date,
       nullif(country, '') AS country, nullif(state, '') AS state
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in order)}) AS rn
  FROM (
    SELECT trim(id, ' ') AS id, trim(name, ' ') AS name, trim(brewery_type, ' ') AS brewery_type,
           trim(street, ' ') AS street, trim(city, ' ') AS city, coalesce(trim(state, ' '), 'Unknown') AS state,
           trim(postal_code, ' ') AS postal_code, coalesce(trim(country, ' '), 'Unknown') AS country,
           {coord('longitude')}, {coord('latitude')}, trim(phone, ' ') AS phone,
           trim(website_url, ' ') AS website_url, updated_at
    FROM ({BRONZE_SCAN_ALL_FULL_SQL}) WHERE run_date = {latest}
  )
) WHERE rn = 1 GROUP BY brewery_type, country, state"""


FULL_REFRESH_SQL = _full_refresh_sql()


_SILVER_OF_PAGES = SILVER_BACKFILL_SQL.replace("brewery_records", f"({BRONZE_SCAN_ALL_FULL_SQL})")

PERIOD_REFRESH_SQL = f"""
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS run_date FROM generate_series(DATE '2025-08-01', DATE '2025-08-31', INTERVAL 1 DAY) AS t(d)),
silver AS ({_SILVER_OF_PAGES})
SELECT run_date, coalesce(pages, 0) AS pages, coalesce(records, 0) AS records, silver_rows, gold_rows
FROM days LEFT JOIN ({INGEST_MANIFEST_SQL}) USING (run_date)
LEFT JOIN (SELECT ingestion_date AS run_date, count(*) AS silver_rows FROM silver GROUP BY ALL) USING (run_date)
LEFT JOIN (SELECT ingestion_date AS run_date, count(*) AS gold_rows
           FROM (SELECT DISTINCT ingestion_date, country, state, brewery_type FROM silver) GROUP BY ALL) USING (run_date)"""
