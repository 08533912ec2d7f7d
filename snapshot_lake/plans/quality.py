"""Quality reports over the Bronze records and the quarantine of bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import spec
from snapshot_lake.functions.text import from_folder, to_folder
from snapshot_lake.lake import run_folder
from snapshot_lake.operators import quality
from snapshot_lake.plans import jobs
from snapshot_lake.sources.tables import brewery_records


def write_quarantine(records: DataFrame, root: str) -> DataFrame:
    """Write rows that break basic rules, with all columns and reasons; return the rest."""
    fit, bad = quality.split_records(records)
    bad = bad.withColumn("run_date", to_folder("run_date"))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(root)
    return fit


def run_bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(brewery_records(spark, tables_dir))


def run_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows written to the quarantine table and read back; the rows fit for Silver are cleaned into it."""
    root, records = run_folder(spark, "quarantine"), brewery_records(spark, tables_dir)
    fit = write_quarantine(records, f"{root}/rejected")
    jobs.bronze_to_silver(spark, fit, f"{root}/silver")
    back = spark.read.schema(quality.split_records(records)[1].schema).parquet(f"{root}/rejected")
    return back.withColumn("run_date", from_folder("run_date")).select(
        "run_date", "page", "landed_at", "id", "name", "country", "longitude", "latitude", "updated_at", "reasons"
    )


def run_duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ids(brewery_records(spark, tables_dir))


def run_id_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.id_skew(brewery_records(spark, tables_dir), 20)


def run_snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.completeness(brewery_records(spark, tables_dir), 0.2)


def run_late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_landings(brewery_records(spark, tables_dir))


# DuckDB statements over the input tables that state what the queries above
# return; the tests compare each query with its statement.

_ALL = ", ".join(spec.RECORD_COLUMNS)
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_ISO = "regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), {_DEC}) THEN CAST(trim({c}, ' ') AS DOUBLE) END"


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND {_num(c)} IS NULL)"


_RANGE = (
    f"(coalesce({_num('latitude')} < -90 OR {_num('latitude')} > 90, false) OR "
    f"coalesce({_num('longitude')} < -180 OR {_num('longitude')} > 180, false))"
)


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


BRONZE_QUALITY_REPORT_SQL = f"""
SELECT run_date, count(*) AS rows,
       count(*) FILTER (WHERE {_blank('id')}) AS missing_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND id <> trim(id, ' ')) AS padded_ids,
       count(DISTINCT CASE WHEN NOT {_blank('id')} THEN trim(id, ' ') END) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM brewery_records b2
                                         WHERE b2.run_date = b.run_date)) AS repeated_rows,
       count(*) FILTER (WHERE {_bad('longitude')} OR {_bad('latitude')}) AS bad_coordinates,
       count(*) FILTER (WHERE {_RANGE}) AS out_of_range,
       count(*) FILTER (WHERE country IS NULL OR state IS NULL) AS unknown_place,
       count(*) FILTER (WHERE updated_at IS NULL) AS missing_updated_at
FROM brewery_records b GROUP BY run_date"""

RECORD_QUARANTINE_SQL = f"""
SELECT run_date, page, landed_at, id, name, country, longitude, latitude, updated_at, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN NOT {_ISO} THEN 'bad_run_date' END,
      CASE WHEN {_blank('id')} THEN 'missing_id' END,
      CASE WHEN {_blank('name')} THEN 'missing_name' END,
      CASE WHEN {_blank('country')} THEN 'missing_country' END,
      CASE WHEN {_bad('longitude')} OR {_bad('latitude')} THEN 'bad_coordinate' END,
      CASE WHEN {_RANGE} THEN 'coordinate_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM brewery_records
) WHERE len(reasons) > 0"""

DUPLICATE_ID_REPORT_SQL = f"""
SELECT run_date, tid AS id, count(*) AS rows, count(*) - count(DISTINCT ({_ALL})) AS exact_copies,
       count(DISTINCT updated_at) AS versions, count(DISTINCT trim(name, ' ')) AS names
FROM (SELECT *, trim(id, ' ') AS tid FROM brewery_records WHERE {_ISO} AND NOT {_blank('id')})
GROUP BY run_date, tid HAVING count(*) >= 2"""

ID_SKEW_REPORT_SQL = """
SELECT trim(id, ' ') AS id, count(*) AS rows, count(*) / (SELECT count(*) FROM brewery_records) AS share,
       count(DISTINCT run_date) AS dates
FROM brewery_records GROUP BY 1 ORDER BY rows DESC, id ASC NULLS LAST LIMIT 20"""

SNAPSHOT_COMPLETENESS_SQL = f"""
WITH d AS (
  SELECT run_date, count(*) AS rows, count(DISTINCT page) AS pages,
         count(DISTINCT CASE WHEN NOT {_blank('id')} THEN trim(id, ' ') END) AS distinct_ids
  FROM brewery_records WHERE {_ISO} GROUP BY run_date
), l AS (SELECT *, lag(distinct_ids) OVER (ORDER BY run_date) AS previous_ids FROM d)
SELECT run_date, rows, pages, distinct_ids, previous_ids,
       CASE WHEN previous_ids <> 0 THEN distinct_ids / previous_ids - 1 END AS change,
       coalesce(CASE WHEN previous_ids <> 0 THEN distinct_ids / previous_ids - 1 END < -0.2, false) AS partial
FROM l"""

LATE_LANDINGS_SQL = f"""
SELECT run_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(CAST(run_date AS DATE)::TIMESTAMP) >= 86400000000) AS late_rows,
       max(epoch_us(landed_at) - epoch_us(CAST(run_date AS DATE)::TIMESTAMP)) / 3600000000.0 AS max_delay_hours
FROM brewery_records WHERE {_ISO} GROUP BY run_date"""
