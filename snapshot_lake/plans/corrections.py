"""Jobs that correct dates already built, or hold back those that look incomplete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.functions.text import is_iso_date
from snapshot_lake.functions.time import date_start_micros, micros
from snapshot_lake.lake import layer_paths, path_exists, run_folder
from snapshot_lake.operators import quality
from snapshot_lake.operators.aggregate import gold_counts
from snapshot_lake.operators.clean import silver_history
from snapshot_lake.plans import jobs, layers
from snapshot_lake.plans.history import GOLD_BACKFILL_SQL, SILVER_BACKFILL_SQL
from snapshot_lake.plans.lake_tables import lake_tables
from snapshot_lake.plans.quality import SNAPSHOT_COMPLETENESS_SQL
from snapshot_lake.sources.tables import brewery_records

# Late data --------------------------------------------------------------------

DAY_MICROS = 86_400_000_000
CATCH_UP_SCHEMA = "ingestion_date string, late_rows bigint, silver_before bigint, silver_after bigint, changed_groups bigint"
BUILDS_SCHEMA = "built_until bigint, ingestion_date string"


def _dated(records: DataFrame) -> DataFrame:
    """Records of real dates, with the moment their daily job ran: the end of that day in UTC."""
    cutoff = date_start_micros("run_date") + F.lit(DAY_MICROS)
    return records.where(is_iso_date("run_date")).withColumn("cutoff", cutoff).where(F.col("cutoff").isNotNull())


def build_on_time(spark: SparkSession, records: DataFrame, base: str) -> None:
    """Silver and Gold as the daily job leaves them: each date from the rows landed before its day ended."""
    paths = layer_paths(base)
    jobs.silver_backfill(spark, _dated(records).where(micros("landed_at") < F.col("cutoff")), paths["silver"])
    jobs.gold_backfill(spark, paths["silver"], paths["gold"])


def catch_up(spark: SparkSession, records: DataFrame, base: str) -> DataFrame:
    """Rebuild Silver and Gold of the dates that got rows after they were last built; one report row per date.

    A log of builds remembers up to which landing time each date is complete,
    so a second run without new rows rebuilds nothing.  The log is written
    last: a run that stops half-way is repeated by the next one.
    """
    paths, log = layer_paths(base), f"{base}/builds"
    dated = _dated(records)
    late = dated
    if path_exists(spark, log):
        built = spark.read.schema(BUILDS_SCHEMA).parquet(log).withColumnRenamed("ingestion_date", "run_date")
        late = dated.join(built, "run_date", "left").withColumn("cutoff", F.coalesce("built_until", "cutoff"))
    landed = micros("landed_at")
    # One row per date.
    found = late.where(landed >= F.col("cutoff")).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("late_rows"), (F.max(landed) + 1).alias("built_until")
    ).collect()
    if not found:
        return spark.createDataFrame([], CATCH_UP_SCHEMA)
    dates = [r["run_date"] for r in found]

    work = f"{base}/catch_up/{uuid.uuid4().hex}"
    silver_history(dated.where(F.col("run_date").isin(dates))).write.parquet(f"{work}/silver")
    silver = spark.read.parquet(f"{work}/silver")
    gold_counts(silver).write.parquet(f"{work}/gold")
    gold = spark.read.parquet(f"{work}/gold")
    held = layers.scan_dates(spark, paths["gold"], spec.GOLD_SCHEMA, lambda d: d in dates)
    late_rows = spark.createDataFrame([(r["run_date"], r["late_rows"]) for r in found], "ingestion_date string, late_rows bigint")
    _changes(held, gold).join(late_rows, "ingestion_date").write.parquet(f"{work}/report")

    layers.replace_dates(silver, paths["silver"], dates, layers.file_buckets(silver, spec.PARTITION_KEYS))
    layers.replace_dates(gold, paths["gold"], dates)
    ends = spark.createDataFrame([(r["built_until"], r["run_date"]) for r in found], BUILDS_SCHEMA)
    ends.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingestion_date").parquet(log)
    return spark.read.parquet(f"{work}/report").select("ingestion_date", "late_rows", "silver_before", "silver_after", "changed_groups")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per date the Silver rows that two states of Gold count, and how many groups differ."""
    none = F.lit(0).cast("long")
    keys = [*spec.PARTITION_KEYS, "brewery_type"]
    both = before.select(*keys, F.col("breweries_count").alias("b"), none.alias("a")).unionByName(
        after.select(*keys, none.alias("b"), F.col("breweries_count").alias("a"))
    )
    groups = both.groupBy(*keys).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    return groups.groupBy("ingestion_date").agg(
        F.sum("b").alias("silver_before"), F.sum("a").alias("silver_after"), F.count_if(F.col("a") != F.col("b")).alias("changed_groups")
    )


def run_late_data_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates rebuilt because pages landed after their daily job, and what changed."""
    base, records = run_folder(spark, "late_data"), brewery_records(spark, tables_dir)
    build_on_time(spark, records, base)
    return catch_up(spark, records, base)


# Incomplete snapshots ---------------------------------------------------------

def publish_complete(spark: SparkSession, records: DataFrame, gold: DataFrame, root: str, threshold: float = 0.2) -> list[str]:
    """Publish each date's Gold counts under `root`, or those of the last complete date before it.

    A date is held back when its snapshot has lost more than `threshold` of
    the ids of the date before.  Returns the dates held back.
    """
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.last(F.when(~F.col("partial"), F.col("run_date")), ignorenulls=True).over(so_far)
    # One row per date.
    audit = quality.completeness(records, threshold).select("run_date", source.alias("source_date")).collect()
    sources = spark.createDataFrame([tuple(r) for r in audit], "ingestion_date string, source_date string")
    shown = gold.withColumnRenamed("ingestion_date", "source_date").join(sources, "source_date")
    (
        shown.repartition("ingestion_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(root)
    )
    return [r["run_date"] for r in audit if r["run_date"] != r["source_date"]]


def read_published(spark: SparkSession, root: str) -> DataFrame:
    columns = "ingestion_date string, country string, state string, brewery_type string, breweries_count bigint, source_date string"
    return spark.read.schema(columns).parquet(root).select(*[c.split()[0] for c in columns.split(", ")])


def run_gated_gold_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published Gold of every date, partial snapshots replaced by the last complete one."""
    root = f"{run_folder(spark, 'published')}/gold"
    gold = layers.read_gold(spark, lake_tables(spark, tables_dir, ("silver", "gold"))["gold"])
    publish_complete(spark, brewery_records(spark, tables_dir), gold, root)
    return read_published(spark, root)


# Unknown places ---------------------------------------------------------------

def place_repairs(silver: DataFrame) -> DataFrame:
    """Rows without a known place, with the place of the same id on another date.

    The nearest earlier date with a known place counts, else the nearest later
    one.  An id has one row per date, so its rows fit in one task.
    """
    country, state = F.col("country"), F.col("state")
    known = F.coalesce((country != F.lit("Unknown")) & (state != F.lit("Unknown")), F.lit(False))
    place = F.when(F.col("known"), F.struct("country", "state", "ingestion_date"))
    by_date = Window.partitionBy("id").orderBy("ingestion_date")
    earlier = F.last(place, ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first(place, ignorenulls=True).over(by_date.rowsBetween(1, Window.unboundedFollowing))
    rows = silver.where(F.col("id").isNotNull()).select("ingestion_date", "id", "country", "state", known.alias("known"))
    return rows.withColumn("source", F.coalesce(earlier, later)).where(~F.col("known")).select(
        "ingestion_date", "id", "country", "state",
        F.col("source.country").alias("new_country"), F.col("source.state").alias("new_state"),
        F.col("source.ingestion_date").alias("source_date"),
    )


def repair_places(spark: SparkSession, silver: DataFrame, base: str) -> DataFrame:
    """Write Silver with repaired places, and Gold counted from it, below `base`; returns the repairs."""
    paths, log = layer_paths(base), f"{base}/repairs/{uuid.uuid4().hex}"
    place_repairs(silver).write.parquet(log)
    repairs = spark.read.parquet(log)
    found = repairs.where(F.col("source_date").isNotNull()).select("ingestion_date", "id", "new_country", "new_state")
    has_new = F.col("new_country").isNotNull()
    repaired = silver.join(found, ["ingestion_date", "id"], "left").withColumns(
        {c: F.when(has_new, F.col(f"new_{c}")).otherwise(F.col(c)) for c in ("country", "state")}
    )
    layers.write_silver(repaired, paths["silver"], buckets=layers.file_buckets(repaired, spec.PARTITION_KEYS))
    jobs.gold_backfill(spark, paths["silver"], paths["gold"])
    return repairs


def run_unknown_place_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows without a known place, and the place each was given."""
    silver = layers.read_silver(spark, lake_tables(spark, tables_dir)["silver"])
    return repair_places(spark, silver, run_folder(spark, "places"))


# DuckDB statements over the input tables that state what the queries above
# return; the tests compare each query with its statement.

def _gold_of(records: str) -> str:
    return GOLD_BACKFILL_SQL.replace("brewery_records", records)


LATE_DATA_CATCHUP_SQL = f"""
WITH dated AS (
  SELECT *, landed_at >= CAST(try_cast(run_date AS DATE) AS TIMESTAMP) + INTERVAL 24 HOUR AS late FROM brewery_records
  WHERE regexp_full_match(run_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(run_date AS DATE) IS NOT NULL),
on_time AS (SELECT * FROM dated WHERE NOT late),
groups AS (
  SELECT ingestion_date, country, state, brewery_type, sum(b) AS b, sum(a) AS a FROM (
    SELECT *, breweries_count AS b, 0 AS a FROM ({_gold_of('on_time')})
    UNION ALL SELECT *, 0, breweries_count FROM ({_gold_of('dated')})) GROUP BY ALL)
SELECT ingestion_date, late_rows, CAST(sum(b) AS BIGINT) AS silver_before, CAST(sum(a) AS BIGINT) AS silver_after,
       count(*) FILTER (WHERE a <> b) AS changed_groups
FROM groups JOIN (SELECT run_date AS ingestion_date, count(*) AS late_rows FROM dated WHERE late GROUP BY ALL)
USING (ingestion_date) GROUP BY ingestion_date, late_rows"""

GATED_GOLD_PUBLISH_SQL = f"""
WITH audit AS ({SNAPSHOT_COMPLETENESS_SQL}),
sources AS (
  SELECT a.run_date AS shown, max(b.run_date) AS source_date
  FROM audit a JOIN audit b ON b.run_date <= a.run_date AND NOT b.partial GROUP BY a.run_date)
SELECT shown AS ingestion_date, country, state, brewery_type, breweries_count, source_date
FROM ({GOLD_BACKFILL_SQL}) g JOIN sources ON g.ingestion_date = source_date"""

UNKNOWN_PLACE_REPAIR_SQL = f"""
WITH silver AS (
  SELECT *, coalesce(country <> 'Unknown' AND state <> 'Unknown', false) AS known FROM ({SILVER_BACKFILL_SQL})
  WHERE id IS NOT NULL),
sources AS (
  SELECT u.ingestion_date, u.id, any_value(u.country) AS country, any_value(u.state) AS state,
         coalesce(max(k.ingestion_date) FILTER (WHERE k.ingestion_date < u.ingestion_date), min(k.ingestion_date)) AS source_date
  FROM silver u LEFT JOIN silver k ON k.id = u.id AND k.known WHERE NOT u.known GROUP BY u.ingestion_date, u.id)
SELECT s.ingestion_date, s.id, s.country, s.state, k.country AS new_country, k.state AS new_state, source_date
FROM sources s LEFT JOIN silver k ON k.id = s.id AND k.ingestion_date = source_date"""
