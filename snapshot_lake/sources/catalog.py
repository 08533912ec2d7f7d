"""Catalog registration of the lake's tables, partition recovery, bounded scans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.lake import partition_folders
from snapshot_lake.plans.layers import check_format, scan_dates
from snapshot_lake.sources.listing import folder_value

SILVER_DESCRIPTION = "Cleaned daily snapshots of the brewery directory, one row per brewery and date"
GOLD_DESCRIPTION = "Breweries per date, country, state and type"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema,
    location: str,
    fmt: str = "parquet",
    partition_cols=spec.PARTITION_KEYS,
    description: str = "",
    recover: bool = True,
    dates: Collection[str] | None = None,
) -> str:
    """Create the database if missing and an external partitioned table over `location`.

    With `recover`, a new table shows all partitions already on disk.  When it
    is registered again, only `dates` are looked up, those that a job has just
    written, or else the dates that the catalog doesn't know yet; all other
    partitions stay as they are.  A table of that name at another location is
    replaced (its files stay).  Only Parquet and Delta are accepted.
    """
    fmt = check_format(fmt)
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(f"{database}.{table}"):
        existing = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").first()
        if existing is not None and existing["data_type"].rstrip("/").endswith(location.rstrip("/").split(":", 1)[-1]):
            if recover and fmt == "parquet":
                refresh_dates(spark, name, schema, location, partition_cols, dates)
            return f"{database}.{table}"
        spark.sql(f"DROP TABLE {name}")
    if fmt == "delta":
        spark.sql(f"CREATE TABLE {name} USING delta LOCATION {_quote(location)} COMMENT {_quote(description)}")
        return f"{database}.{table}"
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION {_quote(location)} COMMENT {_quote(description)}"
    )
    if recover:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return f"{database}.{table}"


#: Partitions that one statement adds.
ADDED_AT_ONCE = 500


def refresh_dates(spark: SparkSession, name: str, schema, location: str, partition_cols=spec.PARTITION_KEYS, dates: Collection[str] | None = None) -> None:
    """Make the catalog show the partitions that these dates have on disk now, by default those of dates it doesn't know.

    The table is external, so dropping a partition from it deletes no file.
    """
    first = partition_cols[0]
    known = _known_values(spark.sql(f"SHOW PARTITIONS {name}"), first)
    if dates is None:
        dates = set(partition_folders(spark, location, first)) - known
    if not dates:
        return
    # One row per place of these dates.
    found = scan_dates(spark, location, schema, lambda d: d in dates).select(*partition_cols).distinct().collect()
    for d in sorted(known & set(dates)):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({first} = {_quote(d)})")
    parts = [", ".join(f"{c} = {'null' if row[c] is None else _quote(row[c])}" for c in partition_cols) for row in found]
    for at in range(0, len(parts), ADDED_AT_ONCE):
        added = " ".join(f"PARTITION ({part})" for part in parts[at : at + ADDED_AT_ONCE])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {added}")


def _known_values(partitions: DataFrame, key: str) -> set[str]:
    """The values of the first partition column in what SHOW PARTITIONS returns."""
    value = folder_value(F.regexp_extract("partition", f"^{key}=([^/]*)", 1))
    return {r["v"] for r in partitions.select(value.alias("v")).distinct().collect()}


def register_silver(
    spark: SparkSession, location: str, database: str = "db_silver", table: str = "open_breweries", recover: bool = True, dates: Collection[str] | None = None
) -> str:
    return register_table(
        spark, database, table, spec.SILVER_SCHEMA, location, "parquet", description=SILVER_DESCRIPTION, recover=recover, dates=dates
    )


def register_gold(
    spark: SparkSession, location: str, fmt: str = "parquet", database: str = "db_gold", table: str = "open_breweries_agg", dates: Collection[str] | None = None
) -> str:
    return register_table(spark, database, table, spec.GOLD_SCHEMA, location, fmt, description=GOLD_DESCRIPTION, dates=dates)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Make partitions written outside the catalog visible (MSCK REPAIR TABLE)."""
    spark.catalog.recoverPartitions(table)


def bounded_scan(df: DataFrame, lo: str | dt.date, hi: str | dt.date, date_col: str = "ingestion_date") -> DataFrame:
    """Rows whose date lies in [lo, hi]; on a partitioned table only those dates are read."""
    lo_s = lo.isoformat() if isinstance(lo, dt.date) else str(lo)
    hi_s = hi.isoformat() if isinstance(hi, dt.date) else str(hi)
    return df.where(F.col(date_col).between(F.lit(lo_s), F.lit(hi_s)))
