"""Snapshot discovery from object keys.

A snapshot is a `<dataset>/<name>=<YYYY-MM-DD>/` folder.  Discovery works on
any DataFrame of keys: a bucket listing table, or the file paths Spark lists
under a table root (`list_files`), so no single-machine listing client and no
cap on the number of folders is involved.  Only the chosen date (one scalar)
reaches the Spark driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake.functions.text import is_iso_date


class SnapshotNotFound(RuntimeError):
    """No well-formed snapshot folder exists where one was expected."""


def folder_values(keys: DataFrame, key_col: str, prefix: str, require_rest: bool = True) -> DataFrame:
    """Folder values after `prefix` up to the next '/', one row per key.

    With `require_rest`, keys that end right after the value (no further '/')
    are ignored, so a stray object named like a folder does not count.
    """
    tail = "/" if require_rest else r"(/|\z)"
    pattern = "^" + re.escape(prefix) + "([^/]*)" + tail
    k = F.col(key_col)
    return keys.where(k.startswith(prefix) & k.rlike(pattern)).select(
        F.regexp_extract(k, pattern, 1).alias("folder")
    )


def latest_folder(
    keys: DataFrame, key_col: str, prefix: str, out_col: str, require_rest: bool = True
) -> DataFrame:
    """One row holding the greatest well-formed date folder (NULL when none)."""
    vals = folder_values(keys, key_col, prefix, require_rest)
    return vals.agg(F.max(F.when(is_iso_date("folder"), F.col("folder"))).alias(out_col))


def require_latest(
    keys: DataFrame, key_col: str, prefix: str, out_col: str, where: str, require_rest: bool = True
) -> tuple[str, DataFrame]:
    """The greatest well-formed date folder, failing with distinct errors.

    No folder at all and folders without a well-formed date are reported
    separately, naming `where`.
    """
    vals = folder_values(keys, key_col, prefix, require_rest)
    stats = vals.agg(
        F.count(F.lit(1)).alias("folders"),
        F.max(F.when(is_iso_date("folder"), F.col("folder"))).alias(out_col),
    ).first()
    if stats["folders"] == 0:
        raise SnapshotNotFound(f"no snapshot folder under {where}")
    if stats[out_col] is None:
        raise SnapshotNotFound(f"no well-formed YYYY-MM-DD snapshot folder under {where}")
    return stats[out_col], latest_folder(keys, key_col, prefix, out_col, require_rest)


def list_files(spark: SparkSession, root: str, glob: str | None = None, folders: list[str] | None = None) -> DataFrame:
    """Paths of all files under `root`, or only under some of its folders, relative to it and listed by Spark.

    binaryFile with only the path selected lists files without reading them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folders or root).select("path")
    base = root.rstrip("/")
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(base.split(":", 1)[-1].lstrip("/")) + "/", "")
    return df.select(rel.alias("object_key"))


def folder_value(name: F.Column) -> F.Column:
    """A partition value from the name of its folder, where Spark writes some characters as %XX."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def latest_in_listing(
    listing: DataFrame, bucket: str, dataset: str, partition: str, out_col: str, require_rest: bool = True
) -> tuple[str, DataFrame]:
    """Greatest `<partition>=D` folder of `dataset` in one bucket of a listing."""
    keys = listing.where(F.col("bucket") == F.lit(bucket)).select("object_key")
    return require_latest(
        keys, "object_key", f"{dataset}/{partition}=", out_col, f"{bucket}/{dataset}", require_rest
    )


def latest_complete_run_date(listing: DataFrame, bucket: str, dataset: str) -> DataFrame:
    """Greatest well-formed run date whose folder holds `manifest.json` (maybe no row)."""
    pattern = "^" + re.escape(f"{dataset}/run_date=") + "([0-9]{4}-[0-9]{2}-[0-9]{2})/manifest\\.json\\z"
    k = F.col("object_key")
    found = listing.where((F.col("bucket") == F.lit(bucket)) & k.rlike(pattern)).select(
        F.regexp_extract(k, pattern, 1).alias("d")
    )
    return found.agg(F.max("d").alias("latest_run_date")).where(F.col("latest_run_date").isNotNull())
