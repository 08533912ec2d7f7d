"""The lake's Silver and Gold tables for one input folder, built once per application.

Queries that read "Silver of all dates" or "Gold of all dates" read these
tables the way a deployed lake serves them: the backfill jobs build them
once, later queries in the same application read the written tables.  A
change of the Bronze input (size or modification time) builds them again.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from snapshot_lake.lake import run_folder
from snapshot_lake.plans import jobs
from snapshot_lake.sources.tables import brewery_records, table_path

_BUILT: dict[tuple, dict[str, str]] = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        table_path(tables_dir, "brewery_records")
    )
    row = files.agg(F.sum("length"), F.max("modificationTime"), F.count(F.lit(1))).first()
    return tuple(str(x) for x in row)


def _key(spark: SparkSession, tables_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, tables_dir.rstrip("/"), _fingerprint(spark, tables_dir))


def adopt(spark: SparkSession, tables_dir: str, layer: str, root: str) -> None:
    """Serve a table a backfill just wrote as the lake's `layer` from now on.

    Adopting a new Silver drops the Gold built from the previous one.
    """
    key = _key(spark, tables_dir)
    with _LOCK:
        built = _BUILT.setdefault(key, {"base": root.rsplit("/", 1)[0]})
        built[layer] = root
        if layer == "silver":
            built.pop("gold", None)


def table_of_date(spark: SparkSession, tables_dir: str, layer: str, date: str) -> str:
    """Root of a written Silver or Gold table that holds `date`; builds that date alone if there is none."""
    key = _key(spark, tables_dir)
    with _LOCK:
        if layer in _BUILT.get(key, {}):
            return _BUILT[key][layer]
        built = _BUILT.setdefault((*key, date), {})
        if "silver" not in built:
            root = f"{run_folder(spark, 'served')}/silver"
            jobs.bronze_to_silver(spark, brewery_records(spark, tables_dir), root, date)
            built["silver"] = root
        if layer == "gold" and "gold" not in built:
            root = f"{run_folder(spark, 'served')}/gold"
            jobs.silver_to_gold(spark, built["silver"], root, date)
            built["gold"] = root
        return built[layer]


def lake_tables(spark: SparkSession, tables_dir: str, layers: tuple[str, ...] = ("silver",)) -> dict[str, str]:
    """Roots of the Silver (and on request Gold) tables built from `tables_dir`."""
    key = _key(spark, tables_dir)
    with _LOCK:
        built = _BUILT.get(key)
        if built is None or "silver" not in built:
            base = run_folder(spark, "lake")
            built = {"base": base}
            jobs.silver_backfill(spark, brewery_records(spark, tables_dir), f"{base}/silver")
            built["silver"] = f"{base}/silver"
            _BUILT[key] = built
        if "gold" in layers and "gold" not in built:
            gold_root = run_folder(spark, "lake_gold")
            jobs.gold_backfill(spark, built["silver"], gold_root)
            built["gold"] = gold_root
        return dict(built)
