"""Silver and Gold sinks and scans.

Writes hash-partition on the partition keys first, so each task writes a
disjoint set of directories (one file per directory) with the session's
shuffle parallelism; AQE does not merge these tasks, so small writes stay
parallel too.  They replace only the partitions they touch (a rerun is idempotent and
other dates stay), and count rows with an Observation instead of a second job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapshot_lake import spec
from snapshot_lake.lake import at_once, partition_folders

TABLE_FORMATS = ("parquet", "delta")


def check_format(fmt: str) -> str:
    fmt = fmt.lower()
    if fmt not in TABLE_FORMATS:
        raise ValueError(f"table format must be one of {TABLE_FORMATS}, not {fmt!r}")
    return fmt


ROWS_PER_FILE = 2_000_000


def file_buckets(weights: DataFrame, keys: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Files to write per partition: ceil(expected rows / rows_per_file), at least 1.

    `weights` has one row per expected input row with the partition keys (an
    estimate is enough, such as the raw records before de-duplication); only
    its keys are read and counted, combined in every task before the shuffle.
    """
    counted = weights.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(*keys, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_file))).cast("int").alias("_buckets"))


def _spread(df: DataFrame, keys: Sequence[str], buckets: DataFrame | None, tasks: int) -> DataFrame:
    """Hash-partition rows on the partition keys, splitting large partitions.

    A partition expected to hold more than one file's worth of rows is cut
    into that many hash buckets of its rows, so a hot partition (a third of
    all rows, say) is written by many tasks instead of one.  The bucket table has
    one row per partition, that is per folder of the table, so it is broadcast:
    the rows move once, to the task that writes them.
    """
    if buckets is None:
        return df.repartition(tasks, *keys)
    renamed = buckets.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_buckets")
    joined = df.join(F.broadcast(renamed), [df[k].eqNullSafe(renamed[f"_b_{k}"]) for k in keys], "left")
    salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(F.col("_buckets"), F.lit(1)))
    return joined.repartition(tasks, *keys, salt).select(*df.columns)


#: Different dates at most for which a write counts the rows of each exactly: 27 years of days.
COUNTED_DATES = 10_000


def write_counted(
    df: DataFrame, root: str, partition_cols: Sequence[str], fmt: str = "parquet", replace: str = "partitions", buckets: DataFrame | None = None
) -> dict[str, int]:
    """Write as `write_partitioned` does; return the rows written of each ingestion_date.

    The write itself counts them, in a histogram that has a bin for every date.
    """
    day = F.replace("ingestion_date", F.lit("-"), F.lit("")).cast("long")
    bins = _write(df, root, partition_cols, fmt, replace, buckets, F.histogram_numeric(day, F.lit(COUNTED_DATES)))
    counts: dict[str, int] = {}
    for x, y in bins or []:
        d = f"{round(x):08d}"
        d = f"{d[:4]}-{d[4:6]}-{d[6:]}"
        counts[d] = counts.get(d, 0) + int(y)
    return counts


def write_partitioned(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str] = spec.PARTITION_KEYS,
    fmt: str = "parquet",
    replace: str = "partitions",
    buckets: DataFrame | None = None,
) -> int:
    """Write `df` under `root` partitioned by `partition_cols`; return rows written.

    replace='partitions' overwrites only the partitions present in `df`;
    replace='all' overwrites everything under `root`.  `buckets` (from
    `file_buckets`) splits partitions expected to be large over several files.
    """
    return int(_write(df, root, partition_cols, fmt, replace, buckets, F.count(F.lit(1))))


def _write(df: DataFrame, root: str, partition_cols: Sequence[str], fmt: str, replace: str, buckets: DataFrame | None, metric: Column):
    """Write `df` and return the metric of the rows written."""
    fmt = check_format(fmt)
    # A write that runs no task reports no metric, so one without rows is added.
    nothing = df.sparkSession.range(0, 1, 1, 1).where("id < 0").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
    obs = Observation()
    mode = "dynamic" if replace == "partitions" else "static"
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        _spread(df, partition_cols, buckets, tasks)
        .unionByName(nothing)
        .observe(obs, metric.alias("metric"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_cols)
        .save(root)
    )
    return obs.get["metric"]


def write_silver(df: DataFrame, root: str, replace: str = "partitions", buckets: DataFrame | None = None) -> int:
    """Silver rows to Parquet under ingestion_date=/country=/state=."""
    return write_partitioned(df.select(*spec.SILVER_COLUMNS), root, replace=replace, buckets=buckets)


def write_gold(df: DataFrame, root: str, fmt: str = "parquet", replace: str = "partitions") -> int:
    """Gold counts under ingestion_date=/country=/state=, Parquet or Delta."""
    return write_partitioned(df.select(*spec.GOLD_COLUMNS), root, fmt=fmt, replace=replace)


def replace_date(df: DataFrame, root: str, ingestion_date: str, buckets: DataFrame | None = None) -> int:
    """Write one date's Silver or Gold rows as Parquet in place of all that the date held before.

    Places the date no longer has disappear; other dates stay as they are.
    """
    places = [k for k in spec.PARTITION_KEYS if k != "ingestion_date"]
    folder = f"{root.rstrip('/')}/ingestion_date={ingestion_date}"
    return write_partitioned(df.drop("ingestion_date"), folder, places, replace="all", buckets=buckets)


def replace_dates(df: DataFrame, root: str, dates: Collection[str], buckets: DataFrame | None = None) -> dict[str, int]:
    """Write many dates' Silver or Gold rows in place of all that `dates` held before; return the rows of each date written.

    One job writes all dates.  Only a date that loses a place, or everything,
    is written on its own as a whole, and such dates side by side.  `df` is read
    more than once and is best written or checkpointed.
    """
    held = scan_dates(df.sparkSession, root, df.schema, lambda d: d in dates).select(*spec.PARTITION_KEYS)
    lost = held.subtract(df.select(*spec.PARTITION_KEYS))
    shrunk = [r["ingestion_date"] for r in lost.select("ingestion_date").distinct().collect()]  # one row per date
    counts = write_counted(df.where(~F.col("ingestion_date").isin(shrunk)), root, spec.PARTITION_KEYS, buckets=buckets)

    def replace(d: str) -> None:
        n = replace_date(df.where(F.col("ingestion_date") == F.lit(d)), root, d)
        if n:
            counts[d] = n

    at_once(df.sparkSession, (partial(replace, d) for d in shrunk))
    return counts


def scan_dates(spark: SparkSession, root: str, schema: StructType, wanted: Callable[[str], bool], key: str = "ingestion_date") -> DataFrame:
    """The wanted dates of a partitioned Parquet table with its declared schema; no file of another date is listed."""
    folders = [f for d, f in partition_folders(spark, root, key).items() if wanted(d)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def read_silver(spark: SparkSession, root: str, ingestion_date: str | None = None) -> DataFrame:
    """Scan Silver with its declared schema; partition values stay text."""
    if ingestion_date is None:
        return spark.read.schema(spec.SILVER_SCHEMA).option("basePath", root).parquet(root).select(*spec.SILVER_COLUMNS)
    return scan_dates(spark, root, spec.SILVER_SCHEMA, lambda d: d == str(ingestion_date)).select(*spec.SILVER_COLUMNS)


def read_silver_between(spark: SparkSession, root: str, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Scan the Silver dates from `lo` to `hi`, both included."""
    return scan_dates(spark, root, spec.SILVER_SCHEMA, lambda d: str(lo) <= d <= str(hi)).select(*spec.SILVER_COLUMNS)


def read_gold(spark: SparkSession, root: str, ingestion_date: str | None = None, fmt: str = "parquet") -> DataFrame:
    fmt = check_format(fmt)
    if fmt == "parquet" and ingestion_date is not None:
        return scan_dates(spark, root, spec.GOLD_SCHEMA, lambda d: d == str(ingestion_date)).select(*spec.GOLD_COLUMNS)
    reader = spark.read.format(fmt)
    df = (reader.schema(spec.GOLD_SCHEMA).option("basePath", root) if fmt == "parquet" else reader).load(root)
    if ingestion_date is not None:
        df = df.where(F.col("ingestion_date") == F.lit(str(ingestion_date)))
    return df.select(*spec.GOLD_COLUMNS)


def export_result(df: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Write a query result to `location`, replacing any earlier result there."""
    fmt = fmt.lower()
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(location)


def read_export(spark: SparkSession, location: str, schema, fmt: str = "parquet") -> DataFrame:
    fmt = fmt.lower()
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(location)
