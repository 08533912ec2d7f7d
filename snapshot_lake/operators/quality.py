"""Quality checks of Bronze records: defects cleaning absorbs, quarantine, hot keys.

Distinct counts over whole rows are computed by first grouping identical
rows (each task pre-aggregates its copies), so repeated rows of a hot id
reach the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.functions.text import is_iso_date, parse_decimal, trim_spaces
from snapshot_lake.functions.time import date_start_micros, micros

QUARANTINE_REASONS = [
    "bad_run_date",
    "missing_id",
    "missing_name",
    "missing_country",
    "bad_coordinate",
    "coordinate_out_of_range",
]


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (trim_spaces(c) == F.lit(""))


def _bad_number(c: str) -> F.Column:
    return F.col(c).isNotNull() & parse_decimal(c).isNull()


def _out_of_range() -> F.Column:
    lat, lon = parse_decimal("latitude"), parse_decimal("longitude")
    return F.coalesce((lat < -90) | (lat > 90), F.lit(False)) | F.coalesce((lon < -180) | (lon > 180), F.lit(False))


def quality_report(records: DataFrame) -> DataFrame:
    """Per run_date (malformed ones too): counts of the defects cleaning hides."""
    cols = [c for c in spec.RECORD_COLUMNS if c in records.columns]
    copies = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")

    def rows_where(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return copies.groupBy("run_date").agg(
        F.sum(n).cast("long").alias("rows"),
        rows_where(_blank("id")).alias("missing_ids"),
        rows_where(F.col("id").isNotNull() & (F.col("id") != trim_spaces("id"))).alias("padded_ids"),
        F.count_distinct(F.when(~_blank("id"), trim_spaces("id"))).alias("distinct_ids"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        rows_where(_bad_number("longitude") | _bad_number("latitude")).alias("bad_coordinates"),
        rows_where(_out_of_range()).alias("out_of_range"),
        rows_where(F.col("country").isNull() | F.col("state").isNull()).alias("unknown_place"),
        rows_where(F.col("updated_at").isNull()).alias("missing_updated_at"),
    )


def with_reasons(records: DataFrame) -> DataFrame:
    """Add `reasons`: the basic rules a record breaks, in a fixed order."""
    checks = [
        ~is_iso_date("run_date"),
        _blank("id"),
        _blank("name"),
        _blank("country"),
        _bad_number("longitude") | _bad_number("latitude"),
        _out_of_range(),
    ]
    tagged = F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, QUARANTINE_REASONS)])
    return records.withColumn("reasons", F.filter(tagged, lambda x: x.isNotNull()))


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fit for cleaning, quarantined with reasons) from one tagged plan."""
    tagged = with_reasons(records)
    bad = F.size("reasons") > 0
    return tagged.where(~bad).drop("reasons"), tagged.where(bad)


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Ids with two or more rows in one snapshot and how their copies differ."""
    cols = [c for c in spec.RECORD_COLUMNS if c in records.columns]
    copies = records.where(is_iso_date("run_date") & ~_blank("id")).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        copies.groupBy("run_date", trim_spaces("id").alias("tid"))
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.col("n") - 1).alias("exact_copies"),
            F.count_distinct("updated_at").alias("versions"),
            F.count_distinct(trim_spaces("name")).alias("names"),
        )
        .where(F.col("rows") >= 2)
        .select("run_date", F.col("tid").alias("id"), "rows", "exact_copies", "versions", "names")
    )


def id_skew(records: DataFrame, k: int = 20) -> DataFrame:
    """The k ids with the most rows, their share of all rows and their dates."""
    total = records.count()
    per_id = records.groupBy(trim_spaces("id").alias("id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("run_date").alias("dates")
    )
    top = per_id.orderBy(F.desc("rows"), F.asc_nulls_last("id")).limit(k)
    return top.select("id", "rows", (F.col("rows") / F.lit(float(max(total, 1)))).alias("share"), "dates")


def completeness(records: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Per run date: rows, pages, distinct ids and the change from the previous date."""
    dated = records.where(is_iso_date("run_date"))
    per_date = dated.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page").alias("pages"),
        F.count_distinct(F.when(~_blank("id"), trim_spaces("id"))).alias("distinct_ids"),
    )
    # One row per run date, so this window sees a table of dates only.
    w = Window.orderBy("run_date")
    prev = F.lag("distinct_ids").over(w)
    change = F.when(prev.isNotNull() & (prev != 0), F.col("distinct_ids") / prev - 1)
    out = per_date.select("run_date", "rows", "pages", "distinct_ids", prev.alias("previous_ids"), change.alias("change"))
    return out.withColumn("partial", F.coalesce(F.col("change") < -threshold, F.lit(False)))


def late_landings(records: DataFrame) -> DataFrame:
    """Per run date: rows landed a day or more after the snapshot date, worst delay."""
    dated = records.where(is_iso_date("run_date"))
    delay = micros("landed_at") - date_start_micros("run_date")
    return dated.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay >= F.lit(86_400_000_000), True)).alias("late_rows"),
        (F.max(delay) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )
