"""History across Silver dates: day-over-day changes, type 2 versions, current rows.

Snapshots are independent tables, one per date.  Comparisons pair each date
with the previous Silver date through a small table of dates (one row per
day, so it is broadcast); per-id windows see at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake import spec


def snapshot_dates(df: DataFrame, date_col: str = "ingestion_date") -> DataFrame:
    """Distinct dates with their position and the previous and next date.

    One row per date; the window over it sees only that small table.
    """
    dates = df.select(F.col(date_col).alias("d")).distinct()
    w = Window.orderBy("d")
    return F.broadcast(
        dates.select(
            "d",
            F.row_number().over(w).alias("idx"),
            F.lag("d").over(w).alias("prev_d"),
            F.lead("d").over(w).alias("next_d"),
        )
    )


def totals_trend(gold: DataFrame) -> DataFrame:
    """Per date, country and state: total, total on the previous date, and delta."""
    totals = gold.groupBy("ingestion_date", "country", "state").agg(
        F.sum("breweries_count").cast("long").alias("total")
    )
    dates = snapshot_dates(totals)
    cur = totals.join(dates, totals["ingestion_date"] == dates["d"]).select(
        "ingestion_date", "country", "state", "total", "prev_d"
    )
    prev = totals.select(
        F.col("ingestion_date").alias("p_date"),
        F.col("country").alias("p_country"),
        F.col("state").alias("p_state"),
        F.col("total").alias("p_total"),
    )
    joined = cur.join(
        prev,
        (cur["prev_d"] == prev["p_date"])
        & cur["country"].eqNullSafe(prev["p_country"])
        & cur["state"].eqNullSafe(prev["p_state"]),
        "left",
    )
    previous = F.when(F.col("prev_d").isNotNull(), F.coalesce(F.col("p_total"), F.lit(0)))
    return joined.select(
        "ingestion_date",
        "country",
        "state",
        "total",
        previous.cast("long").alias("previous_total"),
        (F.col("total") - previous).cast("long").alias("delta"),
    )


def reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver row counts against Gold totals per date, country and state."""
    keys = ["ingestion_date", "country", "state"]
    s = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy(*keys).agg(F.sum("breweries_count").cast("long").alias("gold_total"))
    g = g.select(*[F.col(k).alias(f"g_{k}") for k in keys], "gold_total")
    joined = s.join(
        g, [s[k].eqNullSafe(g[f"g_{k}"]) for k in keys], "full_outer"
    )
    return joined.select(
        *[F.when(F.col("silver_rows").isNotNull(), F.col(k)).otherwise(F.col(f"g_{k}")).alias(k) for k in keys],
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce("gold_total", F.lit(0)).cast("long").alias("gold_total"),
    ).withColumn("equal", F.col("silver_rows") == F.col("gold_total"))


def _attrs() -> F.Column:
    return F.struct(*[F.col(c) for c in spec.ATTRIBUTE_COLUMNS])


#: What `differences` gives: when an id was added, removed or changed, the Silver date before that, and the attributes from then on.
DIFFERENCE_COLUMNS = ["ingestion_date", "previous_date", "id", "change", *spec.ATTRIBUTE_COLUMNS]


def differences(silver: DataFrame) -> DataFrame:
    """Ids added, removed or changed on each Silver date against the one before; on the first date all are added.

    Each date is joined with the next one by id, so hot dates spread over tasks.
    """
    dates = snapshot_dates(silver)
    dated = silver.where("id IS NOT NULL").join(dates, F.col("ingestion_date") == F.col("d"))
    now = dated.select(F.col("d").alias("date"), "id", _attrs().alias("now"))
    before = dated.where("next_d IS NOT NULL").select(F.col("next_d").alias("date"), "id", _attrs().alias("before"))
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(~F.col("now").eqNullSafe(F.col("before")), "changed")
    )
    found = now.join(before, ["date", "id"], "full_outer").withColumn("change", change).where("change IS NOT NULL")
    return found.join(dates, F.col("date") == F.col("d")).select(
        F.col("date").alias("ingestion_date"), F.col("prev_d").alias("previous_date"), "id", "change", "now.*"
    )


def changes(silver: DataFrame) -> DataFrame:
    """Ids added, removed or changed between each Silver date and the previous one."""
    return differences(silver).where("previous_date IS NOT NULL").select("ingestion_date", "previous_date", "id", "change")


def versions(differences: DataFrame) -> DataFrame:
    """Type 2 history: a version lasts from one difference of its id to the next, or still.

    An id has at most one difference per date, so its rows fit in one task.
    """
    following = F.lead("ingestion_date").over(Window.partitionBy("id").orderBy("ingestion_date"))
    ended = differences.where("id IS NOT NULL").withColumn("valid_to", following).where("change <> 'removed'")
    return ended.select(
        "id", F.col("ingestion_date").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *spec.ATTRIBUTE_COLUMNS
    )


def current_rows(differences: DataFrame, last_date: str) -> DataFrame:
    """Each id ever seen as it was last, with the first and last date that list it; `last_date` is the last date compared."""
    present = F.when(F.col("change") != "removed", F.struct("ingestion_date", *spec.ATTRIBUTE_COLUMNS))
    latest = differences.where("id IS NOT NULL").groupBy("id").agg(
        F.max(present).alias("row"),
        F.min("ingestion_date").alias("first_seen"),
        F.max(F.struct("ingestion_date", "change", "previous_date")).alias("last"),
    )
    active = F.col("last.change") != "removed"
    return latest.select(
        "id",
        *[F.col(f"row.{c}").alias(c) for c in spec.ATTRIBUTE_COLUMNS],
        "first_seen",
        F.when(active, F.lit(last_date)).otherwise(F.col("last.previous_date")).alias("last_seen"),
        active.alias("active"),
    )


def fold_types(gold: DataFrame) -> DataFrame:
    """Gold counts by brewery type in lower case, with its stored spellings and the count under other ones."""
    folded = F.lower("brewery_type")
    respelled = F.when(F.col("brewery_type") != folded, F.col("breweries_count")).otherwise(0)
    return (
        gold.groupBy("ingestion_date", "country", "state", folded.alias("folded"))
        .agg(
            F.sum("breweries_count").alias("breweries_count"),
            F.count("brewery_type").alias("spellings"),  # Gold has one row per stored type
            F.sum(respelled).alias("respelled_count"),
        )
        .withColumnRenamed("folded", "brewery_type")
    )


def type_transitions(silver: DataFrame) -> DataFrame:
    """Per country, how often breweries moved from one type to another between the dates that list them, and how many did.

    Types count in lower case.  A move belongs to the country of the later row;
    an id has one row per date, so its rows fit in one task.
    """
    by_date = Window.partitionBy("id").orderBy("ingestion_date")
    rows = silver.where("id IS NOT NULL AND brewery_type IS NOT NULL").select("id", "ingestion_date", "country", F.lower("brewery_type").alias("to_type"))
    moves = rows.withColumn("from_type", F.lag("to_type").over(by_date)).where("from_type <> to_type")
    of_brewery = moves.groupBy("country", "from_type", "to_type", "id").count()
    return of_brewery.groupBy("country", "from_type", "to_type").agg(F.sum("count").alias("moves"), F.count(F.lit(1)).alias("breweries"))


def fill_gaps(silver: DataFrame) -> DataFrame:
    """Silver with a row for every date that lacks an id which earlier and later dates have.

    The added row is the id's last one before the gap; `carried` marks it.  Rows
    without an id are never carried, nor are breweries that don't come back.
    """
    dates = snapshot_dates(silver).select("d", "idx")
    columns = silver.columns
    known = silver.where("id IS NOT NULL").join(dates, F.col("ingestion_date") == F.col("d"))
    back = F.lead("idx").over(Window.partitionBy("id").orderBy("idx"))
    before_gap = known.withColumn("back", back).where("back > idx + 1").withColumn("missing", F.explode(F.expr("sequence(idx + 1, back - 1)")))
    missing = dates.select(F.col("idx").alias("missing"), F.col("d").alias("missing_date"))
    carried = before_gap.drop("d", "idx").join(F.broadcast(missing), "missing").withColumn("ingestion_date", F.col("missing_date"))
    return silver.withColumn("carried", F.lit(False)).unionByName(carried.select(*columns, F.lit(True).alias("carried")))
