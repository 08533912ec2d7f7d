"""Named analytical queries over Silver and Gold.

Each takes a Silver or Gold DataFrame plus parameters.  Filters are on the
partition keys, so on a table scan they become partition filters; top-k
queries end in orderBy().limit(), which Spark plans as a per-task top-k
followed by one small merge (TakeOrderedAndProject), never a full sort.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake import spec


def iso_date(value: str | dt.date) -> str:
    """A date argument as the ISO text the partition key stores."""
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def partition_slice(
    df: DataFrame,
    ingestion_date: str | dt.date | None = None,
    country: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Rows of one partition: the AND of exact equalities on the keys given."""
    conds = []
    if ingestion_date is not None:
        conds.append(F.col("ingestion_date") == F.lit(iso_date(ingestion_date)))
    if country is not None:
        conds.append(F.col("country") == F.lit(country))
    if state is not None:
        conds.append(F.col("state") == F.lit(state))
    for c in conds:
        df = df.where(c)
    return df


def silver_slice_preview(silver: DataFrame, ingestion_date, country: str, state: str, n: int = 10) -> DataFrame:
    """A few whole Silver rows of one date, country and state partition."""
    return partition_slice(silver, ingestion_date, country, state).select(*spec.SILVER_COLUMNS).limit(n)


def silver_preview(silver: DataFrame, ingestion_date, n: int = 20) -> DataFrame:
    """A few whole Silver rows of one date."""
    return partition_slice(silver, ingestion_date).select(*spec.SILVER_COLUMNS).limit(n)


def top_segments(gold: DataFrame, ingestion_date, k: int = 20) -> DataFrame:
    """The k largest (country, state, type) counts of one date, ties by the keys."""
    return (
        partition_slice(gold, ingestion_date)
        .select("country", "state", "brewery_type", "breweries_count")
        .orderBy(
            F.desc("breweries_count"),
            F.asc_nulls_last("country"),
            F.asc_nulls_last("state"),
            F.asc_nulls_last("brewery_type"),
        )
        .limit(k)
    )


def top_states(gold: DataFrame, ingestion_date, country: str, states: Sequence[str], k: int = 10) -> DataFrame:
    """Totals of the listed states of one country, largest first.

    The list is a literal IN filter on a partition key, so only those state
    directories are read; a state listed twice counts once.
    """
    wanted = sorted(set(states))
    return (
        partition_slice(gold, ingestion_date, country)
        .where(F.col("state").isin(wanted))
        .groupBy("state")
        .agg(F.sum("breweries_count").cast("long").alias("total_breweries"))
        .orderBy(F.desc("total_breweries"), F.asc_nulls_last("state"))
        .limit(k)
    )


def top_cities(silver: DataFrame, ingestion_date, country: str, state: str, min_count: int = 3, k: int = 20) -> DataFrame:
    """Cities of one state with at least `min_count` rows, largest first."""
    return (
        partition_slice(silver, ingestion_date, country, state)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("breweries"))
        .where(F.col("breweries") >= min_count)
        .orderBy(F.desc("breweries"), F.asc_nulls_last("city"))
        .limit(k)
    )


def types_per_state(gold: DataFrame, ingestion_date, country: str) -> DataFrame:
    """Totals per state and type of one country: state, then total descending."""
    return (
        partition_slice(gold, ingestion_date, country)
        .groupBy("state", "brewery_type")
        .agg(F.sum("breweries_count").cast("long").alias("total"))
        .orderBy(F.asc_nulls_last("state"), F.desc_nulls_last("total"), F.asc_nulls_last("brewery_type"))
    )


def gold_rollup(gold: DataFrame, ingestion_date) -> DataFrame:
    """Gold of one date summed over types, per country and state."""
    return (
        partition_slice(gold, ingestion_date)
        .groupBy("country", "state")
        .agg(F.sum("breweries_count").cast("long").alias("total_breweries"))
    )
