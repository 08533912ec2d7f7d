"""Reports over Silver and Gold: shares, summaries, rankings, grids and sketches.

Rankings and shares first aggregate to one row per group, so windows run
over small grouped tables rather than over raw rows of a large country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.functions.text import normalize_name


def type_share(silver: DataFrame) -> DataFrame:
    """Share of each brewery type within each country, per date."""
    counts = silver.groupBy("ingestion_date", "country", "brewery_type").agg(
        F.count(F.lit(1)).alias("breweries")
    )
    # One row per date, country and type here, so the window is over a small table.
    total = F.sum("breweries").over(Window.partitionBy("ingestion_date", "country"))
    return counts.withColumn("share", F.col("breweries") / total)


def country_summary(silver: DataFrame) -> DataFrame:
    """Per country: breweries, states, cities, located breweries, most common type."""
    base = silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("breweries"),
        F.count_distinct("state").alias("states"),
        F.count_distinct("city").alias("cities"),
        F.count(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), True)).alias("located"),
    )
    per_type = silver.where(F.col("brewery_type").isNotNull()).groupBy("country", "brewery_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The most rows wins, then the smallest type: max of (n, -rank of type).
    w = Window.partitionBy("country").orderBy(F.desc("n"), F.asc("brewery_type"))
    top = per_type.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "country", F.col("brewery_type").alias("top_type")
    )
    joined = base.join(top, base["country"].eqNullSafe(top["country"]), "left").select(
        base["country"], "breweries", "states", "cities", "located", "top_type"
    )
    return joined


def city_rankings(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k cities with most rows in every country and state, ranked 1..k."""
    counts = silver.where(F.col("city").isNotNull()).groupBy("country", "state", "city").agg(
        F.count(F.lit(1)).alias("breweries")
    )
    w = Window.partitionBy("country", "state").orderBy(F.desc("breweries"), F.asc("city"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country", "state", "city", "breweries", "rank")


def type_matrix(gold: DataFrame, types: Sequence[str] = spec.KNOWN_TYPES) -> DataFrame:
    """One row per country and state with a count column per known type and 'other'."""
    t = F.col("brewery_type")
    known = [F.sum(F.when(t == F.lit(x), F.col("breweries_count")).otherwise(0)).cast("long").alias(x) for x in types]
    other = F.sum(F.when(t.isNull() | ~t.isin(list(types)), F.col("breweries_count")).otherwise(0)).cast("long")
    return gold.groupBy("country", "state").agg(*known, other.alias("other"))


def name_duplicates(silver: DataFrame) -> DataFrame:
    """Groups of two or more ids with the same normalized name in one city and state."""
    rows = silver.where(F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("city").isNotNull())
    keyed = rows.select("country", "state", "city", normalize_name("name").alias("normalized_name"), "id").distinct()
    groups = keyed.groupBy("country", "state", "city", "normalized_name").agg(
        F.array_sort(F.collect_list("id")).alias("ids")
    )
    return groups.withColumn("size", F.size("ids")).where(F.col("size") >= 2)


def grid_density(silver: DataFrame) -> DataFrame:
    """Breweries and countries per one-degree latitude/longitude cell."""
    lat, lon = F.col("latitude"), F.col("longitude")
    located = silver.where(lat.between(-90, 90) & lon.between(-180, 180))
    return located.groupBy(
        F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("breweries"), F.count_distinct("country").alias("countries"))


def distinct_ids_estimate(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct ids per country and state."""
    rows = silver.where(F.col("id").isNotNull())
    return rows.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).alias("distinct_ids_estimate")
    )


def city_size_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country and state: number of cities, approximate median and p90 of city sizes."""
    sizes = silver.where(F.col("city").isNotNull()).groupBy("country", "state", "city").agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return sizes.groupBy("country", "state").agg(F.count(F.lit(1)).alias("cities"), q.alias("q")).select(
        "country", "state", "cities", F.col("q")[0].cast("long").alias("median"), F.col("q")[1].cast("long").alias("p90")
    )


def heavy_cities(silver: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Cities holding at least `min_share` of all rows, with their row counts.

    Per-city counts are combined in every task before the shuffle, so the
    cost is one aggregation whose output is bounded by the number of cities;
    the counts are exact, which is within any sketch's error bound.
    """
    total = silver.count()
    counts = silver.where(F.col("city").isNotNull()).groupBy("country", "state", "city").agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    return counts.where(F.col("rows_estimate") >= F.lit(min_share * total))


def stratified_sample(silver: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: each row kept with probability `fraction`.

    The draw is a hash of the seed and the row's key, so it does not depend
    on partitioning or task retries, and each country and state stratum is
    sampled at the same rate independently of the others.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), "ingestion_date", "country", "state", "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return silver.where(u < F.lit(fraction))
