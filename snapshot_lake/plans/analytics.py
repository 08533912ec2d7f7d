"""Analytical reports over the Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import spec
from snapshot_lake.operators import analytics
from snapshot_lake.plans import layers
from snapshot_lake.plans.daily import SNAPSHOT_DATE, cleaning_sql, gold_of, silver_of
from snapshot_lake.plans.lake_tables import lake_tables

SAMPLE_SEED = 42


def silver_of_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.read_silver(spark, lake_tables(spark, tables_dir)["silver"])


def run_brewery_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.type_share(silver_of_all_dates(spark, tables_dir))


def run_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.country_summary(silver_of(spark, tables_dir))


def run_city_rankings_all_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.city_rankings(silver_of(spark, tables_dir), 3)


def run_state_type_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.type_matrix(gold_of(spark, tables_dir))


def run_name_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.name_duplicates(silver_of(spark, tables_dir))


def run_geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.grid_density(silver_of(spark, tables_dir))


def run_approx_distinct_ids_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_ids_estimate(silver_of_all_dates(spark, tables_dir))


def run_approx_city_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.city_size_quantiles(silver_of(spark, tables_dir))


def run_approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.heavy_cities(silver_of_all_dates(spark, tables_dir), 0.01)


def run_stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.stratified_sample(silver_of(spark, tables_dir), 0.1, SAMPLE_SEED)


# DuckDB statements over the input tables that state what the queries above
# return; the tests compare each query with its statement.

_ISO = "regexp_full_match(run_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

_SILVER_ALL = f"""(
SELECT id, name, brewery_type, street, city, postal_code, longitude, latitude, phone, website_url,
       run_date AS ingestion_date, nullif(country, '') AS country, nullif(state, '') AS state
FROM ({cleaning_sql(_ISO, snapshot_col='run_date')}))"""

_SILVER_D = f"(SELECT * FROM {_SILVER_ALL} WHERE ingestion_date = '{SNAPSHOT_DATE}')"

BREWERY_TYPE_SHARE_SQL = f"""
SELECT *, breweries / sum(breweries) OVER (PARTITION BY ingestion_date, country) AS share FROM (
  SELECT ingestion_date, country, brewery_type, count(*) AS breweries FROM {_SILVER_ALL}
  GROUP BY ingestion_date, country, brewery_type)"""

COUNTRY_SUMMARY_SQL = f"""
SELECT country, count(*) AS breweries, count(DISTINCT state) AS states, count(DISTINCT city) AS cities,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located,
       (SELECT brewery_type FROM {_SILVER_D} t WHERE t.country IS NOT DISTINCT FROM s.country
          AND brewery_type IS NOT NULL GROUP BY brewery_type ORDER BY count(*) DESC, brewery_type LIMIT 1) AS top_type
FROM {_SILVER_D} s GROUP BY country"""

CITY_RANKINGS_ALL_STATES_SQL = f"""
SELECT country, state, city, breweries, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country, state ORDER BY breweries DESC, city) AS rank FROM (
    SELECT country, state, city, count(*) AS breweries
    FROM {_SILVER_D} WHERE city IS NOT NULL GROUP BY country, state, city)
) WHERE rank <= 3"""

STATE_TYPE_MATRIX_SQL = f"""
SELECT country, state,
       {', '.join(f"count(*) FILTER (WHERE brewery_type = '{t}') AS {t}" for t in spec.KNOWN_TYPES)},
       count(*) FILTER (WHERE brewery_type IS NULL OR brewery_type NOT IN
                        ({', '.join(repr(t) for t in spec.KNOWN_TYPES)})) AS other
FROM {_SILVER_D} GROUP BY country, state"""

GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS breweries, count(DISTINCT country) AS countries
FROM {_SILVER_D} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL"""

# Unicode white space, as Java's (?U)\s matches it.
_WHITE = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

NAME_DUPLICATE_GROUPS_SQL = f"""
SELECT country, state, city, normalized_name, list_sort(list(DISTINCT id)) AS ids,
       CAST(count(DISTINCT id) AS INTEGER) AS size
FROM (
  SELECT country, state, city, id,
         regexp_replace(regexp_replace(lower(name), '{_WHITE}', ' ', 'g'), '^ | $', '', 'g') AS normalized_name
  FROM {_SILVER_D} WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL
) GROUP BY ALL HAVING count(DISTINCT id) >= 2"""
