"""The named queries as Spark SQL over the catalog tables.

Analysts who work in SQL query the registered tables by name; these
statements give the same rows as the DataFrame versions in `queries.py`.
Parameters are bound as named arguments, never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SILVER_SLICE_PREVIEW = """
SELECT * FROM {silver}
WHERE ingestion_date = :d AND country = :country AND state = :state
LIMIT 10"""

TOP_SEGMENTS = """
SELECT country, state, brewery_type, breweries_count FROM {gold}
WHERE ingestion_date = :d
ORDER BY breweries_count DESC, country ASC NULLS LAST, state ASC NULLS LAST, brewery_type ASC NULLS LAST
LIMIT 20"""

# The states are bound as an array; one that is listed twice counts once.
TOP_STATES = """
SELECT state, CAST(sum(breweries_count) AS BIGINT) AS total_breweries
FROM {gold} JOIN (SELECT explode(array_distinct(:states)) AS state) USING (state)
WHERE ingestion_date = :d AND country = :country
GROUP BY state
ORDER BY total_breweries DESC, state
LIMIT 10"""

TOP_CITIES = """
SELECT city, COUNT(*) AS breweries FROM {silver}
WHERE ingestion_date = :d AND country = :country AND state = :state
GROUP BY city HAVING COUNT(*) >= 3
ORDER BY breweries DESC, city ASC NULLS LAST
LIMIT 20"""

SILVER_PREVIEW = """
SELECT * FROM {silver} WHERE ingestion_date = :d LIMIT 20"""

TYPES_PER_STATE = """
SELECT state, brewery_type, CAST(SUM(breweries_count) AS BIGINT) AS total FROM {gold}
WHERE ingestion_date = :d AND country = :country
GROUP BY state, brewery_type
ORDER BY state ASC NULLS LAST, total DESC NULLS LAST, brewery_type ASC NULLS LAST"""


def run_sql(spark: SparkSession, statement: str, silver: str, gold: str, **params) -> DataFrame:
    """Run one of the statements above against catalog tables `silver` and `gold`."""
    text = statement.format(silver=silver, gold=gold)
    used = {k: v for k, v in params.items() if f":{k}" in text}
    return spark.sql(text, args=used)
