"""Hand-written pages that pin down cleaning, de-duplication and storage behaviour."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.operators.clean import silver_transform
from snapshot_lake.plans import layers, queries

# Made-up directory records covering the edge cases.
PAGE = [
    {"id": "a", "name": "Zed Old", "brewery_type": "nano", "city": "Davis", "state": "California", "country": "United States", "longitude": "-121.5", "latitude": "38.5", "updated_at": "2025-01-01"},
    {"id": " a ", "name": " Alpha ", "brewery_type": "micro ", "city": "Davis", "state": " California", "country": "United States", "longitude": "-121.75", "latitude": 38.5, "updated_at": "2025-02-01"},
    {"id": "a", "name": "Zzz Undated", "brewery_type": "large", "city": "Davis", "state": "California", "country": "United States", "longitude": None, "latitude": None, "updated_at": None},
    {"id": "b", "name": "Beta 1", "brewery_type": "micro", "city": "Davis", "state": "California", "country": "United States", "longitude": "1", "latitude": "1", "updated_at": "2025-01-01"},
    {"id": "b", "name": "Beta 2", "brewery_type": "micro", "city": "Davis", "state": "California", "country": "United States", "longitude": "n/a", "latitude": "", "updated_at": "2025-01-01"},
    {"id": "c", "name": "Gamma", "brewery_type": "brewpub", "city": "Davis", "state": "California", "country": "United States", "postal_code": "01234"},
    {"id": "d", "name": "Delta", "brewery_type": None, "city": "Austin", "state": "Texas", "country": "United States"},
    {"id": "e", "name": "Epsilon", "brewery_type": "micro", "state": None, "state_province": "Bayern", "country": None},
    {"id": "f", "name": "\tZeta", "brewery_type": "micro", "state": "  ", "country": "Ireland"},
    {"id": "g", "name": "Bräu", "brewery_type": "bar", "state": "Kärnten/Süd", "country": "Austria"},
    {"id": None, "name": "No Id 1", "brewery_type": "micro", "state": "Texas", "country": "United States"},
    {"id": None, "name": "No Id 2", "brewery_type": "micro", "state": "Texas", "country": "United States"},
]
DATE = "2025-08-16"


def test_numeric_looking_partitions_and_history(spark, scratch_dir):
    root = f"{scratch_dir}/gold"
    rows = [("micro", 1, d, "C", s) for d in ("2025-08-15", "2025-08-16") for s in ("01", "02")]
    df = spark.createDataFrame(rows, spec.GOLD_SCHEMA)
    layers.write_gold(df.where(F.col("ingestion_date") == "2025-08-15"), root)
    layers.write_gold(df.where(F.col("ingestion_date") == "2025-08-16"), root)
    back = layers.read_gold(spark, root).collect()
    assert sorted((r.ingestion_date, r.state) for r in back) == sorted((r[2], r[4]) for r in rows)


def test_transform_needs_its_columns(spark):
    from snapshot_lake.operators.clean import is_empty_frame

    empty = spark.createDataFrame([], "struct<>")
    assert is_empty_frame(empty) and silver_transform(empty) is empty
    with pytest.raises(ValueError, match="required columns"):
        silver_transform(spark.createDataFrame([("x",)], "name string"))
