import datetime
import json

import pytest

from snapshot_lake.plans import refresh
from snapshot_lake.plans.daily import TYPES_PER_STATE_SQL
from tests.oracle import assert_same


def _pages(spark, rows):
    return spark.createDataFrame(rows, "object_key string, run_date string, page int, landed_at timestamp, body string")


def test_export_replaces_earlier_result(spark, sf001, scratch_dir):
    location = f"{scratch_dir}/out"
    for fmt in ("parquet", "json", "csv"):
        from snapshot_lake.plans.daily import COUNTRY, SNAPSHOT_DATE, gold_of
        from snapshot_lake.plans.queries import types_per_state

        result = types_per_state(gold_of(spark, sf001), SNAPSHOT_DATE, COUNTRY)
        refresh.export_result(result, location, fmt)
        back = refresh.export_result(result, location, fmt)
        assert_same(back, sf001, TYPES_PER_STATE_SQL)


def test_refresh_again_replaces_the_date_and_names_the_failed_stage(spark, scratch_dir):
    from snapshot_lake.plans import layers

    at = datetime.datetime(2025, 8, 16)
    schema = "run_date string, page int, landed_at timestamp, body string, object_key string"

    def pages(date, *states):
        body = json.dumps([{"id": s, "name": "n", "country": "C", "state": s} for s in states])
        return spark.createDataFrame([(date, 1, at, body, "")], schema)

    refresh.full_refresh(spark, pages("2025-08-15", "x"), scratch_dir)
    refresh.full_refresh(spark, pages("2025-08-16", "a", "b"), scratch_dir)
    report = refresh.full_refresh(spark, pages("2025-08-16", "b"), scratch_dir)
    assert report.rows == {"bronze_pages": 1, "bronze_records": 1, "silver": 1, "gold": 1}
    gold = layers.read_gold(spark, report.paths["gold"]).collect()
    assert sorted((r.ingestion_date, r.state) for r in gold) == [("2025-08-15", "x"), ("2025-08-16", "b")]
    with pytest.raises(refresh.RefreshFailed, match="'silver'.*no records of 2025-08-17"):
        refresh.full_refresh(spark, pages("2025-08-16", "b"), scratch_dir, "2025-08-17")
    with pytest.raises(refresh.RefreshFailed, match="'fetch'"):
        refresh.api_refresh(spark, f"file://{scratch_dir}/none-{{page}}", "2025-08-17", scratch_dir)
