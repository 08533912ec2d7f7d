"""Refreshes of dates with fewer pages than before or none; the pages are made up for the tests."""

import datetime as dt
import json

import pytest
from snapshot_lake.plans import jobs, layers, refresh
from snapshot_lake.sources import catalog
from snapshot_lake.sources.listing import SnapshotNotFound
from tests.oracle import assert_same

SCHEMA = "run_date string, page int, landed_at timestamp, body string, object_key string"


def landed(spark, *pages):
    """(date, page, states) or (date, page, body) as landed pages."""
    at = dt.datetime(2025, 8, 16)
    bodies = [b if isinstance(b, str) else json.dumps([{"id": f"{d}{s}", "name": "n", "country": "C", "state": s} for s in b]) for d, _, b in pages]
    return spark.createDataFrame([(d, p, at, body, "") for (d, p, _), body in zip(pages, bodies, strict=True)], SCHEMA)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_period_refresh_equals_its_statement(spark, data_root, tables):
    assert_same(refresh.run_period_refresh(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", refresh.PERIOD_REFRESH_SQL)


def test_scans_of_dates_list_no_other_date(spark, scratch_dir):
    root = f"{scratch_dir}/silver"
    refresh.period_refresh(spark, landed(spark, *((f"2025-08-0{n}", 1, ["s"]) for n in range(1, 6))), scratch_dir, "2025-08-01", "2025-08-05")
    found = layers.read_silver_between(spark, root, dt.date(2025, 8, 2), "2025-08-04")
    assert {f.split("ingestion_date=")[1][:10] for f in found.inputFiles()} == {"2025-08-02", "2025-08-03", "2025-08-04"}
    assert found.count() == 3 and layers.read_silver_between(spark, root, "2026-01-01", "2026-02-01").count() == 0
    with pytest.raises(SnapshotNotFound, match="no snapshot folder"):
        jobs.latest_silver_date(spark, f"{scratch_dir}/nowhere")


def test_registering_again_adds_the_dates_written_since(spark, scratch_dir):
    root, table = f"{scratch_dir}/silver", f"again_{scratch_dir.rsplit('-', 1)[1]}"

    def places():
        return sorted((r.ingestion_date, r.state or "") for r in spark.table(name).collect())

    refresh.full_refresh(spark, landed(spark, ("2025-08-01", 1, ["a", "it's"])), scratch_dir)
    name = catalog.register_silver(spark, root, table=table)
    refresh.full_refresh(spark, landed(spark, ("2025-08-02", 1, ["b", ""])), scratch_dir)
    assert len(places()) == 2
    catalog.register_silver(spark, root, table=table)
    assert places() == [("2025-08-01", "a"), ("2025-08-01", "it's"), ("2025-08-02", ""), ("2025-08-02", "b")]
    refresh.full_refresh(spark, landed(spark, ("2025-08-02", 1, ["c"])), scratch_dir)
    catalog.register_silver(spark, root, table=table, dates=["2025-08-02"])
    assert places() == [("2025-08-01", "a"), ("2025-08-01", "it's"), ("2025-08-02", "c")]
