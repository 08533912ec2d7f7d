import pytest
from pyspark.sql import functions as F

from snapshot_lake.plans import lake_reports
from snapshot_lake.sources.listing import SnapshotNotFound, latest_in_listing
from tests.oracle import assert_same

CASES = [
    ("run_latest_bronze_snapshot", "LATEST_BRONZE_SNAPSHOT_SQL"),
    ("run_latest_silver_snapshot", "LATEST_SILVER_SNAPSHOT_SQL"),
    ("run_latest_complete_snapshot", "LATEST_COMPLETE_SNAPSHOT_SQL"),
    ("run_lake_inventory", "LAKE_INVENTORY_SQL"),
    ("run_small_files_report", "SMALL_FILES_REPORT_SQL"),
    ("run_listing_vs_landing", "LISTING_VS_LANDING_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, func, sql, tables):
    tables_dir = f"{data_root}/{tables}"
    assert_same(getattr(lake_reports, func)(spark, tables_dir), tables_dir, getattr(lake_reports, sql))


def _listing(spark, keys):
    """A made-up bucket listing holding the given keys."""
    return spark.createDataFrame(
        [(k, "b", 1, None) for k in keys], "object_key string, bucket string, size_bytes long, last_modified timestamp"
    )


def test_latest_ignores_malformed_folders(spark):
    keys = [
        "ds/run_date=2025-08-15/page=0001/breweries.json",
        "ds/run_date=2025-08-16/page=0001/breweries.json",
        "ds/run_date=tmp/page=0001/breweries.json",
        "ds/run_date=2025-08-17_old/x",
        "ds/run_date=2025-08-18",
    ]
    d, df = latest_in_listing(_listing(spark, keys), "b", "ds", "run_date", "latest")
    assert d == "2025-08-16"
    assert df.collect()[0]["latest"] == "2025-08-16"


def test_errors_distinguish_empty_and_malformed(spark):
    with pytest.raises(SnapshotNotFound, match="no snapshot folder under b/ds"):
        latest_in_listing(_listing(spark, ["other/x"]), "b", "ds", "run_date", "latest")
    with pytest.raises(SnapshotNotFound, match="well-formed"):
        latest_in_listing(_listing(spark, ["ds/run_date=tmp/x"]), "b", "ds", "run_date", "latest")


def test_complete_snapshot_needs_manifest(spark):
    keys = ["ds/run_date=2025-08-16/manifest.json", "ds/run_date=2025-08-17/page=0001/breweries.json"]
    from snapshot_lake.sources.listing import latest_complete_run_date

    rows = latest_complete_run_date(_listing(spark, keys), "b", "ds").collect()
    assert [r[0] for r in rows] == ["2025-08-16"]
    assert latest_complete_run_date(_listing(spark, keys[1:]), "b", "ds").count() == 0
    assert _listing(spark, keys).where(F.lit(True)).count() == 2


def test_partition_audit_counts_written_files(spark, sf001, scratch_dir):
    import glob
    import os

    from snapshot_lake.plans import jobs
    from snapshot_lake.sources.tables import brewery_records

    root = f"{scratch_dir}/silver"
    jobs.silver_backfill(spark, brewery_records(spark, sf001), root)
    audit = lake_reports.partition_files(spark, root).collect()
    files = glob.glob(f"{root}/**/*.parquet", recursive=True)
    assert sum(r.files for r in audit) == len(files)
    assert sum(r.bytes for r in audit) == sum(os.path.getsize(f) for f in files)
    assert len(audit) == len({os.path.dirname(f) for f in files})
