import pytest

from snapshot_lake.operators import quality as ops
from snapshot_lake.plans import quality
from tests.oracle import assert_same

CASES = [
    ("run_bronze_quality_report", "BRONZE_QUALITY_REPORT_SQL", False),
    ("run_record_quarantine", "RECORD_QUARANTINE_SQL", False),
    ("run_duplicate_id_report", "DUPLICATE_ID_REPORT_SQL", False),
    ("run_id_skew_report", "ID_SKEW_REPORT_SQL", True),
    ("run_snapshot_completeness", "SNAPSHOT_COMPLETENESS_SQL", False),
    ("run_late_landings", "LATE_LANDINGS_SQL", False),
]


@pytest.mark.parametrize("func,sql,ordered", CASES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, func, sql, ordered, tables):
    tables_dir = f"{data_root}/{tables}"
    assert_same(getattr(quality, func)(spark, tables_dir), tables_dir, getattr(quality, sql), ordered=ordered)


def test_split_partitions_every_row(spark, sf001):
    from snapshot_lake.sources.tables import brewery_records

    records = brewery_records(spark, sf001)
    fit, bad = ops.split_records(records)
    assert fit.count() + bad.count() == records.count()
    assert bad.where("size(reasons) = 0").count() == 0
