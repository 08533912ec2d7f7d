import pytest
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.operators.clean import silver_history
from snapshot_lake.plans import history, layers
from snapshot_lake.sources.tables import brewery_records
from tests.oracle import assert_same

CASES = [
    ("run_silver_backfill", "SILVER_BACKFILL_SQL"),
    ("run_gold_backfill", "GOLD_BACKFILL_SQL"),
    ("run_gold_history_trend", "GOLD_HISTORY_TREND_SQL"),
    ("run_gold_type_normalization", "GOLD_TYPE_NORMALIZATION_SQL"),
    ("run_gold_reconcile", "GOLD_RECONCILE_SQL"),
    ("run_type_transitions", "TYPE_TRANSITIONS_SQL"),
    ("run_snapshot_gap_fill", "SNAPSHOT_GAP_FILL_SQL"),
    ("run_snapshot_changes", "SNAPSHOT_CHANGES_SQL"),
    ("run_brewery_scd2", "BREWERY_SCD2_SQL"),
    ("run_current_breweries_upsert", "CURRENT_BREWERIES_UPSERT_SQL"),
    ("run_date_bounded_scan", "DATE_BOUNDED_SCAN_SQL"),
    ("run_catalog_silver", "CATALOG_SILVER_SQL"),
    ("run_catalog_gold", "CATALOG_GOLD_SQL"),
    ("run_catalog_recover", "CATALOG_RECOVER_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, func, sql, tables):
    tables_dir = f"{data_root}/{tables}"
    assert_same(getattr(history, func)(spark, tables_dir), tables_dir, getattr(history, sql))


@pytest.fixture(scope="module")
def few_dates(spark, sf001, tmp_path_factory):
    """Silver of the first week, written as the table that daily merges read."""
    root = str(tmp_path_factory.mktemp("few") / "silver")
    silver = silver_history(brewery_records(spark, sf001)).where("ingestion_date <= '2025-08-07'")
    layers.write_partitioned(silver.coalesce(1), root, ["ingestion_date", "country"])
    return root


def _tables(spark, root):
    return [sorted(map(tuple, read(spark, root).collect()), key=repr) for read in (history.brewery_versions, history.current_breweries)]


def test_dates_merged_one_by_one_late_or_again_equal_one_pass(spark, few_dates, scratch_dir):
    dates = history.record_differences(spark, few_dates, f"{scratch_dir}/once")
    assert len(dates) > 3
    late = dates[1]
    for d in [d for d in dates if d != late] + [dates[-1]]:
        assert history.record_differences(spark, few_dates, f"{scratch_dir}/daily", [d])[0] == d
    # The rest are the dates not merged yet, with the one after them.
    assert history.record_differences(spark, few_dates, f"{scratch_dir}/daily") == dates[1:3]
    assert history.record_differences(spark, few_dates, f"{scratch_dir}/daily") == []
    assert _tables(spark, f"{scratch_dir}/daily") == _tables(spark, f"{scratch_dir}/once")


def test_current_table_follows_made_up_breweries(spark, scratch_dir):
    # Made-up breweries: a stays, b changes, c leaves, d leaves and comes back; nothing differs on the last day.
    days = {"2025-01-01": "a1 b1 c1 d1", "2025-01-02": "a1 b2 c1", "2025-01-03": "a1 b2 d1", "2025-01-04": "a1 b2 d1"}
    rows = [(x[0], x[1], d) for d, xs in days.items() for x in xs.split()] + [(None, "no id", "2025-01-02")]
    silver = spark.createDataFrame(rows, "id string, name string, ingestion_date string").select(
        *[c if c in ("id", "name", "ingestion_date") else F.lit("1").cast(spec.SILVER_SCHEMA[c].dataType).alias(c) for c in spec.SILVER_COLUMNS]
    )
    layers.write_silver(silver, f"{scratch_dir}/silver")
    history.record_differences(spark, f"{scratch_dir}/silver", f"{scratch_dir}/t")
    now = history.current_breweries(spark, f"{scratch_dir}/t").select("id", "name", "first_seen", "last_seen", "active")
    assert sorted(map(tuple, now.collect())) == [
        ("a", "1", "2025-01-01", "2025-01-04", True),
        ("b", "2", "2025-01-01", "2025-01-04", True),
        ("c", "1", "2025-01-01", "2025-01-02", False),
        ("d", "1", "2025-01-01", "2025-01-04", True),
    ]
    versions = history.brewery_versions(spark, f"{scratch_dir}/t").where("id = 'd'").select("valid_from", "valid_to", "is_current")
    assert sorted(map(tuple, versions.collect())) == [("2025-01-01", "2025-01-02", False), ("2025-01-03", None, True)]


def test_catalog_rejects_other_formats(spark, scratch_dir):
    import pytest

    from snapshot_lake.sources import catalog

    for fmt in ("csv", "json", "orc"):
        with pytest.raises(ValueError, match="parquet"):
            catalog.register_gold(spark, f"{scratch_dir}/gold", fmt=fmt, table="rejected_format")
    assert not spark.catalog.tableExists("db_gold.rejected_format")
