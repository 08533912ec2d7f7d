from snapshot_lake.__main__ import main


def test_silver_discover_only_writes_nothing(spark, sf001, scratch_dir):
    import os

    out = main(["silver", "--records", f"{sf001}/brewery_records.parquet", "--discover-only"])
    assert out["run_date"] == "2025-08-16" and out["input_rows"] > out["silver_rows"] > 0
    assert os.listdir(scratch_dir) == []


def test_silver_then_gold(spark, sf001, scratch_dir):
    silver = main(["silver", "--records", f"{sf001}/brewery_records.parquet", "--silver-root", f"{scratch_dir}/s"])
    gold = main(["gold", "--silver-root", f"{scratch_dir}/s", "--gold-root", f"{scratch_dir}/g"])
    assert silver["ingestion_date"] == gold["ingestion_date"] == "2025-08-16"
    assert silver["rows_written"] > 0 and gold["rows_written"] > 0
