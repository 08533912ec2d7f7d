import pytest

from snapshot_lake.plans import daily
from tests.oracle import assert_same

CASES = [
    ("run_silver_transform", "SILVER_TRANSFORM_SQL", False),
    ("run_dedup_by_name", "DEDUP_BY_NAME_SQL", False),
    ("run_bronze_to_silver", "BRONZE_TO_SILVER_SQL", False),
    ("run_silver_to_gold", "SILVER_TO_GOLD_SQL", False),
    ("run_partition_slice", "PARTITION_SLICE_SQL", False),
    ("run_top_segments", "TOP_SEGMENTS_SQL", True),
    ("run_top_states", "TOP_STATES_SQL", True),
    ("run_top_cities", "TOP_CITIES_SQL", True),
    ("run_types_per_state", "TYPES_PER_STATE_SQL", True),
    ("run_gold_rollup", "GOLD_ROLLUP_SQL", False),
    ("run_silver_job_discover_only", "SILVER_JOB_DISCOVER_ONLY_SQL", False),
]


@pytest.mark.parametrize("func,sql,ordered", CASES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_oracle(spark, data_root, func, sql, ordered, tables):
    tables_dir = f"{data_root}/{tables}"
    df = getattr(daily, func)(spark, tables_dir)
    assert_same(df, tables_dir, getattr(daily, sql), ordered=ordered)


def test_previews_are_whole_rows(spark, sf001):
    silver = {tuple(r) for r in daily.silver_of(spark, sf001).collect()}
    slice_rows = daily.run_silver_slice_preview(spark, sf001).collect()
    assert 0 < len(slice_rows) <= 10
    assert all(tuple(r) in silver and r.country == "United States" and r.state == "California" for r in slice_rows)
    preview = daily.run_silver_preview(spark, sf001).collect()
    assert len(preview) == 20 and len({r.id for r in preview}) == 20
    assert all(tuple(r) in silver for r in preview)


def test_hot_partition_is_split_over_files(spark, scratch_dir):
    import glob
    import os

    from pyspark.sql import functions as F

    from snapshot_lake.plans import layers

    # Made-up rows: one partition holds most of them.
    df = spark.range(3000).select(
        F.col("id").cast("string").alias("id"),
        F.lit("2025-08-16").alias("ingestion_date"),
        F.lit("C").alias("country"),
        F.when(F.col("id") < 2500, F.lit("hot")).otherwise(F.lit("cold")).alias("state"),
    )
    keys = ["ingestion_date", "country", "state"]
    buckets = layers.file_buckets(df.select(*keys), keys, rows_per_file=500)
    n = layers.write_partitioned(df, f"{scratch_dir}/t", keys, buckets=buckets)
    assert n == 3000
    hot = glob.glob(f"{scratch_dir}/t/ingestion_date=2025-08-16/country=C/state=hot/*.parquet")
    cold = glob.glob(f"{scratch_dir}/t/ingestion_date=2025-08-16/country=C/state=cold/*.parquet")
    assert len(hot) > 1 and len(cold) == 1
    back = spark.read.parquet(f"{scratch_dir}/t")
    assert back.count() == 3000 and back.select("id").distinct().count() == 3000
    assert os.path.isdir(f"{scratch_dir}/t")
