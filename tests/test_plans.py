"""The physical plans keep filters at the scan, combine before shuffles and stay in the JVM."""

import contextlib
import io

from pyspark.sql import functions as F

from snapshot_lake.operators.clean import silver_history, silver_history_of_stored
from snapshot_lake.plans import daily, jobs, layers, queries
from snapshot_lake.sources import catalog
from snapshot_lake.sources.tables import brewery_records


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_cleaning_combines_before_the_shuffle(spark, sf001):
    df = daily.run_silver_transform(spark, sf001)
    tree = plan(df, "simple")
    # The tree lists parents first: the partial aggregate sits below the exchange.
    assert tree.index("Exchange hashpartitioning(id") < tree.index("partial_max")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2025-08-16)]" in p
    assert "address_1" not in p.split("ReadSchema")[1].splitlines()[0]
    assert "Python" not in p


def test_gold_queries_prune_partitions(spark, sf001, scratch_dir):
    silver_root, gold_root = f"{scratch_dir}/silver", f"{scratch_dir}/gold"
    jobs.bronze_to_silver(spark, brewery_records(spark, sf001), silver_root)
    jobs.silver_to_gold(spark, silver_root, gold_root)
    gold = layers.read_gold(spark, gold_root)
    p = plan(queries.top_states(gold, "2025-08-16", "United States", daily.LISTED_STATES))
    filters = [line for line in p.splitlines() if "PartitionFilters" in line][0]
    assert "ingestion_date" in filters and "country" in filters and "state" in filters
    assert "TakeOrderedAndProject" in p


def test_bounded_scan_reads_only_its_dates(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/silver"
    jobs.silver_backfill(spark, brewery_records(spark, sf001), root)
    p = plan(catalog.bounded_scan(layers.read_silver(spark, root), "2025-08-05", "2025-08-10"))
    filters = [line for line in p.splitlines() if "PartitionFilters" in line][0]
    assert ">= 2025-08-05" in filters and "<= 2025-08-10" in filters


def test_rows_to_write_move_once(spark):
    keys = ["ingestion_date", "country", "state"]
    rows = spark.range(100).select("id", *[(F.col("id") % n).cast("string").alias(key) for n, key in enumerate(keys, 2)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan(layers._spread(rows, keys, layers.file_buckets(rows, keys), 4), "simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in tree and "SortMergeJoin" not in tree


def test_only_repeated_ids_are_shuffled_for_silver(spark, sf001, odd, scratch_dir):
    for folder in (sf001, odd):
        records = brewery_records(spark, folder)
        stored, history = silver_history_of_stored(records), silver_history(records)
        assert stored.schema.simpleString() == history.schema.simpleString()
        assert stored.exceptAll(history).isEmpty() and history.exceptAll(stored).isEmpty()
    once = brewery_records(spark, sf001).dropDuplicates(["run_date", "id"])
    once.write.parquet(f"{scratch_dir}/once")
    tree = plan(silver_history_of_stored(spark.read.parquet(f"{scratch_dir}/once")), "simple")
    cleaned_in_place = tree[tree.index("Union") :].split("SortAggregate")[0]
    assert "FileScan parquet" in cleaned_in_place and "hashpartitioning" not in cleaned_in_place
