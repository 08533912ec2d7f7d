import datetime

import pytest
from pyspark.sql import functions as F

from snapshot_lake import spec
from snapshot_lake.operators.aggregate import gold_counts
from snapshot_lake.operators.clean import silver_history
from snapshot_lake.plans import corrections, layers
from tests.oracle import assert_same, multiset, rows_of

CASES = [
    ("run_late_data_catchup", "LATE_DATA_CATCHUP_SQL"),
    ("run_gated_gold_publish", "GATED_GOLD_PUBLISH_SQL"),
    ("run_unknown_place_repair", "UNKNOWN_PLACE_REPAIR_SQL"),
]


@pytest.mark.parametrize("func,sql", CASES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_statement(spark, data_root, func, sql, tables):
    tables_dir = f"{data_root}/{tables}"
    assert_same(getattr(corrections, func)(spark, tables_dir), tables_dir, getattr(corrections, sql))


def _record(date, id, state, landed, updated="1"):
    row = dict.fromkeys(spec.RECORD_SCHEMA.fieldNames())
    row |= {"run_date": date, "page": 1, "landed_at": landed, "id": id, "name": id, "country": "C", "state": state, "updated_at": updated}
    return tuple(row.values())


def test_catch_up_moves_ids_and_runs_once(spark, scratch_dir):
    early, late = datetime.datetime(2025, 8, 1, 5), datetime.datetime(2025, 8, 3)
    rows = [_record("2025-08-01", "a", "old", early), _record("2025-08-01", "b", "s", early), _record("2025-08-02", "a", "old", early)]
    moved = _record("2025-08-01", "a", "new", late, "2")
    corrections.build_on_time(spark, spark.createDataFrame(rows, spec.RECORD_SCHEMA), scratch_dir)
    records = spark.createDataFrame([*rows, moved], spec.RECORD_SCHEMA)
    assert [tuple(r) for r in corrections.catch_up(spark, records, scratch_dir).collect()] == [("2025-08-01", 1, 2, 2, 2)]
    assert corrections.catch_up(spark, records, scratch_dir).count() == 0
    silver = silver_history(records)
    assert multiset(rows_of(layers.read_silver(spark, f"{scratch_dir}/silver"))) == multiset(rows_of(silver))
    assert multiset(rows_of(layers.read_gold(spark, f"{scratch_dir}/gold"))) == multiset(rows_of(gold_counts(silver)))


def test_repair_keeps_every_row(spark, scratch_dir):
    at = datetime.datetime(2025, 8, 1)
    rows = [_record("2025-08-01", "a", None, at), _record("2025-08-02", "a", "s", at), _record("2025-08-03", "a", None, at),
            _record("2025-08-04", "a", "t", at), _record("2025-08-01", "b", None, at), _record("2025-08-01", None, None, at)]
    silver = silver_history(spark.createDataFrame(rows, spec.RECORD_SCHEMA))
    repairs = corrections.repair_places(spark, silver, scratch_dir).collect()
    assert {(r.ingestion_date, r.id, r.new_state) for r in repairs} == {("2025-08-01", "a", "s"), ("2025-08-03", "a", "s"), ("2025-08-01", "b", None)}
    repaired = layers.read_silver(spark, f"{scratch_dir}/silver")
    assert repaired.count() == len(rows)
    assert repaired.where(F.col("state") == "Unknown").count() == 2
