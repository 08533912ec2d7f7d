import datetime

import pytest

from snapshot_lake.plans import bus
from tests.oracle import assert_same

AT = datetime.datetime(2025, 8, 16, 1, 2, 3)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("func,sql", [("run_bus_event_alerts", "BUS_EVENT_ALERTS_SQL"), ("run_failed_run_causes", "FAILED_RUN_CAUSES_SQL")])
def test_matches_statement(spark, data_root, func, sql, tables):
    assert_same(getattr(bus, func)(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", getattr(bus, sql))


def _deliveries(spark, bodies):
    rows = [(n, AT, body) for n, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "delivery_id long, received_at timestamp, body string")


def test_only_whole_objects_with_a_text_id_are_events(spark):
    # Made-up deliveries; all but the first two are unusable.
    bodies = ['{"id": "a"}', ' {"id": "b", "x": [1, {"y": "]"}]}\n', '{"id": 5}', '{"id": null}', '{}', '["id"]', '"id"', '',
              None, '{"id": "c"', '{"id": "d"} x', '{"id": "e"}{"id": "f"}', '{"id": "g"},{"id": "h"}', "{'id': 'i'}"]
    deliveries = _deliveries(spark, bodies)
    assert {r.id for r in bus.first_events(deliveries).collect()} == {"a", "b"}
    bad = bus.unusable_deliveries(deliveries)
    assert bad.columns == deliveries.columns
    assert sorted(r.delivery_id for r in bad.collect()) == list(range(2, len(bodies)))


def test_alerts_are_sent_once_over_repeated_runs(spark, scratch_dir):
    # Made-up failed job runs; the second has no job name.
    body = '{"id": "%s", "source": "aws.glue", "detail-type": "Glue Job State Change", "time": "2025-08-16T01:02:03Z", "detail": %s}'
    first = body % ("1", '{"jobName": "silver", "state": "FAILED", "jobRunId": "r1"}')
    second = body % ("2", '{"state": "TIMEOUT", "jobRunId": "r2"}')
    for bodies in ([first, first], [first, "cut"], [first, second, "cut"]):
        outbox = bus.deliver_alerts(spark, _deliveries(spark, bodies), f"{scratch_dir}/outbox", f"{scratch_dir}/quarantine")
    alerts = {r.id: r.message for r in outbox.collect()}
    assert outbox.count() == 2
    assert alerts["2"] == "[ALERT] Glue job  is TIMEOUT at 2025-08-16T01:02:03Z.\nJobRunId: r2\nAccount:  | Region: "
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 1
