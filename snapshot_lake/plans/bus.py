"""The event bus's raw JSON deliveries: alerts for failed runs, and what broke them.

A bus delivers at least once and its bodies can be cut short.  Each body is
parsed once into flat text fields; deliveries of one event id are reduced to
the first, before the shuffle where they meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapshot_lake import spec
from snapshot_lake.functions.json import is_text, json_value
from snapshot_lake.lake import run_folder
from snapshot_lake.plans.events import alert_message
from snapshot_lake.plans.merge import merge_rows, read_merged
from snapshot_lake.sources.tables import bus_deliveries

# Where an event's JSON holds each field.
FIELDS = {
    "source": "$.source",
    "detail_type": "$['detail-type']",
    "time": "$.time",
    "account": "$.account",
    "region": "$.region",
    "state_machine_arn": "$.detail.stateMachineArn",
    "execution_arn": "$.detail.executionArn",
    "name": "$.detail.name",
    "status": "$.detail.status",
    "error": "$.detail.error",
    "cause": "$.detail.cause",
    "job_name": "$.detail.jobName",
    "job_run_id": "$.detail.jobRunId",
    "job_state": "$.detail.state",
    "job_message": "$.detail.message",
}
LONG_FIELDS = ("error", "cause", "job_message")
ALERT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "kind", "status", "time", "message")])


def _parsed(deliveries: DataFrame) -> DataFrame:
    event = deliveries.withColumn("event", json_value("body"))
    return event.withColumn("usable", is_text(F.col("event"), "$.id"))


def unusable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries, unchanged, whose body is not one JSON object with a text id."""
    return _parsed(deliveries).where(~F.col("usable")).select(*deliveries.columns)


def first_events(deliveries: DataFrame, fields: Sequence[str] = tuple(FIELDS)) -> DataFrame:
    """One row per event id with the asked fields, from its earliest usable delivery."""
    flat = _parsed(deliveries).where("usable").select(
        "received_at",
        "delivery_id",
        F.try_variant_get("event", "$.id", "string").alias("id"),
        *[F.try_variant_get("event", FIELDS[f], "string").alias(f) for f in fields],
    )
    first = flat.groupBy("id").agg(F.min(F.struct("received_at", "delivery_id", *fields)).alias("e"))
    return first.select("id", *[f"e.{f}" for f in fields])


def _of_kind(source: str, detail_type: str) -> F.Column:
    return (F.col("source") == F.lit(source)) & (F.col("detail_type") == F.lit(detail_type))


def _failed_run() -> F.Column:
    return _of_kind(spec.STATES_SOURCE, spec.STATUS_CHANGE) & F.col("status").isin(spec.FAILURE_STATUSES)


def failure_alerts(deliveries: DataFrame, pipeline_arn: str = spec.PIPELINE_ARN, label: str = spec.ALERT_LABEL) -> DataFrame:
    """One alert per event of a failed run of the pipeline or of a failed job; missing values read as ''."""
    events = first_events(deliveries, [f for f in FIELDS if f not in LONG_FIELDS])
    pipeline = _failed_run() & (F.col("state_machine_arn") == F.lit(pipeline_arn))
    job = _of_kind(spec.JOBS_SOURCE, spec.JOB_CHANGE) & F.col("job_state").isin(spec.JOB_FAILURES)
    kind = F.when(pipeline, "pipeline").when(job, "job")
    failed = events.withColumns({"kind": kind, "sent": F.col("time")}).where(F.col("kind").isNotNull()).na.fill(
        "", [f for f in FIELDS if f not in LONG_FIELDS]
    )
    run = failed.withColumn("detail", F.struct("name", "status", "state_machine_arn", "execution_arn"))
    job_message = F.concat(
        F.lit("[ALERT] Glue job "), "job_name", F.lit(" is "), "job_state", F.lit(" at "), "time",
        F.lit(".\nJobRunId: "), "job_run_id", F.lit("\nAccount: "), "account", F.lit(" | Region: "), "region",
    )
    is_job = F.col("kind") == "job"
    return run.select(
        "id",
        "kind",
        F.when(is_job, F.col("job_state")).otherwise(F.col("status")).alias("status"),
        F.col("sent").alias("time"),
        F.when(is_job, job_message).otherwise(alert_message(label)).alias("message"),
    )


def deliver_alerts(spark: SparkSession, deliveries: DataFrame, outbox: str, quarantine: str) -> DataFrame:
    """Add alerts not delivered before to the outbox, set unusable deliveries aside and return the outbox.

    Both can run again over the same deliveries: an event's alert is sent
    once, and a day's quarantine is replaced by the same rows.
    """
    day = F.date_format("received_at", "yyyy-MM-dd")
    bad = unusable_deliveries(deliveries).withColumn("received_day", day)
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("received_day").parquet(quarantine)
    merge_rows(failure_alerts(deliveries), outbox, ALERT_SCHEMA, ["id"], "time", "held")
    return read_merged(spark, outbox, ALERT_SCHEMA).select(*ALERT_SCHEMA.fieldNames())


def run_bus_event_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for failed pipeline and job runs, as delivered to the outbox."""
    root = run_folder(spark, "bus_alerts")
    return deliver_alerts(spark, bus_deliveries(spark, tables_dir), f"{root}/outbox", f"{root}/quarantine")


def failure_causes(deliveries: DataFrame) -> DataFrame:
    """One row per failed execution with the job run named in its cause and that job's own message.

    Where the job's event never arrived, name and message come from the cause.
    """
    events = first_events(deliveries)
    latest = F.max(F.struct("time", "id", "state_machine_arn", "status", "error", "cause"))
    failed = events.where(_failed_run() & F.col("execution_arn").isNotNull()).groupBy("execution_arn").agg(latest.alias("e"))
    cause = failed.select("execution_arn", "e.*").withColumn("cause", json_value("cause"))
    named = cause.withColumn("job_run_id", F.when(is_text(F.col("cause"), "$.Id"), F.try_variant_get("cause", "$.Id", "string")))

    jobs = events.where(_of_kind(spec.JOBS_SOURCE, spec.JOB_CHANGE) & F.col("job_run_id").isNotNull())
    ended = jobs.groupBy(F.col("job_run_id").alias("run")).agg(F.max(F.struct("time", "id", "job_name", "job_message")).alias("job"))

    # Failures without a job run join on their own name, so that they don't all meet in one task.
    key = F.coalesce("job_run_id", F.concat(F.lit("no job run: "), "execution_arn"))
    joined = named.withColumn("run", key).join(ended, "run", "left")

    def from_job(field: str, cause_path: str) -> F.Column:
        told = F.when(F.col("job_run_id").isNotNull(), F.try_variant_get("cause", cause_path, "string"))
        return F.when(F.col("job").isNotNull(), F.col(f"job.{field}")).otherwise(told).alias(field)

    return joined.select(
        "execution_arn", "state_machine_arn", "status", "time", "error", "job_run_id",
        from_job("job_name", "$.JobName"), from_job("job_message", "$.ErrorMessage"), F.col("job.time").alias("job_time"),
    )


def run_failed_run_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every failed execution, the job run that broke it and its error message."""
    return failure_causes(bus_deliveries(spark, tables_dir))


# DuckDB statements over the input tables that state what the queries above
# return; the tests compare each query with its statement.

_FIRST_EVENTS = """
SELECT * FROM (
  SELECT *, e->>'$.id' AS id, e->'$.detail' AS d, e->>'$.time' AS time,
         row_number() OVER (PARTITION BY e->>'$.id' ORDER BY received_at, delivery_id) AS nth
  FROM (SELECT received_at, delivery_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS e FROM bus_events)
  WHERE json_type(e) = 'OBJECT' AND json_type(e, '$.id') = 'VARCHAR'
) WHERE nth = 1"""

_RUN_FAILED = f"""e->>'$.source' = '{spec.STATES_SOURCE}' AND e->>'$."detail-type"' = '{spec.STATUS_CHANGE}'
  AND d->>'$.status' IN ('FAILED', 'TIMED_OUT', 'ABORTED')"""

_JOB_EVENT = f"""e->>'$.source' = '{spec.JOBS_SOURCE}' AND e->>'$."detail-type"' = '{spec.JOB_CHANGE}'"""

BUS_EVENT_ALERTS_SQL = f"""
WITH events AS ({_FIRST_EVENTS})
SELECT id, 'pipeline' AS kind, d->>'$.status' AS status, time,
       concat('[ALERT] {spec.ALERT_LABEL} pipeline ', d->>'$.name', ' is ', d->>'$.status', ' at ', time, '.', chr(10),
              'StateMachine: ', d->>'$.stateMachineArn', chr(10), 'Execution: ', d->>'$.executionArn', chr(10),
              'Account: ', e->>'$.account', ' | Region: ', e->>'$.region') AS message
FROM events WHERE {_RUN_FAILED} AND d->>'$.stateMachineArn' = '{spec.PIPELINE_ARN}'
UNION ALL
SELECT id, 'job', d->>'$.state', time,
       concat('[ALERT] Glue job ', d->>'$.jobName', ' is ', d->>'$.state', ' at ', time, '.', chr(10),
              'JobRunId: ', d->>'$.jobRunId', chr(10),
              'Account: ', e->>'$.account', ' | Region: ', e->>'$.region')
FROM events WHERE {_JOB_EVENT} AND d->>'$.state' IN ('FAILED', 'TIMEOUT')"""

FAILED_RUN_CAUSES_SQL = f"""
WITH events AS ({_FIRST_EVENTS}),
failed AS (
  SELECT *, CASE WHEN json_valid(d->>'$.cause') THEN CAST(d->>'$.cause' AS JSON) END AS cause
  FROM (SELECT *, row_number() OVER (PARTITION BY d->>'$.executionArn' ORDER BY time DESC NULLS LAST, id DESC) AS last
        FROM events WHERE {_RUN_FAILED} AND d->>'$.executionArn' IS NOT NULL)
  WHERE last = 1),
named AS (SELECT *, CASE WHEN json_type(cause, '$.Id') = 'VARCHAR' THEN cause->>'$.Id' END AS run FROM failed),
jobs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d->>'$.jobRunId' ORDER BY time DESC NULLS LAST, id DESC) AS last
                 FROM events WHERE {_JOB_EVENT} AND d->>'$.jobRunId' IS NOT NULL) WHERE last = 1)
SELECT f.d->>'$.executionArn' AS execution_arn, f.d->>'$.stateMachineArn' AS state_machine_arn,
       f.d->>'$.status' AS status, f.time, f.d->>'$.error' AS error, f.run AS job_run_id,
       CASE WHEN j.id IS NOT NULL THEN j.d->>'$.jobName' WHEN f.run IS NOT NULL THEN f.cause->>'$.JobName' END AS job_name,
       CASE WHEN j.id IS NOT NULL THEN j.d->>'$.message' WHEN f.run IS NOT NULL THEN f.cause->>'$.ErrorMessage' END AS job_message,
       j.time AS job_time
FROM named f LEFT JOIN jobs j ON f.run = j.d->>'$.jobRunId'"""
