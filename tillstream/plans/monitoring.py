"""Streaming query progress metrics from a live run and from archived listener logs."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.handover import RetailState
from tillstream.operators import progress
from tillstream.plans.replay import run_deliveries
from tillstream.plans.shared_sql import json_object_sql
from tillstream.sources.archive import read_table
from tillstream.storage import save_table, create_scratch_dir
from tillstream.streaming.monitor import read_event_log

_EVENTS = f"(SELECT *, {json_object_sql('payload')} AS j FROM (SELECT DISTINCT * FROM listener_events))"


def batch_progress_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the invoice sum query and return the input rows, state growth and duration it reports per micro-batch."""
    scratch_dir = create_scratch_dir(spark)
    run_deliveries(
        spark,
        sf_dir,
        RetailState,
        ["invoice_no", "quantity"],
        only="sum",
        event_log=f"{scratch_dir}/events",
    )
    progress_df = progress.batch_progress(
        read_event_log(spark, f"{scratch_dir}/events")
    )
    return save_table(progress_df, f"{scratch_dir}/progress").drop("query_id")


def progress_log_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the logged progress reports into a typed table of throughput and state size."""
    reports_df = progress.progress_reports(read_table(spark, sf_dir, "listener_events"))
    return save_table(reports_df, f"{create_scratch_dir(spark)}/progress")


PROGRESS_LOG_TABLE_SQL = f"""
SELECT event_id, query_id, run_id, j ->> 'name' AS query_name, (j ->> 'batchId')::BIGINT AS batch_no,
       (j ->> 'numInputRows')::BIGINT AS input_rows, (j ->> '$.durationMs.triggerExecution')::BIGINT AS duration_ms,
       coalesce(list_sum((j ->> '$.stateOperators[*].numRowsTotal')::BIGINT[]), 0)::BIGINT AS state_rows,
       input_rows::DOUBLE * 1000 / nullif(duration_ms, 0) AS rows_per_second
FROM {_EVENTS} WHERE event_kind = 'progress' AND j IS NOT NULL
"""


def query_run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each logged run with its outcome, preceding downtime and number of replayed micro-batches."""
    return progress.run_history(read_table(spark, sf_dir, "listener_events"))


QUERY_RUN_HISTORY_SQL = f"""
WITH runs AS (
    SELECT query_id, run_id, row_number() OVER w::INT AS run_no, min(logged_at) AS first_seen,
           max(logged_at) AS last_seen,
           CASE WHEN bool_or(event_kind = 'terminated' AND (j ->> 'exception') IS NOT NULL) THEN 'failed'
                WHEN bool_or(event_kind = 'terminated') THEN 'stopped' ELSE 'unfinished' END AS outcome,
           (epoch_us(min(logged_at)) - epoch_us(lag(max(logged_at)) OVER w)) / 1e6 AS downtime_seconds
    FROM {_EVENTS} GROUP BY query_id, run_id WINDOW w AS (PARTITION BY query_id ORDER BY min(logged_at), run_id)),
batches AS (
    SELECT DISTINCT query_id, run_no, (j ->> 'batchId')::BIGINT AS batch_no
    FROM {_EVENTS} JOIN runs USING (query_id, run_id)
    WHERE event_kind = 'progress' AND (j ->> 'numInputRows')::BIGINT > 0)
SELECT *, (SELECT count(DISTINCT own.batch_no) FROM batches own JOIN batches earlier USING (query_id, batch_no)
           WHERE own.query_id = runs.query_id AND own.run_no = runs.run_no AND earlier.run_no < own.run_no)
          AS replayed_batches
FROM runs
"""
