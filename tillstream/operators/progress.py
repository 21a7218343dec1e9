"""Tables derived from query monitor event logs. Events may be duplicated, missing or truncated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.operators.aggregates import aggregate, latest_by, sum_by
from tillstream.operators.rows import with_json_object
from tillstream.operators.skew import join_lookup, with_preceding_aggregates
from tillstream.storage import checkpoint_dataframe

RUN_KEYS = ["query_id", "run_id"]

_PROGRESS_SCHEMA = """
    name string, batchId bigint, numInputRows bigint, durationMs struct<triggerExecution bigint>,
    stateOperators array<struct<numRowsTotal bigint, numRowsUpdated bigint>>
"""
_HISTORY_SCHEMA = "exception string, batchId bigint, numInputRows bigint"


def _sum_operator_metric(metric: str) -> Column:
    values = F.col(f"report.stateOperators.{metric}")
    return F.zeroifnull(
        F.aggregate(
            values, F.lit(0).cast("bigint"), lambda acc, x: acc + F.zeroifnull(x)
        )
    )


def _parse_progress_reports(events: DataFrame) -> DataFrame:
    progress = events.where("event_kind = 'progress'")
    parsed = with_json_object(progress, "report", F.col("payload"), _PROGRESS_SCHEMA)
    return parsed.where("report IS NOT NULL").select(
        "event_id",
        "logged_at",
        *RUN_KEYS,
        F.col("report.name").alias("query_name"),
        F.col("report.batchId").alias("batch_no"),
        F.col("report.numInputRows").alias("input_rows"),
        F.col("report.durationMs.triggerExecution").alias("duration_ms"),
        _sum_operator_metric("numRowsTotal").alias("state_rows"),
        _sum_operator_metric("numRowsUpdated").alias("state_rows_updated"),
    )


def progress_reports(events: DataFrame) -> DataFrame:
    """Return one typed row per well-formed progress event, including throughput and state size."""
    reports = (
        _parse_progress_reports(events)
        .drop("logged_at", "state_rows_updated")
        .distinct()
    )
    return reports.withColumn(
        "rows_per_second", F.try_divide(F.col("input_rows") * 1000.0, "duration_ms")
    )


def batch_progress(events: DataFrame) -> DataFrame:
    """Return one row per query and non-empty micro-batch, keeping the latest report for replayed batches."""
    metric_cols = [
        "input_rows",
        "state_rows_updated",
        "state_rows_total",
        "duration_ms",
    ]
    reports = (
        _parse_progress_reports(events)
        .where("input_rows > 0")
        .withColumnRenamed("state_rows", "state_rows_total")
    )
    return latest_by(
        reports, ["query_id", "batch_no"], ["logged_at"], metric_cols
    ).drop("logged_at")


def _count_replayed_batches(batches: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each run's micro-batches that an earlier run of the same query already processed."""
    joined = join_lookup(batches, runs.select(*RUN_KEYS, "first_seen"), RUN_KEYS)
    first_runs = aggregate(
        joined,
        ["query_id", "batch_no"],
        run_id=F.min(F.struct("first_seen", "run_id"))["run_id"],
    )
    deltas = batches.select(*RUN_KEYS, F.lit(1).alias("n")).unionByName(
        first_runs.select(*RUN_KEYS, F.lit(-1).alias("n"))
    )
    return sum_by(deltas, RUN_KEYS, "n", "replayed_batches")


def run_history(events: DataFrame) -> DataFrame:
    """Return one row per query run with its outcome, preceding downtime and replayed micro-batch count."""
    parsed = with_json_object(events, "report", F.col("payload"), _HISTORY_SCHEMA)
    batch_no = F.expr(
        "CASE WHEN event_kind = 'progress' AND report.numInputRows > 0 THEN report.batchId END"
    )
    activity = checkpoint_dataframe(
        aggregate(
            parsed,
            [*RUN_KEYS, batch_no.alias("batch_no")],
            first_seen=F.min("logged_at"),
            last_seen=F.max("logged_at"),
            ended=F.expr("some(event_kind = 'terminated')"),
            failed=F.expr(
                "some(event_kind = 'terminated' AND report.exception IS NOT NULL)"
            ),
        )
    )
    outcome = (
        F.when(F.some("failed"), "failed")
        .when(F.some("ended"), "stopped")
        .otherwise("unfinished")
    )
    runs = checkpoint_dataframe(
        aggregate(
            activity,
            RUN_KEYS,
            first_seen=F.min("first_seen"),
            last_seen=F.max("last_seen"),
            outcome=outcome,
        )
    )
    ordered_runs = with_preceding_aggregates(
        runs,
        ["query_id"],
        order=["first_seen", "run_id"],
        block=F.col("first_seen").cast("date"),
        sums={"earlier_runs": F.lit(1)},
        maxima={"previous": F.struct("first_seen", "run_id", "last_seen")},
    )
    batches = activity.where("batch_no IS NOT NULL").select(*RUN_KEYS, "batch_no")
    downtime = clock.to_micros(F.col("first_seen")) - clock.to_micros(
        F.col("previous.last_seen")
    )
    return ordered_runs.join(
        _count_replayed_batches(batches, runs), RUN_KEYS, "left"
    ).select(
        *RUN_KEYS,
        (F.col("earlier_runs") + 1).cast("int").alias("run_no"),
        "first_seen",
        "last_seen",
        "outcome",
        (downtime / clock.SECOND).alias("downtime_seconds"),
        F.zeroifnull("replayed_batches").alias("replayed_batches"),
    )
