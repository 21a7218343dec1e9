"""Checkpoint inspection and state migration between jobs, run over the archived invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import handover as jobs
from tillstream.plans.replay import (
    MIDPOINT_DATE,
    Replay,
    waves_by_delivery,
    waves_by_midpoint,
    run_deliveries,
)
from tillstream.streaming.state import read_state, state_balance, state_changes

_SUM_COLUMNS = ["invoice_no", "quantity"]


def checkpoint_operator_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the stateful operator and state size in the checkpoints of the stopped sum, average and count queries."""
    columns = [*_SUM_COLUMNS, "invoice_date", "country", "unit_price"]
    return run_deliveries(spark, sf_dir, jobs.RetailState, columns).result()


def checkpoint_state_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the aggregation state (sums and counts) from the stopped bulk price average query's checkpoint."""
    job = Replay(spark, sf_dir, "invoice_lines").drain(jobs.RetailState, only="average")
    state_df = read_state(spark, job.branch["average"].checkpoint)
    return state_df.withColumnsRenamed({"sum": "price_sum", "count": "price_count"})


CHECKPOINT_STATE_TABLE_SQL = """
SELECT invoice_date, country, coalesce(sum(unit_price), 0) AS price_sum, count(unit_price) AS price_count
FROM invoice_lines WHERE quantity > 10 GROUP BY ALL
"""


def checkpoint_state_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff two state store versions to find the invoice totals that the last delivery added or changed."""
    job = run_deliveries(spark, sf_dir, jobs.RetailState, _SUM_COLUMNS, only="sum")
    changes_df = state_changes(spark, job.branch["sum"].checkpoint, ["invoice_no"])
    return changes_df.withColumnsRenamed(
        {"before": "quantity_before", "after": "quantity_after"}
    )


CHECKPOINT_STATE_DIFF_SQL = """
SELECT invoice_no, CASE WHEN bool_or(is_earlier) THEN 'changed' ELSE 'added' END AS change_kind,
       sum(quantity) FILTER (is_earlier)::BIGINT AS quantity_before, sum(quantity)::BIGINT AS quantity_after
FROM (SELECT *, delivery_no < max(delivery_no) OVER () AS is_earlier FROM invoice_lines)
GROUP BY invoice_no HAVING change_kind = 'added' OR quantity_before IS DISTINCT FROM quantity_after
"""


def checkpoint_partition_balance(
    spark: SparkSession, sf_dir: str, state_partitions: int = 8
) -> DataFrame:
    """Count invoice totals per state partition of the stopped sum query, to help decide whether to rescale."""
    job = Replay(spark, sf_dir, "invoice_lines").drain(
        jobs.RetailState, only="sum", state_partitions=state_partitions
    )
    return state_balance(spark, job.branch["sum"].checkpoint)


def product_totals_backfill_then_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill product totals in batch from the first half of the data, then stream the rest."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    seed_path = replay.folder("history_totals")
    jobs.save_history_totals(replay.rows, seed_path, MIDPOINT_DATE)
    post_cutover_df = replay.rows.where(~jobs.arrived_before(MIDPOINT_DATE))
    with replay.inbox_of(
        post_cutover_df.select(
            "stock_code", "quantity", "unit_price", "arrived_at", waves_by_midpoint()
        )
    ) as inbox:
        inbox.land(1)
        return (
            replay.job(
                jobs.ProductTotals, inbox.path, seed=seed_path, cutover=MIDPOINT_DATE
            )
            .drain()
            .result()
        )


PRODUCT_TOTALS_BACKFILL_THEN_STREAM_SQL = f"""
SELECT stock_code, count(*) FILTER (arrived_at < '{MIDPOINT_DATE}') AS history_lines, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity, avg(unit_price) AS avg_unit_price
FROM invoice_lines GROUP BY ALL
"""


def invoice_state_rescale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute invoice totals, migrating state at the midpoint to a job with twice as many state partitions."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    seed_path = replay.folder("saved_totals")
    with replay.inbox(waves_by_midpoint(), _SUM_COLUMNS) as inbox:
        old_job = replay.job(jobs.RetailState, inbox.land(0), only="sum").drain()
        jobs.save_invoice_state(spark, old_job.branch["sum"].checkpoint, seed_path)
        num_partitions = 2 * old_job.state_partitions
        new_job = replay.job(
            jobs.RescaledInvoiceTotals,
            inbox.land(1),
            seed=seed_path,
            state_partitions=num_partitions,
        )
        return new_job.drain().result()


INVOICE_STATE_RESCALE_SQL = f"""
SELECT invoice_no, bool_or(arrived_at < '{MIDPOINT_DATE}') AS carried_over, sum(quantity)::BIGINT AS total_quantity
FROM invoice_lines GROUP BY ALL
"""


def checkpoint_rollback_replay(
    spark: SparkSession, sf_dir: str, excluded_delivery_no: int = 6
) -> DataFrame:
    """Exclude a delivery from invoice totals by rolling state back to before it and replaying later deliveries."""
    completed_job = run_deliveries(
        spark, sf_dir, jobs.InvoiceLineTotals, [*_SUM_COLUMNS, "delivery_no"]
    )
    replay = Replay(spark, sf_dir, "invoice_lines")
    seed_path = replay.folder("restored_totals")
    jobs.save_state_before(
        spark, completed_job.checkpoint, excluded_delivery_no, seed_path
    )
    replay_df = replay.rows.where(
        replay.rows.delivery_no > excluded_delivery_no
    ).select(*_SUM_COLUMNS, "delivery_no", waves_by_delivery())
    return replay.feed(
        jobs.CorrectedInvoiceTotals,
        replay.inbox_of(replay_df),
        seed=seed_path,
        withdrawn=excluded_delivery_no,
    ).result()


CHECKPOINT_ROLLBACK_REPLAY_SQL = """
SELECT invoice_no, count(*) FILTER (delivery_no < 6) AS restored_lines, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity
FROM invoice_lines WHERE delivery_no <> 6 GROUP BY ALL
"""
