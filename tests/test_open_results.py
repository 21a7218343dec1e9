"""Test the deterministic properties of plans whose results include wall-clock times, durations or file counts."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta

from tests.comparing import assert_rows_equal, fetch_sql_rows
from tillstream.plans import csv_feeds, handover, ingest, monitoring
from tillstream.plans.shared_sql import PARSED_INVOICE_CSV_SQL


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def test_each_delivery_has_one_monotonic_utc_processing_time(spark, odd_archive):
    started_at = utc_now()
    result_df = ingest.stamp_processing_time(spark, odd_archive)
    ended_at = utc_now()

    expected = fetch_sql_rows(
        odd_archive,
        "SELECT id, invoice_no, invoice_timestamp, delivery_no FROM invoice_lines",
    )
    assert_rows_equal(result_df.drop("processing_time"), expected)
    times_by_delivery = defaultdict(set)
    for row in result_df.collect():
        times_by_delivery[row.delivery_no].add(row.processing_time)
    timeline = [
        started_at,
        *(time for _, (time,) in sorted(times_by_delivery.items())),
        ended_at,
    ]
    assert timeline == sorted(timeline)


def test_wall_clock_window_closes_without_new_input(spark, odd_archive):
    started_at = utc_now()
    windows_df = csv_feeds.wall_clock_window_prices(spark, odd_archive, seconds=2)

    ((start, end),) = (
        windows_df.select("window_start", "window_end").distinct().collect()
    )
    assert end - start == timedelta(seconds=2)
    assert started_at < end <= utc_now()
    expected = fetch_sql_rows(
        odd_archive,
        f"SELECT invoice_date, avg(unit_price) FROM {PARSED_INVOICE_CSV_SQL} GROUP BY ALL",
    )
    assert_rows_equal(windows_df.select("invoice_date", "avg_unit_price"), expected)


def test_compaction_preserves_rows_and_timestamp_precision(spark, archive):
    stats_df = ingest.json_output_compaction(spark, archive)

    expected_sql = """
        SELECT invoice_date, count(*), sum(quantity), sum(strlen(description)), max(invoice_timestamp), 1
        FROM invoice_lines GROUP BY invoice_date"""
    assert_rows_equal(stats_df, fetch_sql_rows(archive, expected_sql))


def test_operator_listing_counts_batches_and_groups(spark, odd_archive):
    operators_df = handover.checkpoint_operator_listing(spark, odd_archive)

    ((batch_count, *group_counts),) = fetch_sql_rows(
        odd_archive,
        """SELECT count(DISTINCT delivery_no), count(DISTINCT [invoice_no]),
                  count(DISTINCT (invoice_date, country)) FILTER (quantity > 10), count(DISTINCT [country])
           FROM invoice_lines""",
    )
    names = ("sum", "average", "count")
    assert_rows_equal(
        operators_df,
        [
            (name, "stateStoreSave", 2, batch_count - 1, size)
            for name, size in zip(names, group_counts)
        ],
    )


def test_state_partition_counts_sum_to_distinct_invoice_count(spark, odd_archive):
    partition_counts = dict(
        handover.checkpoint_partition_balance(
            spark, odd_archive, state_partitions=3
        ).collect()
    )

    ((invoice_count,),) = fetch_sql_rows(
        odd_archive, "SELECT count(DISTINCT [invoice_no]) FROM invoice_lines"
    )
    assert (sorted(partition_counts), sum(partition_counts.values())) == (
        [0, 1, 2],
        invoice_count,
    )


def test_progress_table_reports_input_and_state_per_delivery(spark, archive):
    progress_df = monitoring.batch_progress_table(spark, archive)

    expected_sql = """
        SELECT row_number() OVER (ORDER BY delivery_no) - 1, count(*), count(DISTINCT [invoice_no]),
               (SELECT count(DISTINCT [invoice_no]) FROM invoice_lines WHERE delivery_no <= batch.delivery_no)
        FROM invoice_lines batch GROUP BY delivery_no"""
    assert_rows_equal(
        progress_df.where("duration_ms >= 0").drop("duration_ms"),
        fetch_sql_rows(archive, expected_sql),
    )
