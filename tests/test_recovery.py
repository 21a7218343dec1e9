"""Test that a crash between writing and committing a micro-batch gives the same result as an uninterrupted run."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.crashing import simulate_crash, run_with_crashes
from tests.made_up import HEADER, write_text_file, write_parquet_file
from tillstream.jobs import (
    air,
    catalogue,
    csv_feeds,
    customers,
    event_time,
    handover,
    ingest,
    serving,
    topics,
    words,
)
from tillstream.plans import air as air_sql
from tillstream.plans import catalogue as catalogue_sql
from tillstream.plans import csv_feeds as csv_sql
from tillstream.plans import customers as customer_sql
from tillstream.plans import event_time as event_sql
from tillstream.plans import handover as handover_sql
from tillstream.plans import ingest as ingest_sql
from tillstream.plans import serving as serving_sql
from tillstream.plans import topics as topic_sql
from tillstream.plans.replay import (
    MIDPOINT_DATE,
    Replay,
    waves_by_delivery,
    waves_by_midpoint,
)
from tillstream.schemas import INVOICE_LINES_SCHEMA, TEXT_LINES_SCHEMA
from tillstream.session import session_settings
from tillstream.sources.archive import read_table, table_path
from tillstream.streaming.inbox import REPLAY_BATCH_COLUMN


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (customers.CustomerUnitsChangelog, customer_sql.CUSTOMER_UNITS_CHANGELOG_SQL),
        (customers.CustomerSessions, customer_sql.CUSTOMER_SESSIONS_SQL),
        (customers.CustomerVolumeAlerts, customer_sql.CUSTOMER_VOLUME_ALERTS_SQL),
        (customers.ReturnsMatchedToSales, customer_sql.RETURNS_MATCHED_TO_SALES_SQL),
        (event_time.ClosedHourlyWindows, event_sql.CLOSED_HOURLY_WINDOWS_SQL),
        (event_time.DailyTopProducts, event_sql.DAILY_TOP_PRODUCTS_SQL),
        (event_time.HourlyToDailyRollup, event_sql.HOURLY_TO_DAILY_ROLLUP_SQL),
        (event_time.ProductWeekUnits, event_sql.PRODUCT_SLIDING_WEEK_UNITS_SQL),
        (catalogue.ProductPriceHistory, catalogue_sql.PRODUCT_PRICE_HISTORY_SQL),
        (serving.CountryCountSnapshots, serving_sql.COUNTRY_COUNT_SNAPSHOTS_SQL),
        (serving.DailyCountryRevenue, serving_sql.DAILY_COUNTRY_REVENUE_TABLE_SQL),
        (serving.DeduplicateInvoiceLines, serving_sql.DEDUPLICATE_INVOICE_LINES_SQL),
        (serving.InvoiceSummaries, serving_sql.INVOICE_SUMMARY_UPSERT_SQL),
        (serving.LiveCountryBoard, serving_sql.LIVE_COUNTRY_BOARD_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_invoice_line_jobs_recover_from_crashes(spark, odd_archive, job_type, sql):
    replay = Replay(spark, odd_archive, "invoice_lines")
    assert_matches_sql(
        run_with_crashes(replay, replay.inbox(waves_by_delivery()), job_type).result(),
        odd_archive,
        sql,
    )


def test_revisions_are_logged_exactly_once(spark, odd_archive):
    replay = Replay(spark, odd_archive, "invoice_lines")
    job = run_with_crashes(
        replay, replay.inbox(waves_by_delivery()), event_time.HourlyWindowRevisions
    )
    assert_matches_sql(
        job.revisions(), odd_archive, event_sql.HOURLY_WINDOW_REVISIONS_SQL
    )


def test_late_lines_preserve_watermark_and_all_columns(spark, odd_archive):
    replay = Replay(spark, odd_archive, "invoice_lines")
    late_df = run_with_crashes(
        replay, replay.inbox(waves_by_delivery()), event_time.LateLines
    ).result()

    assert late_df.columns == [*replay.rows.columns, "window_end", "watermark_at"]
    projected_df = late_df.select(
        "delivery_no",
        "id",
        "country",
        "unit_price",
        "invoice_timestamp",
        *late_df.columns[-2:],
    )
    assert_matches_sql(projected_df, odd_archive, event_sql.LATE_LINES_SIDE_OUTPUT_SQL)


def test_backfill_seed_is_counted_once_and_stream_skips_pre_cutover_rows(
    spark, odd_archive
):
    replay = Replay(spark, odd_archive, "invoice_lines")
    seed_dir = replay.folder("seed")
    handover.save_history_totals(replay.rows, seed_dir, MIDPOINT_DATE)
    job = run_with_crashes(
        replay,
        replay.inbox(waves_by_delivery()),
        handover.ProductTotals,
        seed=seed_dir,
        cutover=MIDPOINT_DATE,
    )
    assert_matches_sql(
        job.result(), odd_archive, handover_sql.PRODUCT_TOTALS_BACKFILL_THEN_STREAM_SQL
    )


def test_keyed_store_appends_each_value_exactly_once(spark, odd_archive):
    replay = Replay(spark, odd_archive, "invoice_lines")
    job = run_with_crashes(
        replay,
        replay.inbox(waves_by_midpoint()),
        serving.AppendToKeyedStore,
        key="country",
        value="id",
    )
    assert_rows_equal(
        job.result(),
        replay.rows.selectExpr("country", "delivery_no", "string(id)").collect(),
    )


def test_concurrent_queries_recover_from_separate_checkpoints(spark, odd_archive):
    replay = Replay(spark, odd_archive, "invoice_csv")
    job = run_with_crashes(
        replay,
        replay.text_inbox(waves_by_midpoint()),
        csv_feeds.ConcurrentRetailAggregates,
    )
    assert_matches_sql(
        job.result(), odd_archive, csv_sql.CONCURRENT_RETAIL_AGGREGATES_SQL
    )


def test_invoice_table_is_loaded_exactly_once(spark, odd_archive):
    replay = Replay(spark, odd_archive, "invoice_csv")
    job_options = {
        "short_source": table_path(odd_archive, "invoice_csv_short"),
        "numbered": True,
    }
    job = run_with_crashes(
        replay,
        replay.inbox(waves_by_midpoint()),
        ingest.LoadInvoiceTable,
        **job_options,
    )
    assert_matches_sql(job.result(), odd_archive, ingest_sql.CSV_INGEST_TO_TABLE_SQL)


def test_each_record_is_accepted_or_quarantined_exactly_once(spark, odd_archive):
    replay = Replay(spark, odd_archive, "invoice_csv")
    job_options = {"quarantine": replay.folder("bad"), "numbered": True}
    job = run_with_crashes(
        replay,
        replay.inbox(waves_by_midpoint()),
        ingest.QuarantineCsvLines,
        **job_options,
    )

    key_cols = ["file_id", "line_no"]
    expected_df = replay.rows.where("line_no > 1 AND trim(raw_line) != ''").select(
        key_cols
    )
    assert not job.result().isEmpty()
    assert_rows_equal(
        job.result().select(key_cols).union(job.rejected().select(key_cols)),
        expected_df.collect(),
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (topics.LatestMessagePerKey, topic_sql.LATEST_MESSAGE_PER_KEY_SQL),
        (topics.MessageKeyCounts, topic_sql.MESSAGE_KEY_COUNTS_SQL),
        (topics.TopicCountryTotals, topic_sql.TOPIC_INVOICE_COUNTRY_TOTALS_SQL),
        (topics.JsonWordSums, topic_sql.TOPIC_JSON_WORD_SUMS_SQL),
        (topics.MessageRateWindows, topic_sql.MESSAGE_RATE_WINDOWS_SQL),
        (topics.PublishKeyCounts, topic_sql.KEY_COUNTS_TO_OUTPUT_TOPIC_SQL),
        (topics.RelayTopic, topic_sql.LIVE_BROKER_RELAY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_topic_jobs_recover_with_out_of_order_records(
    spark, odd_archive, job_type, sql
):
    replay = Replay(spark, odd_archive, "topic_messages")
    inbox = replay.inbox(
        F.pmod(F.hash("msg_offset"), F.lit(3)).alias(REPLAY_BATCH_COLUMN)
    )
    assert_matches_sql(
        run_with_crashes(replay, inbox, job_type).result(), odd_archive, sql
    )


def test_latest_readings_recover_with_out_of_order_reports(spark, odd_archive):
    replay = Replay(spark, odd_archive, "air_reports")
    job = run_with_crashes(
        replay,
        replay.inbox((F.col("report_id") % 2).alias(REPLAY_BATCH_COLUMN)),
        air.LatestAirReadings,
    )
    assert_matches_sql(
        job.result(), odd_archive, air_sql.AIR_LATEST_READINGS_UPSERT_SQL
    )


def test_heavy_hitter_summary_counts_each_micro_batch_exactly_once(spark, folders):
    write_parquet_file(
        folders["source"], TEXT_LINES_SCHEMA, [{"raw_line": "tea tea cake"}]
    )
    simulate_crash(words.HeavyHitterWords(spark, **folders).drain())
    write_parquet_file(folders["source"], TEXT_LINES_SCHEMA, [{"raw_line": "tea"}])

    assert_rows_equal(
        words.HeavyHitterWords(spark, **folders).drain().result(),
        [("tea", 3, 4), ("cake", 1, 4)],
    )


@pytest.mark.parametrize(
    ("table", "time", "job_type"),
    [
        ("topic_messages", "sent_at", topics.MessageKeySketch),
        ("invoice_lines", "arrived_at", customers.RollingCustomers),
    ],
)
def test_sketches_merged_across_micro_batches_match_single_batch(
    spark, odd_archive, table, time, job_type
):
    replay = Replay(spark, odd_archive, table)
    incremental_job = run_with_crashes(
        replay, replay.inbox(waves_by_midpoint(time)), job_type
    )
    assert_rows_equal(
        incremental_job.result(),
        replay.drain(job_type, name="at_once").result().collect(),
    )


def test_csv_lines_are_published_exactly_once(spark, odd_archive):
    replay = Replay(spark, odd_archive, "invoice_csv")
    job = run_with_crashes(
        replay, replay.inbox(waves_by_midpoint()), topics.PublishCsvLines, numbered=True
    )
    assert_matches_sql(job.result(), odd_archive, topic_sql.CSV_LINES_TO_TOPIC_SQL)


def test_keyed_lines_are_published_or_rejected_exactly_once(spark, odd_archive):
    replay = Replay(spark, odd_archive, "keyed_lines")
    inbox = replay.inbox(waves_by_midpoint("received_at"))
    job = run_with_crashes(
        replay, inbox, topics.PublishKeyedLines, rejects=replay.folder("rejects")
    )

    assert_matches_sql(job.result(), odd_archive, topic_sql.KEYED_LINES_TO_TOPIC_SQL)
    assert_rows_equal(
        job.rejected(), replay.rows.where("NOT contains(raw_line, ':')").collect()
    )


def test_producer_and_counter_recover_together(spark, odd_archive):
    replay = Replay(spark, odd_archive, "keyed_lines")
    output_dirs = {name: replay.folder(name) for name in ("rejects", "counts")}
    job = run_with_crashes(
        replay,
        replay.text_inbox(waves_by_midpoint("received_at")),
        topics.TextFeedThroughTopics,
        **output_dirs,
    )
    assert_matches_sql(
        job.result(), odd_archive, topic_sql.TEXT_FEED_THROUGH_TOPICS_SQL
    )


def test_order_lines_are_enriched_exactly_once(spark, odd_archive):
    replay = Replay(spark, odd_archive, "lineitem")
    tables = {
        "orders": "orders",
        "customers": "customer",
        "nations": "nation",
        "parts": "part",
    }
    lookup_dfs = {
        name: read_table(spark, odd_archive, table) for name, table in tables.items()
    }
    inbox = replay.inbox(
        F.pmod(F.hash("l_partkey"), F.lit(2)).alias(REPLAY_BATCH_COLUMN)
    )
    job = run_with_crashes(replay, inbox, catalogue.EnrichOrderLines, **lookup_dfs)
    assert_matches_sql(job.result(), odd_archive, catalogue_sql.ENRICH_ORDER_LINES_SQL)


@pytest.mark.parametrize("manager", ["FileContextBased", "FileSystemBased"])
def test_rescaled_totals_apply_seed_once_with_either_checkpoint_manager(
    spark, folders, tmp_path, manager
):
    manager_class = f"org.apache.spark.sql.execution.streaming.checkpointing.{manager}CheckpointFileManager"
    (seed_dir := tmp_path / "seed").mkdir()
    write_parquet_file(seed_dir, "invoice_no bigint, quantity bigint", [(1, 100)])
    for invoice_no in (1, 2):
        write_parquet_file(
            folders["source"],
            INVOICE_LINES_SCHEMA,
            [{"invoice_no": invoice_no, "quantity": 5}],
        )
        with session_settings(
            spark, {"spark.sql.streaming.checkpointFileManagerClass": manager_class}
        ):
            job = handover.RescaledInvoiceTotals(
                spark, **folders, seed=str(seed_dir), state_partitions=2
            ).drain()
        simulate_crash(job)

    assert_rows_equal(job.result(), [(1, True, 105), (2, False, 5)])


def write_deliveries(source_dir, *delivery_numbers):
    for delivery_no in delivery_numbers:
        line = {"quantity": 10**delivery_no, "delivery_no": delivery_no}
        write_parquet_file(
            source_dir,
            INVOICE_LINES_SCHEMA,
            [line | {"invoice_no": 0}, line | {"invoice_no": delivery_no}],
        )


@pytest.mark.parametrize(
    ("withdrawn", "expected"),
    [
        (1, [(0, 0, 3, 11_100), (2, 0, 1, 100), (3, 0, 1, 1000), (4, 0, 1, 10_000)]),
        (2, [(0, 1, 3, 11_010), (1, 1, 1, 10), (3, 0, 1, 1000), (4, 0, 1, 10_000)]),
    ],
)
def test_rollback_preserves_original_checkpoint_and_can_resume(
    spark, folders, tmp_path, withdrawn, expected
):
    write_deliveries(folders["source"], 1, 2, 3)
    old_job = handover.InvoiceLineTotals(
        spark, **folders, max_files=1, state_partitions=2
    ).drain()
    old_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(old_job.checkpoint).rglob("*")
        if path.is_file()
    }
    seed_dir, *new_dirs = (
        str(tmp_path / name) for name in ("seed", "corrected", "second")
    )

    handover.save_state_before(spark, old_job.checkpoint, withdrawn, seed_dir)
    job = handover.CorrectedInvoiceTotals(
        spark, old_job.source, *new_dirs, seed=seed_dir, withdrawn=withdrawn
    )
    simulate_crash(job.drain())
    write_deliveries(folders["source"], 4)

    assert_rows_equal(job.drain().result(), expected)
    assert old_mtimes == {
        path: path.stat().st_mtime_ns
        for path in Path(old_job.checkpoint).rglob("*")
        if path.is_file()
    }


def test_rollback_raises_when_state_is_no_longer_retained(spark, folders, tmp_path):
    write_deliveries(folders["source"], 1, 2, 3, 4, 5)
    with session_settings(spark, {"spark.sql.streaming.minBatchesToRetain": "1"}):
        old_job = handover.InvoiceLineTotals(
            spark, **folders, max_files=1, state_partitions=2
        ).drain()

    with pytest.raises(FileNotFoundError, match="before delivery 2"):
        handover.save_state_before(spark, old_job.checkpoint, 2, str(tmp_path / "seed"))


def test_upgrade_loads_each_line_exactly_once_when_old_and_new_jobs_crash(
    spark, folders, tmp_path
):
    def write_invoice_csv(*invoice_numbers):
        write_text_file(
            folders["source"],
            HEADER,
            *(f"1,{invoice_no},,,,,,,," for invoice_no in invoice_numbers),
        )

    old_dirs = {
        "old_target": folders["target"],
        "old_quarantine": str(tmp_path / "old_bad"),
    }
    new_dirs = folders | {
        "target": str(tmp_path / "upgraded"),
        "quarantine": str(tmp_path / "bad"),
    }
    write_invoice_csv("+007", '"C1"', "too,many")
    ingest.QuarantineCsvLines(
        spark, **folders, quarantine=old_dirs["old_quarantine"]
    ).drain()
    write_invoice_csv("008")
    simulate_crash(
        ingest.QuarantineCsvLines(
            spark, **folders, quarantine=old_dirs["old_quarantine"]
        ).drain()
    )
    write_invoice_csv("C2", "more,than,ten")
    simulate_crash(ingest.UpgradeCsvLoad(spark, **new_dirs, **old_dirs).drain())

    job = ingest.UpgradeCsvLoad(spark, **new_dirs, **old_dirs).drain()

    expected = [
        ("migrated", "7"),
        ("recovered", "C1"),
        ("streamed", "008"),
        ("streamed", "C2"),
    ]
    assert_rows_equal(job.result().select("origin", "invoice_no"), expected)
    assert_rows_equal(job.rejected().select("field_count"), [(11,), (12,)])
