"""Integration tests for file and topic sources."""

import json
import time
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.crashing import simulate_crash
from tests.made_up import HEADER, create_df, write_text_file, write_parquet_file
from tillstream.functions import clock
from tillstream.jobs import csv_feeds, ingest, serving, topics
from tillstream.jobs.air import check_documents, load_measurements
from tillstream.schemas import MESSAGES_SCHEMA, TEXT_LINES_SCHEMA
from tillstream.session import session_settings
from tillstream.sources.files import read_documents
from tillstream.sources.topics import (
    Subscription,
    from_kafka_schema,
    open_broker,
    to_kafka_schema,
)
from tillstream.streaming.state import last_committed_batch

CSV_LINE = '1,17,85123A,"MUG, RED",11,2025-03-09,2.5,4,Spain,2025-03-09 02:30:00'
EXPECTED_ROW = (
    1,
    17,
    None,
    "MUG, RED",
    11,
    date(2025, 3, 9),
    2.5,
    4,
    "Spain",
    datetime(2025, 3, 9, 2, 30),
)
OFFSETS_SCHEMA = "partition_no bigint, next_offset bigint"


@pytest.mark.parametrize(
    ("header", "expected"),
    [(False, [("Spain", 2), ("Country", 2)]), (True, [("Spain", 2)])],
)
def test_header_is_read_as_data_unless_header_option_is_set(
    spark, folders, header, expected
):
    write_text_file(folders["source"], HEADER, CSV_LINE, "", "  ")
    write_text_file(folders["source"], HEADER + "\r", CSV_LINE + "\r")

    assert_rows_equal(
        csv_feeds.CountryLineCounts(spark, **folders, header=header).drain().result(),
        expected,
    )


@pytest.mark.parametrize(
    ("job_type", "batches"),
    [(csv_feeds.BulkPriceAverages, 3), (csv_feeds.HourlyPriceSums, 2)],
)
def test_drain_processes_all_files_with_default_max_files(
    spark, folders, job_type, batches
):
    for _ in range(3):
        write_text_file(folders["source"], CSV_LINE)

    job_type(spark, **folders).drain().drain()

    assert last_committed_batch(spark, folders["checkpoint"]) == batches - 1


def test_reads_new_file_with_old_modification_time(spark, folders):
    job = csv_feeds.CountryLineCounts(spark, **folders)
    with job.start() as running_job:
        write_text_file(folders["source"], CSV_LINE)
        running_job.catch_up()
        write_text_file(folders["source"], CSV_LINE, modified=1_000_000_000)
        running_job.catch_up()

    assert_rows_equal(job.result(), [("Spain", 2)])


def test_arrival_windows_use_modification_times_and_evict_state(spark, folders):
    midnight = 1_741_478_400
    for seconds, price in [(0, "1"), (9, "2"), (10, "8")]:
        write_text_file(
            folders["source"],
            CSV_LINE.replace("2.5", price),
            modified=midnight + seconds,
        )

    job = csv_feeds.ArrivalWindowPrices(spark, **folders).drain()

    assert_rows_equal(
        job.result(),
        [(datetime(2025, 3, 9), datetime(2025, 3, 9, 0, 0, 10), date(2025, 3, 9), 1.5)],
    )
    assert job.table.open_windows().count() == 1


@pytest.mark.parametrize("max_files", [1, 2, None])
def test_windows_of_restored_files_are_independent_of_order_and_max_files(
    spark, folders, max_files
):
    def restore_and_drain(*arrival_seconds):
        for seconds in arrival_seconds:
            partition_dir = Path(
                folders["source"],
                "from tape é",
                f"arrived_micros={seconds * 1_000_000}",
            )
            partition_dir.mkdir(parents=True)
            write_text_file(
                partition_dir,
                CSV_LINE.replace("2.5", str(seconds)) if seconds != 15 else "",
            )
        return csv_feeds.ArrivalWindowPrices(
            spark, **folders, max_files=max_files
        ).drain()

    simulate_crash(restore_and_drain(21, -3, 15, 4, 2))
    job = restore_and_drain(45, 25, 33, 7)

    windows_df = job.result().select(
        clock.period_no(F.col("window_start"), clock.SECOND), "avg_unit_price"
    )
    assert_rows_equal(windows_df, [(-10, -3.0), (0, 3.0), (20, 23.0), (30, 33.0)])
    assert job.table.open_windows().count() == 1


def test_wall_clock_job_closes_window_left_open_by_previous_run(spark, folders):
    write_text_file(folders["source"], CSV_LINE)
    job = csv_feeds.WallClockWindowPrices(
        spark, **folders, window="1 second", trigger="200 milliseconds"
    )
    assert job.run_until_idle().result().isEmpty()

    deadline = time.monotonic() + 120
    with job.start():
        while job.result().isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)

    assert_rows_equal(
        job.result().select("invoice_date", "avg_unit_price"), [(date(2025, 3, 9), 2.5)]
    )


def test_loads_both_csv_sources_into_date_partitions(spark, folders, tmp_path):
    (tmp_path / "short").mkdir()
    write_text_file(folders["source"], HEADER, CSV_LINE)
    write_text_file(
        tmp_path / "short", HEADER.removeprefix("Id,"), CSV_LINE.removeprefix("1,")
    )

    job = ingest.LoadInvoiceTable(
        spark, **folders, short_source=str(tmp_path / "short")
    ).drain()

    assert_rows_equal(
        job.result(),
        [
            ("invoice_csv", *EXPECTED_ROW),
            ("invoice_csv_short", None, *EXPECTED_ROW[1:]),
        ],
    )
    assert Path(job.target, "invoice_date=2025-03-09").is_dir()


def test_numbering_and_publishing_preserve_line_positions_across_input_splits(
    spark, folders, tmp_path
):
    lines = [HEADER, "", *(f"{i},{CSV_LINE}" for i in range(300))]
    write_text_file(folders["source"], *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        numbering_job = ingest.NumberCsvLines(spark, **folders).drain()

    topic = str(tmp_path / "topic")
    checkpoint = str(tmp_path / "second")
    publisher = topics.PublishCsvLines(
        spark, numbering_job.target, topic, checkpoint, numbered=True
    )

    expected = [
        (line_no, "input", None, line.encode()) for line_no, line in enumerate(lines, 1)
    ]
    assert_rows_equal(publisher.drain().result().drop("file_id"), expected)


def test_line_ending_and_bom_handling_is_independent_of_input_splits(spark, folders):
    # The malformed bytes are synthetic test data.
    bom = "\ufeff".encode()
    Path(folders["source"], "first.csv").write_bytes(
        bom + b"a\r\n" * 20 + bom + b"b\r\r\n\xff\r\n\nlast\r"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "7"}):
        ingest.NumberCsvLines(spark, **folders).drain()
    write_text_file(folders["source"], "later\r")

    archive_df = ingest.NumberCsvLines(spark, **folders).drain().result()

    lines = [*["a"] * 20, "\ufeffb\r", None, "", "last\r"]
    expected = [
        (line_no, line, b"\xff" if line is None else None)
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        archive_df.select("line_no", "raw_line", "bad_bytes"),
        [*expected, (1, "later", None)],
    )


def test_streams_from_initially_empty_archive(spark, folders, tmp_path):
    Path(folders["target"]).mkdir()
    topic = str(tmp_path / "topic")
    checkpoint = str(tmp_path / "second")
    publisher = topics.PublishCsvLines(
        spark, folders["target"], topic, checkpoint, numbered=True
    )

    with publisher.start() as running_job:
        write_text_file(folders["source"], CSV_LINE)
        ingest.NumberCsvLines(spark, **folders).drain()
        running_job.catch_up()

    assert_rows_equal(
        publisher.result().select("line_no", "msg_value"), [(1, CSV_LINE.encode())]
    )


def test_downstream_job_streams_from_loaded_invoice_table(spark, folders, tmp_path):
    for empty_dir in (tmp_path / "short", Path(folders["target"])):
        empty_dir.mkdir()
    loader = ingest.LoadInvoiceTable(
        spark, **folders, short_source=str(tmp_path / "short")
    )
    revenue_job = serving.DailyCountryRevenue(
        spark, loader.target, str(tmp_path / "revenue"), str(tmp_path / "second")
    )

    with revenue_job.start() as running_job:
        write_text_file(folders["source"], HEADER, CSV_LINE)
        loader.drain()
        running_job.catch_up()

    assert_rows_equal(
        revenue_job.result(), [(date(2025, 3, 9), "Spain", 1, 1, 27.5, 0.0)]
    )


def test_csv_files_are_published_line_by_line(spark, folders):
    write_text_file(folders["source"], HEADER, "", CSV_LINE)

    published_df = topics.PublishCsvLines(spark, **folders).drain().result()

    expected = [
        (line_no, None, line.encode())
        for line_no, line in enumerate([HEADER, "", CSV_LINE], 1)
    ]
    assert_rows_equal(published_df.select("line_no", "msg_key", "msg_value"), expected)


def test_invalid_csv_lines_are_quarantined_with_line_numbers(spark, folders, tmp_path):
    write_text_file(
        folders["source"], HEADER, "", CSV_LINE, CSV_LINE.replace("85123A", ""), "1,2"
    )

    job = ingest.QuarantineCsvLines(
        spark, **folders, quarantine=str(tmp_path / "bad")
    ).drain()

    assert_rows_equal(job.result().drop("file_id"), [(4, *EXPECTED_ROW)])
    expected_rejects = [
        (3, CSV_LINE, 10, "bad_type", "stock_code"),
        (5, "1,2", 2, "field_count", None),
    ]
    assert_rows_equal(job.rejected().drop("file_id"), expected_rejects)


def test_reads_multiline_json_and_quarantines_malformed_files(spark, folders, tmp_path):
    measurement = {"value": -99, "lastUpdated": "2025-03-09T03:30:00+01:00"}
    write_text_file(
        folders["source"],
        json.dumps({"results": [{"measurements": [measurement]}]}, indent=2),
    )
    write_text_file(folders["source"], "<html>")
    documents_df = read_documents(spark, folders["source"])

    flattened_df = load_measurements(documents_df, folders["target"])
    check_documents(documents_df, str(tmp_path / "bad"))

    assert_rows_equal(
        flattened_df.select("reading", "last_updated"),
        [(-99.0, datetime(2025, 3, 9, 2, 30))],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "bad")).drop("document_id"),
        [("malformed", "<html>\n")],
    )


def test_downstream_job_consumes_published_messages(spark, folders, tmp_path):
    write_parquet_file(
        folders["source"],
        TEXT_LINES_SCHEMA,
        [{"raw_line": line} for line in ("a.*1", "a.*2.*3", ".*", "a:1")],
    )
    publisher = topics.PublishKeyedLines(
        spark, **folders, rejects=str(tmp_path / "bad"), separator=".*"
    ).drain()

    consumer = topics.MessageKeyCounts(
        spark, publisher.target, str(tmp_path / "counts"), str(tmp_path / "second")
    )

    assert_rows_equal(
        publisher.result().select("msg_value"), [(b"1",), (b"2.*3",), (b"",)]
    )
    assert_rows_equal(publisher.rejected().select("raw_line"), [("a:1",)])
    assert_rows_equal(consumer.drain().result(), [(b"a", 2), (b"", 1)])


def test_checkpoint_overrides_new_starting_offsets(spark, folders):
    def run_job(offsets, starting_offset):
        records = [
            {"topic": "input", "partition_no": 0, "msg_offset": offset}
            for offset in offsets
        ]
        write_parquet_file(folders["source"], MESSAGES_SCHEMA, records)
        job = topics.PartitionKeyCounts(
            spark,
            **folders,
            starting_offsets=create_df(spark, OFFSETS_SCHEMA, [(0, starting_offset)]),
        )
        return job.drain().result()

    assert_rows_equal(run_job([1, 5, 6], starting_offset=3), [(0, None, 2, 5, 6)])
    assert_rows_equal(run_job([2, 7], starting_offset=100), [(0, None, 3, 5, 7)])


def test_kafka_options(spark):
    broker = open_broker(
        spark, "kafka://one.invalid:9092,two.invalid:9092?kafka.max.poll.records=10"
    )
    offsets_df = create_df(spark, OFFSETS_SCHEMA, [(1, 2**33), (2, None)])
    subscription = Subscription(
        "input", offsets_df, max_records=10, fail_on_data_loss=False, partitions=4
    )

    options = broker.reader_options(subscription)

    assert json.loads(options.pop("startingOffsets")) == {
        "input": {"0": -2, "1": 2**33, "2": -2, "3": -2}
    }
    assert options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.max.poll.records": "10",
        "subscribe": "input",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "10",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    assert broker.reader_options(Subscription("input"))["startingOffsets"] == "earliest"
    latest_offsets_broker = open_broker(
        spark, "kafka://one.invalid:9092?startingOffsets=latest"
    )
    assert (
        latest_offsets_broker.reader_options(Subscription("input"))["startingOffsets"]
        == "latest"
    )


@pytest.mark.parametrize("partitions", [None, 1])
def test_rejects_kafka_offsets_when_partition_count_is_missing_or_too_low(
    spark, partitions
):
    subscription = Subscription(
        "input", create_df(spark, OFFSETS_SCHEMA, [(1, 5)]), partitions=partitions
    )

    with pytest.raises(ValueError, match="number of partitions"):
        open_broker(spark, "kafka://one.invalid:9092").reader_options(subscription)


def test_result_raises_with_subscribe_hint_for_kafka_sink(spark, folders):
    with pytest.raises(ValueError, match="by subscribing"):
        topics.PublishKeyCounts(
            spark, **folders | {"target": "kafka://one.invalid:9092"}
        ).result()


def test_converts_between_kafka_and_message_schemas(spark):
    kafka_df = create_df(
        spark,
        "key binary, value binary, topic string, partition int, offset bigint",
        [(None, b"\xff", "input", 3, 9)],
    ).withColumn("timestamp", F.timestamp_seconds(F.lit(60)))

    messages_df = from_kafka_schema(kafka_df)

    assert messages_df.dtypes == create_df(spark, MESSAGES_SCHEMA, []).dtypes
    assert_rows_equal(
        messages_df, [("input", 3, 9, datetime(1970, 1, 1, 0, 1), None, b"\xff")]
    )
    assert to_kafka_schema(messages_df).first().asDict() == {
        "topic": "input",
        "key": None,
        "value": b"\xff",
    }
