"""Tests for deduplicating invoice lines with a single scan of each micro-batch, using synthetic data."""

import math
from datetime import date

import pytest

from tests.comparing import assert_rows_equal
from tests.counting import counted_work
from tests.made_up import create_df, write_parquet_file
from tillstream.jobs.serving import DeduplicateInvoiceLines
from tillstream.schemas import INVOICE_LINES_SCHEMA
from tillstream.session import session_settings


def numbered(start: int, stop: int) -> list[dict]:
    return [{"id": line_id} for line_id in range(start, stop)]


def test_micro_batch_scans_input_and_same_day_digests_once(spark, folders):
    table = DeduplicateInvoiceLines(spark, **folders).table
    table.write(create_df(spark, INVOICE_LINES_SCHEMA, numbered(0, 1000)), 0)
    write_parquet_file(folders["source"], INVOICE_LINES_SCHEMA, numbered(500, 2500))
    lines_df = spark.read.schema(INVOICE_LINES_SCHEMA).parquet(folders["source"])

    with counted_work(spark) as metrics:
        table.write(lines_df, 1)

    # Spark counts each cached batch of rows as one additional input record.
    assert 3000 <= metrics.rows_read < 3100
    assert (table.written(1).count(), table.seen.read([0], before=2).count()) == (
        1500,
        2500,
    )
    assert not lines_df.storageLevel.useDisk


def test_small_micro_batch_writes_one_file(spark, folders):
    job = DeduplicateInvoiceLines(spark, **folders)
    for start in (0, 50):
        write_parquet_file(
            folders["source"], INVOICE_LINES_SCHEMA, numbered(start, start + 100)
        )
        job.drain()

    assert len(job.result().inputFiles()) == 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_removes_duplicates_and_preserves_null_and_special_values(
    spark, folders, broadcast_limit
):
    table = DeduplicateInvoiceLines(spark, **folders).table
    day = date(1969, 12, 31)
    first_batch = [
        {},
        {},
        {"id": 1, "unit_price": -0.0},
        {"id": 1, "unit_price": math.nan, "invoice_date": day},
    ]
    later_batch = [
        *first_batch,
        {"id": 1, "unit_price": 0.0},
        {"id": 1},
        {"description": ""},
    ]

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for batch_no, lines in enumerate([first_batch, [], later_batch, later_batch]):
            table.write(
                create_df(
                    spark,
                    INVOICE_LINES_SCHEMA,
                    [line | {"delivery_no": batch_no} for line in lines],
                ),
                batch_no,
            )

    deduped_df = table.read().selectExpr(
        "id", "description", "invoice_date", "string(unit_price)", "first_delivery_no"
    )
    expected_first_batch = [
        (None, None, None, None, 0),
        (1, None, None, "-0.0", 0),
        (1, None, day, "NaN", 0),
    ]
    assert_rows_equal(
        deduped_df,
        [*expected_first_batch, (1, None, None, None, 2), (None, "", None, None, 2)],
    )


def test_micro_batch_retry_recovers_dedup_state_after_crash(spark, folders):
    def fail_write(rows, batch_no):
        raise OSError

    failing_table, restarted_table = (
        DeduplicateInvoiceLines(spark, **folders).table for _ in range(2)
    )
    failing_table.seen.write = fail_write
    with pytest.raises(OSError):
        failing_table.write(create_df(spark, INVOICE_LINES_SCHEMA, numbered(0, 3)), 0)

    restarted_table.write(create_df(spark, INVOICE_LINES_SCHEMA, numbered(0, 3)), 0)
    restarted_table.write(create_df(spark, INVOICE_LINES_SCHEMA, numbered(0, 4)), 1)

    assert_rows_equal(
        restarted_table.history().select("id", "batch_no"),
        [(0, 0), (1, 0), (2, 0), (3, 1)],
    )
