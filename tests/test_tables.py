"""Tests for the on-disk contents of persistent tables and checkpoints."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import create_df, write_parquet_file
from tillstream.jobs import event_time, handover, ingest, serving
from tillstream.schemas import INVOICE_LINES_SCHEMA
from tillstream.streaming import state
from tillstream.streaming.tables import (
    BatchLog,
    DatePartitionedLog,
    KeyedTable,
    SnapshotTable,
)

NAME_AMOUNT_SCHEMA = "name string, amount bigint"


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_date_partitioned_log_writes_sorted_weekly_files_and_reads_only_requested_days(
    spark, tmp_path
):
    log = DatePartitionedLog(spark, str(tmp_path), "amount bigint")
    for batch_no in (0, 1, 1, 2):
        days_df = spark.range(13, -15, -1, numPartitions=4).selectExpr(
            f"{batch_no}L AS amount", "int(id) AS day_no"
        )
        log.write(days_df, batch_no)

    days_per_file = [
        pq.ParquetFile(path).read()["day_no"].to_pylist()
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert sorted(days_per_file) == [
        list(range(start, start + 7)) for start in (-14, -7, 0, 7) for _ in range(3)
    ]
    assert_rows_equal(
        log.read([-8, -1, 0, 6, 99], before=2),
        [(amount, day) for amount in (0, 1) for day in (-8, -1, 0, 6)],
    )
    assert_rows_equal(log.read([99], before=2), [])


def test_upserts_are_preserved_across_compaction_and_micro_batch_replay(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["name"],
        create_df(spark, NAME_AMOUNT_SCHEMA, []).schema,
        fold_every=2,
    )
    batches = [
        {"a": 1, None: 1},
        {"a": None},
        {},
        {"b": 4, None: 4},
        {"a": 5},
        {"c": 6},
        {"b": 7},
    ]

    expected = {}
    for batch_no, upserts in enumerate(batches):
        for _ in range(2):
            table.write(create_df(spark, NAME_AMOUNT_SCHEMA, upserts.items()), batch_no)
        assert_rows_equal(table.read(before=batch_no), expected.items())
        expected |= upserts
        assert_rows_equal(table.read(), expected.items())

    assert_rows_equal(
        KeyedTable(spark, str(tmp_path), ["name"]).read(), expected.items()
    )
    assert BatchLog(spark, f"{tmp_path}/changes").batches() == [4, 5, 6]
    assert BatchLog(spark, f"{tmp_path}/merged").batches() == [3, 5]


def test_small_upserts_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], fold_every=1)
    for batch_no, row_count in enumerate([50_000, 1, 1, 30_000]):
        table.write(
            spark.range(row_count).selectExpr("id", f"hash(id, {batch_no}) AS amount"),
            batch_no,
        )

    assert BatchLog(spark, f"{tmp_path}/merged").batches() == [0, 3]


def test_retention_deletes_only_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).write(
        create_df(spark, NAME_AMOUNT_SCHEMA, [("a", 0)]), 0
    )
    table = SnapshotTable(spark, str(tmp_path), keep=2)
    for batch_no in (8, 9, 10):
        table.write(create_df(spark, NAME_AMOUNT_SCHEMA, [("a", batch_no)]), batch_no)

    assert BatchLog(spark, str(tmp_path)).batches() == [0, 9, 10]
    assert_rows_equal(table.read(), [("a", 10)])
    assert table.superseded() == [f"{tmp_path}/batch_no=0"]


def test_superseded_directories_are_safe_to_delete(spark, tmp_path):
    for batch_no in range(7):
        table = KeyedTable(spark, str(tmp_path), ["name"], fold_every=2, ordered=True)
        table.write(
            create_df(spark, NAME_AMOUNT_SCHEMA, [("abc"[batch_no % 3], batch_no)]),
            batch_no,
        )
        for directory in table.superseded():
            shutil.rmtree(directory)

    assert len(list(tmp_path.glob("*/batch_no=*"))) == 5
    assert_rows_equal(table.read(), [("a", 6), ("b", 4), ("c", 5)])
    assert_rows_equal(table.read(before=5), [("a", 3), ("b", 4), ("c", 2)])


def test_key_lookup_is_pushed_down_and_matches_null_keys(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), ["id"], ordered=True)
    for batch_no in (0, 1):
        table.write(
            spark.range(batch_no, 9).selectExpr(
                "nullif(id, 0) AS id", f"{batch_no} AS amount"
            ),
            batch_no,
        )

    result_df = table.read(
        keys=create_df(spark, "id bigint", [(None,), (3,), (5,), (5,)])
    )

    assert_rows_equal(result_df, [(None, 0), (3, 1), (5, 1)])
    result_df.explain("formatted")
    assert "GreaterThanOrEqual(id,3),LessThanOrEqual(id,5)" in capsys.readouterr().out


def test_uncommitted_micro_batch_is_not_read(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    for batch_no in (0, 1):
        log.write(create_df(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]), batch_no)
    (tmp_path / "batch_no=1" / "_SUCCESS").unlink()

    assert_rows_equal(log.history(), [("a", 1, 0)])
    log.write(create_df(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]), 1)
    assert_rows_equal(log.history(), [("a", 1, 0), ("a", 1, 1)])


def test_replaying_committed_micro_batch_does_not_rewrite_files(spark, tmp_path):
    BatchLog(spark, str(tmp_path)).write(
        create_df(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]), 0
    )
    mtimes_before = get_file_mtimes(tmp_path)

    BatchLog(spark, str(tmp_path)).write(
        create_df(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]), 0
    )

    assert get_file_mtimes(tmp_path) == mtimes_before


def test_revenue_overwrites_only_date_partitions_with_new_lines(spark, folders):
    def make_sale(day):
        return {
            "invoice_no": 1,
            "invoice_date": date(2025, 3, day),
            "quantity": 2,
            "unit_price": 1.5,
        }

    write_parquet_file(
        folders["source"], INVOICE_LINES_SCHEMA, [make_sale(1), make_sale(2)]
    )
    job = serving.DailyCountryRevenue(spark, **folders).drain()
    mtimes_before = get_file_mtimes(f"{job.target}/invoice_date=2025-03-01")
    write_parquet_file(folders["source"], INVOICE_LINES_SCHEMA, [make_sale(2)])

    expected = [
        (date(2025, 3, 1), None, 1, 1, 3.0, 0.0),
        (date(2025, 3, 2), None, 2, 1, 6.0, 0.0),
    ]
    assert_rows_equal(job.drain().result(), expected)
    assert (
        mtimes_before
        and get_file_mtimes(f"{job.target}/invoice_date=2025-03-01") == mtimes_before
    )


def test_lookup_is_pushed_down_to_files_sorted_by_key(spark, folders, capsys):
    write_parquet_file(
        folders["source"],
        INVOICE_LINES_SCHEMA,
        [{"country": "Spain", "id": 1}, {"country": "France", "id": 2}],
    )
    job = serving.AppendToKeyedStore(
        spark, **folders, key="country", value="id * 10"
    ).drain()

    result_df = serving.keyed_values(spark, job.target, ["Spain", "Nowhere"])

    assert_rows_equal(result_df, [("Spain", "10")])
    result_df.explain("formatted")
    assert "PushedFilters: [In(store_key" in capsys.readouterr().out
    (parquet_file,) = Path(job.target).rglob("*.parquet")
    assert pq.read_table(parquet_file)["store_key"].to_pylist() == ["France", "Spain"]


def test_backlog_is_processed_with_same_watermarks_as_live_run(
    spark, folders, tmp_path
):
    for times in (["00:10", "00:20", "03:10"], ["00:30", "02:30"], [], ["05:00"]):
        lines = [
            {"invoice_timestamp": datetime.fromisoformat(f"2025-03-09 {time}")}
            for time in times
        ]
        write_parquet_file(folders["source"], INVOICE_LINES_SCHEMA, lines)
    late_paths = {
        "target": str(tmp_path / "late"),
        "checkpoint": str(tmp_path / "second"),
    }

    window_job = event_time.ClosedHourlyWindows(
        spark, **folders, max_files=1, delay="1 hour"
    ).drain()
    late_job = event_time.LateLines(
        spark, folders["source"], **late_paths, max_files=1, delay_seconds=3600
    ).drain()

    expected_windows = [
        (datetime(2025, 3, 9, 0), 2),
        (datetime(2025, 3, 9, 2), 1),
        (datetime(2025, 3, 9, 3), 1),
    ]
    assert_rows_equal(
        window_job.result().select("window_start", "line_count"), expected_windows
    )
    expected_late_rows = [(datetime(2025, 3, 9, 0, 30), datetime(2025, 3, 9, 2, 10))]
    assert_rows_equal(
        late_job.result().select("invoice_timestamp", "watermark_at"),
        expected_late_rows,
    )
    assert state.read_state(spark, window_job.checkpoint).count() == 1


def test_compaction_ignores_uncommitted_files_and_is_idempotent(
    spark, folders, tmp_path
):
    for _ in range(3):
        write_parquet_file(
            folders["source"],
            INVOICE_LINES_SCHEMA,
            [{"quantity": 1, "description": "é"}],
        )
    export_job = ingest.ExportLinesToJson(spark, **folders, max_files=1).drain()
    Path(export_job.target, "part-of-a-failed-task.json").write_text(
        '{"quantity": 100}\n'
    )

    for _ in range(2):
        stats_df = ingest.compact_json_lines(
            spark, export_job.target, str(tmp_path / "table")
        )
        assert_rows_equal(stats_df, [(None, 3, 3, 6, None, 1)])


def test_reading_state_leaves_checkpoint_unchanged_and_restartable(
    spark, folders, tmp_path
):
    write_parquet_file(
        folders["source"],
        INVOICE_LINES_SCHEMA,
        [{"invoice_no": 1, "quantity": 2}, {"invoice_no": 2}],
    )
    job = handover.RetailState(spark, **folders, only="sum", state_partitions=3).drain()
    checkpoint = job.branch["sum"].checkpoint
    mtimes_before = get_file_mtimes(checkpoint)

    assert_rows_equal(
        state.state_sizes(spark, checkpoint), [(0, "stateStoreSave", 3, 0, 2)]
    )
    expected_changes = [(1, "added", None, 2), (2, "added", None, None)]
    assert_rows_equal(
        state.state_changes(spark, checkpoint, ["invoice_no"]), expected_changes
    )
    handover.save_invoice_state(spark, checkpoint, str(tmp_path / "seed"))
    assert get_file_mtimes(checkpoint) == mtimes_before

    write_parquet_file(
        folders["source"],
        INVOICE_LINES_SCHEMA,
        [{"invoice_no": 1, "quantity": 0}, {"invoice_no": 2, "quantity": 0}],
    )
    job.drain()
    assert_rows_equal(
        state.state_changes(spark, checkpoint, ["invoice_no"]),
        [(2, "changed", None, 0)],
    )


def test_read_state_raises_when_checkpoint_has_no_commits(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        state.read_state(spark, str(tmp_path))
