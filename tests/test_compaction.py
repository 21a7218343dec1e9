"""Tests for the read cost and row count validation of JSON compaction, using synthetic data."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal
from tests.counting import counted_work
from tests.made_up import write_parquet_file
from tillstream.jobs.ingest import ExportLinesToJson, compact_json_lines
from tillstream.schemas import INVOICE_LINES_SCHEMA

DAY = date(2025, 3, 1)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


def run_json_export(spark, folders, lines) -> str:
    write_parquet_file(folders["source"], INVOICE_LINES_SCHEMA, lines)
    return ExportLinesToJson(spark, **folders).drain().target


def test_compacted_table_is_scanned_once(spark, folders, table):
    source = run_json_export(
        spark,
        folders,
        [{"id": line_id, "invoice_date": DAY} for line_id in range(1000)],
    )

    with counted_work(spark) as metrics:
        assert_rows_equal(
            compact_json_lines(spark, source, table), [(DAY, 1000, None, None, None, 1)]
        )

    # The other two scans read the JSON source: one parses it and one counts the raw lines.
    assert metrics.rows_read == 3 * 1000


def test_counts_null_empty_and_duplicate_lines(spark, folders, table):
    duplicated_lines = [
        {"id": 1, "invoice_date": DAY, "quantity": 2, "description": ""},
        {},
    ] * 2

    summary_df = compact_json_lines(
        spark, run_json_export(spark, folders, duplicated_lines), table
    )

    assert_rows_equal(
        summary_df, [(DAY, 2, 4, 0, None, 1), (None, 2, None, None, None, 1)]
    )


def test_empty_export_passes_row_count_check(spark, folders, table):
    assert_rows_equal(
        compact_json_lines(spark, run_json_export(spark, folders, []), table), []
    )


def test_extra_target_rows_fail_row_count_check(spark, folders, table):
    spark.range(2).write.parquet(f"{table}/invoice_date=2020-01-01")

    with pytest.raises(RuntimeError, match="has 1 rows, but .* has 3"):
        compact_json_lines(
            spark, run_json_export(spark, folders, [{"invoice_date": DAY}]), table
        )


def test_line_skipped_by_parser_fails_row_count_check(spark, folders, table):
    source = run_json_export(spark, folders, [{"id": 1}, {"id": 2}])
    (file,) = Path(source).glob("part-*.json")
    # Simulate corruption by blanking out one committed line.
    file.write_text(file.read_text().replace('{"id":1}', " " * 8))
    file.with_name(f".{file.name}.crc").unlink()

    with pytest.raises(RuntimeError, match="has 2 rows, but .* has 1"):
        compact_json_lines(spark, source, table)
