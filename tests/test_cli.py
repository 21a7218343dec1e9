"""Tests for the command-line interface."""

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import HEADER, write_text_file
from tillstream.cli import COMMANDS, main
from tillstream.session import DEFAULT_SETTINGS, session_settings
from tillstream.sources.archive import table_path


@pytest.fixture
def run(spark):
    """Yield a CLI runner, then restore the time zone, which the CLI sets on the shared test session."""
    time_zone_key = "spark.sql.session.timeZone"
    with session_settings(spark, {time_zone_key: DEFAULT_SETTINGS[time_zone_key]}):
        yield lambda *args: main(list(map(str, args)))


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
        assert f"tillstream {command}" in capsys.readouterr().out


def test_streaming_job_result_is_readable_after_run(spark, run, folders, tmp_path):
    write_text_file(folders["source"], HEADER, ",,,,,,,,Spain,")
    path_args = [f"--{name}={path}" for name, path in folders.items()]

    run(
        "country-line-counts",
        *path_args,
        "--trigger=drain",
        "--header",
        "--max-files=5",
    )
    run("country-line-counts", *path_args, "--result", "--save-to", tmp_path / "copy")

    assert_rows_equal(spark.read.parquet(str(tmp_path / "copy")), [("Spain", 1)])


def test_batch_job_accepts_table_paths(run, odd_archive, capsys):
    run(
        "delay-tradeoff",
        "--lines",
        table_path(odd_archive, "invoice_lines"),
        "--delay-hours",
        2,
        4444,
    )
    assert "4444" in capsys.readouterr().out
