"""Test starting, monitoring and stopping streaming queries."""

import logging
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.made_up import write_text_file, write_parquet_file
from tillstream.jobs.csv_feeds import ConcurrentRetailAggregates
from tillstream.jobs.serving import LiveCountryBoard
from tillstream.jobs.topics import MessageKeyCounts
from tillstream.jobs.words import WordCounts
from tillstream.operators.progress import run_history
from tillstream.plans.replay import Replay
from tillstream.schemas import INVOICE_LINES_SCHEMA
from tillstream.session import session_settings
from tillstream.sources.files import line_stream
from tillstream.streaming.monitor import read_event_log
from tillstream.streaming.runner import (
    CHECKPOINT_ROOT_SETTING,
    DRAIN_TRIGGER,
    Query,
    start,
)
from tillstream.streaming.sinks import noop_sink


@pytest.fixture
def lines(spark, folders):
    write_text_file(folders["source"], "tea cake tea")
    return line_stream(spark, folders["source"])


def test_each_micro_batch_updates_full_result_and_prints_preview(
    spark, folders, capsys, caplog
):
    caplog.set_level(logging.INFO, "tillstream")
    job = WordCounts(spark, **folders)
    with job.start() as query_group:
        write_text_file(folders["source"], "tea cake")
        query_group.catch_up()
        assert_rows_equal(job.result(), [("tea", 1), ("cake", 1)])
        write_text_file(folders["source"], "tea", *map(str, range(30)))
        query_group.catch_up()
        assert job.result().count() == 32

    stdout = capsys.readouterr().out
    assert (
        "Batch: 1" in stdout
        and "cake" in stdout
        and "only showing top 20 rows" in stdout
    )
    assert all(
        event in caplog.text for event in ("started", "finished batch 1", "terminated")
    )


def test_preview_includes_unchanged_rows_before_and_after_restart(
    spark, folders, capsys
):
    def read_last_preview():
        return set(
            re.findall(
                r"\| *(\w+)\| *(\d+)", capsys.readouterr().out.rpartition("Batch: ")[2]
            )
        )

    for line in ("tea cake", "tea", "jam"):
        write_text_file(folders["source"], line)
    WordCounts(spark, **folders, max_files=1).drain()
    assert read_last_preview() == {("tea", "2"), ("cake", "1"), ("jam", "1")}

    write_text_file(folders["source"], "jam")
    WordCounts(spark, **folders).drain()
    assert read_last_preview() == {("tea", "2"), ("cake", "1"), ("jam", "2")}


def test_event_log_is_written_by_default(spark, folders, lines):
    WordCounts(spark, **folders).drain()

    events_df = read_event_log(spark, f"{folders['checkpoint']}/events")
    assert_rows_equal(
        events_df.select("event_kind"), [("started",), ("progress",), ("terminated",)]
    )


def test_replay_prints_preview_and_writes_event_log(spark, odd_archive, capsys):
    job = Replay(spark, odd_archive, "topic_messages").drain(MessageKeyCounts)

    assert "message_count" in capsys.readouterr().out
    assert (
        read_event_log(spark, job.event_log).select("event_kind").distinct().count()
        == 3
    )


def test_job_supports_memory_sink(spark, folders, lines):
    write_text_file(folders["source"], "tea")

    job = WordCounts(spark, **folders | {"target": "memory"}, max_files=1).drain()

    assert_rows_equal(job.result(), [("tea", 3), ("cake", 1)])


def test_console_sink_receives_full_result_for_each_micro_batch(spark, folders, lines):
    write_text_file(folders["source"], "tea")

    query_group = WordCounts(
        spark, **folders | {"target": "console"}, max_files=1
    ).start(DRAIN_TRIGGER)
    query_group.wait()

    assert [
        progress.sink.numOutputRows
        for progress in query_group.queries[0].recentProgress
    ] == [2, 2]


def test_named_queries_run_concurrently_without_changing_session_conf(spark, folders):
    original_conf = spark.conf.getAll
    with ConcurrentRetailAggregates(
        spark, **folders, name="shop", state_partitions=3
    ).start():
        assert {query.name for query in spark.streams.active} == {
            "shop_sum",
            "shop_average",
            "shop_count",
        }
        assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_query_failure_stops_other_queries_and_is_raised_and_logged(
    spark, lines, tmp_path
):
    failing_df = lines.where(F.raise_error(F.col("raw_line")).isNull())
    queries = [
        Query("endless", lines, noop_sink(), str(tmp_path / "one")),
        Query("broken", failing_df, noop_sink(), str(tmp_path / "two")),
    ]
    with pytest.raises(StreamingQueryException, match="tea cake tea"):
        start(queries, event_log=str(tmp_path / "events")).wait()

    assert not spark.streams.active
    history_df = run_history(read_event_log(spark, str(tmp_path / "events")))
    assert_rows_equal(history_df.select("outcome"), [("failed",), ("stopped",)])


def test_queries_cannot_share_checkpoint(lines, tmp_path):
    with pytest.raises(ValueError, match="share a checkpoint"):
        start(
            [Query(name, lines, noop_sink(), str(tmp_path)) for name in ("one", "two")]
        )


def test_new_checkpoint_cannot_overwrite_existing_output(
    spark, folders, lines, tmp_path
):
    job = WordCounts(spark, **folders).drain()

    with pytest.raises(ValueError, match="another checkpoint"):
        WordCounts(spark, job.source, job.target, str(tmp_path / "fresh")).drain()
    assert job.result().count() == 2


def test_checkpoint_defaults_to_session_checkpoint_root(
    spark, folders, lines, tmp_path
):
    with pytest.raises(ValueError, match="needs a checkpoint"):
        WordCounts(spark, folders["source"], folders["target"])
    with session_settings(spark, {CHECKPOINT_ROOT_SETTING: str(tmp_path / "root")}):
        WordCounts(spark, folders["source"], folders["target"]).drain()

    assert Path(tmp_path, "root", "word_counts", "commits", "0").exists()


def test_country_board_view_is_queryable_from_another_session_while_running(
    spark, folders
):
    dashboard_session = spark.newSession()
    query = "SELECT country, line_share FROM global_temp.board"
    with LiveCountryBoard(
        spark, **folders, name="board", trigger="100 milliseconds"
    ).start() as query_group:
        assert dashboard_session.sql(query).isEmpty()
        write_parquet_file(
            folders["source"], INVOICE_LINES_SCHEMA, [{"country": "Spain"}] * 3 + [{}]
        )
        query_group.catch_up()
        assert_rows_equal(dashboard_session.sql(query), [("Spain", 0.75), (None, 0.25)])
