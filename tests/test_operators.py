"""Test operators against small hand-computed cases and check their physical plans."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.made_up import DST_GAP_HOUR, create_df, write_parquet_file
from tillstream.functions import clock
from tillstream.functions.text import tokens
from tillstream.operators import offsets, retail
from tillstream.operators.aggregates import top_per_group
from tillstream.operators.messages import parse_invoice_lines, parse_word_numbers
from tillstream.operators.rows import filter_rows, project, to_pairs
from tillstream.operators.skew import (
    broadcast_if_small,
    join_lookup,
    with_preceding_aggregates,
)
from tillstream.operators.windows import window_agg
from tillstream.operators.words import tokenize
from tillstream.schemas import MESSAGES_SCHEMA, TEXT_LINES_SCHEMA
from tillstream.session import session_settings
from tillstream.sources.archive import read_table
from tillstream.sources.files import parquet_stream
from tillstream.streaming.runner import DRAIN_TRIGGER, Query, start
from tillstream.streaming.tables import AppendTable


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_tokens_drops_only_trailing_empty_strings(spark):
    cases = {
        "a  b  ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "  ": [],
        "a\tb\t": ["a\tb\t"],
        None: None,
    }
    lines_df = create_df(spark, "line string", [(line,) for line in cases])
    assert_rows_equal(
        lines_df.withColumn("tokens", tokens(F.col("line"))), cases.items()
    )


def test_row_on_hour_boundary_is_in_one_tumbling_and_four_sliding_windows(spark):
    df = create_df(spark, "time timestamp_ntz", [(DST_GAP_HOUR,), (None,)])

    def expected_windows(*minute_offsets):
        window_starts = [
            DST_GAP_HOUR - timedelta(minutes=minutes) for minutes in minute_offsets
        ]
        return [(start, start + timedelta(hours=1), 1) for start in window_starts]

    assert_rows_equal(
        window_agg(df, "time", "1 hour", [], n=F.count("*")), expected_windows(0)
    )
    assert_rows_equal(
        window_agg(df, "time", "1 hour", [], slide="15 minutes", n=F.count("*")),
        expected_windows(0, 15, 30, 45),
    )


@pytest.mark.parametrize(
    "time",
    [DST_GAP_HOUR, datetime(2025, 11, 2, 1, 30), datetime(1969, 12, 31, 23, 59, 59, 5)],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time):
    time_col = F.col("time")
    converted_df = create_df(spark, "time timestamp_ntz", [(time,)]).select(
        clock.to_micros(time_col),
        clock.from_instant(clock.to_instant(time_col)),
        clock.period_end(time_col, clock.HOUR),
    )
    next_hour = time.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    assert_rows_equal(
        converted_df,
        [((time - datetime(1970, 1, 1)) // timedelta(microseconds=1), time, next_hour)],
    )


def test_filter_drops_nulls_and_projection_preserves_column_order(spark):
    df = create_df(
        spark,
        "a int, b string, c int",
        [(None, "x", 1), (10, "x", 2), (11, "x", 3), (11, None, 4)],
    )
    filtered_df = filter_rows(df, "a > 10", F.col("b") == "x")

    assert_rows_equal(project(filtered_df, keep=["c", "a"]), [(3, 11)])
    assert_rows_equal(project(filtered_df, drop=["a"]), [("x", 3)])


@pytest.mark.parametrize(
    "operator", [tokenize, lambda df: to_pairs(df, "line_id", "raw_line")]
)
def test_row_operators_match_in_batch_and_streaming(spark, folders, operator):
    lines = [(-1, None, "1.5"), (None, None, " a b"), (2, None, "")]
    write_parquet_file(folders["source"], TEXT_LINES_SCHEMA, lines)
    table = AppendTable(spark, folders["target"])

    stream_df = operator(parquet_stream(spark, folders["source"], TEXT_LINES_SCHEMA))
    start(
        [Query("rows", stream_df, table, folders["checkpoint"])], trigger=DRAIN_TRIGGER
    ).wait()

    assert_rows_equal(
        table.read(), operator(create_df(spark, TEXT_LINES_SCHEMA, lines)).collect()
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_preceding_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), position, rng.choice([None, -3, 1, position]))
        for position in range(-40, 60)
    ]

    result_df = with_preceding_aggregates(
        create_df(spark, "key string, place int, amount int", rows),
        ["key"],
        order=["place"],
        block=F.floor(F.col("place") / block_size),
        sums={"total": F.col("amount")},
        maxima={"greatest": F.col("amount")},
    )

    expected = []
    for key, position, amount in rows:
        preceding_amounts = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < position and row[2] is not None
        ]
        expected.append(
            (
                key,
                position,
                amount,
                sum(preceding_amounts),
                max(preceding_amounts, default=None),
            )
        )
    assert_rows_equal(result_df, expected)


def test_fail_on_gaps_raises_on_missing_offsets(spark):
    def create_messages(*msg_offsets):
        return create_df(
            spark,
            MESSAGES_SCHEMA,
            [
                {"topic": "input", "partition_no": 0, "msg_offset": n}
                for n in msg_offsets
            ],
        )

    assert offsets.offset_gaps(
        create_messages(5, 6, 7), fail_on_gaps=True, block_size=2
    ).isEmpty()
    with pytest.raises(offsets.DataLossError, match="lacks offsets 6 to 8"):
        offsets.offset_gaps(create_messages(5, 9), fail_on_gaps=True, block_size=2)


def test_broadcasts_only_within_row_limit(spark, plan_of):
    left_df = spark.range(100)
    right_df = spark.range(10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(
            left_df.join(broadcast_if_small(right_df, max_rows=10), "id")
        )
        assert "Broadcast" not in plan_of(
            left_df.join(broadcast_if_small(right_df, max_rows=9), "id")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, 1, nullif(id % 40, 2)) AS key", "id"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "-id AS found")

    salted_df = join_lookup(
        df, lookup_df, ["key"], how, max_broadcast_rows=5, rows_per_task=10
    )

    assert_rows_equal(salted_df, df.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(4000).selectExpr("0L AS key", "id")
    lookup_df = spark.range(30).toDF("key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = join_lookup(
            df, lookup_df, ["key"], max_broadcast_rows=5, rows_per_task=50
        )
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()

    assert max(count for _, count in partition_counts) < 1200


def test_aggregate_prunes_filters_and_preaggregates_before_single_shuffle(
    spark, odd_archive, plan_of
):
    plan = plan_of(
        retail.bulk_price_per_day(read_table(spark, odd_archive, "invoice_lines"))
    )

    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_avg"
    )
    assert "GreaterThan(quantity,10)" in plan and "description" not in plan


def test_top_per_group_applies_limit_before_shuffle(spark, odd_archive, plan_of):
    plan = plan_of(
        top_per_group(
            read_table(spark, odd_archive, "invoice_lines"),
            ["country"],
            ["quantity"],
            5,
        )
    )
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_filters_do_not_reparse_messages(spark, odd_archive, plan_of):
    messages_df = read_table(spark, odd_archive, "topic_messages")

    assert plan_of(parse_word_numbers(messages_df)).count("parseJson") == 1
    assert plan_of(parse_invoice_lines(messages_df)).count("regexp_extract_all") == 1
