"""Tests for joining order lines to master data too large to broadcast, using synthetic data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.counting import counted_work
from tests.made_up import create_df
from tillstream.jobs.catalogue import EnrichOrderLines
from tillstream.operators import skew
from tillstream.operators.catalogue import MasterData, enrich_order_lines
from tillstream.schemas import ARCHIVE_SCHEMAS, ORDER_LINES_SCHEMA
from tillstream.session import session_settings

LINE_COUNT = 8000


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins except for single-row tables, such as the nation table in these tests."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setitem(skew.join_lookup.__kwdefaults__, "max_broadcast_rows", 1)
    monkeypatch.setitem(skew.join_lookup.__kwdefaults__, "rows_per_task", 100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def master(spark):
    keys_df = spark.range(100, numPartitions=1)
    return MasterData(
        keys_df.selectExpr(
            "id AS o_orderkey",
            "id % 10 AS o_custkey",
            "timestamp_ntz'2025-03-01' AS o_orderdate",
        ),
        keys_df.selectExpr("id AS c_custkey", "0 AS c_nationkey"),
        create_df(spark, ARCHIVE_SCHEMAS["nation"], [(0, "France")]),
        keys_df.selectExpr(
            "id AS p_partkey", "string(id) AS p_name", "1D AS p_retailprice"
        ),
    )


def make_order_lines(spark, part_key_expr="id % 97"):
    key_exprs = (
        "id % 100 AS l_orderkey",
        f"bigint({part_key_expr}) AS l_partkey",
        "int(id) AS l_linenumber",
    )
    value_exprs = "1D AS l_quantity", "timestamp_ntz'2025-03-02' AS l_shipdate"
    return spark.range(LINE_COUNT, numPartitions=1).selectExpr(*key_exprs, *value_exprs)


def test_lines_are_shuffled_once_for_each_large_lookup(spark, no_broadcasts, master):
    with counted_work(spark) as metrics:
        enriched_rows = enrich_order_lines(make_order_lines(spark), master).collect()

    assert [line.matched for line in enriched_rows] == [True] * LINE_COUNT
    assert 2 * LINE_COUNT < metrics.rows_shuffled < 2.2 * LINE_COUNT


def test_state_partition_count_does_not_limit_join_parallelism(
    spark, no_broadcasts, master, folders
):
    make_order_lines(spark).write.parquet(folders["source"], mode="append")

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        enriched_df = (
            EnrichOrderLines(spark, **folders, **master._asdict(), state_partitions=2)
            .drain()
            .result()
        )

    assert enriched_df.count() == LINE_COUNT
    assert (
        len(enriched_df.inputFiles())
        == int(spark.conf.get("spark.sql.shuffle.partitions"))
        > 2
    )


@pytest.mark.parametrize("part", ["7", "-1", "NULL"], ids=["known", "unknown", "null"])
def test_skewed_product_key_is_spread_across_partitions(
    spark, no_broadcasts, master, part
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = enrich_order_lines(make_order_lines(spark, part), master)
        partition_counts = enriched_df.groupBy(F.spark_partition_id()).count().collect()

    assert max(count for _, count in partition_counts) < LINE_COUNT / 3


@pytest.mark.parametrize("by_shuffle", [False, True])
def test_null_missing_and_duplicate_keys_follow_left_join_semantics(
    request, spark, by_shuffle
):
    if by_shuffle:
        request.getfixturevalue("no_broadcasts")
    ts = datetime(2025, 3, 1, 23, 59)
    day = date(2025, 3, 1)
    tables = {
        "orders": [
            (1, 10, ts),
            (2, None, None),
            (3, 99, ts),
            (4, 10, ts),
            (5, 11, ts),
            (None, 10, ts),
        ],
        "customer": [(10, 0), (11, None), (11, None), (None, 0)],
        "nation": [(0, "France")],
        "part": [(7, "mug", 2.0), (8, None, None), (None, "none", 1.0)],
    }
    master = MasterData(
        *(
            create_df(spark, ARCHIVE_SCHEMAS[name], rows)
            for name, rows in tables.items()
        )
    )
    keys = [
        (1, 7),
        (1, 7),
        (1, 8),
        (1, 9),
        (1, None),
        (2, 7),
        (3, 7),
        (5, 7),
        (6, 7),
        (None, 7),
    ]
    lines_df = create_df(
        spark,
        ORDER_LINES_SCHEMA,
        [{"l_orderkey": order, "l_partkey": part} for order, part in keys],
    )

    assert_rows_equal(
        enrich_order_lines(lines_df, master).drop(
            "id", "quantity", "unit_price", "invoice_timestamp"
        ),
        [
            *[(1, 7, "mug", day, 10, "France", True)] * 2,
            (1, 8, None, day, 10, "France", True),
            (1, 9, None, day, 10, "France", False),
            (1, None, None, day, 10, "France", False),
            (2, 7, "mug", None, None, None, False),
            (3, 7, "mug", day, 99, None, False),
            *[(5, 7, "mug", day, 11, None, False)] * 2,
            (6, 7, "mug", None, None, None, False),
            (None, 7, "mug", None, None, None, False),
        ],
    )
    assert enrich_order_lines(lines_df.limit(0), master).isEmpty()


def test_approximate_key_filter_shuffles_only_when_selective(spark, no_broadcasts):
    df = spark.range(100)
    dense_keys_df = spark.range(10, 21).where("id != 15")
    sparse_keys_df = spark.range(0, 100, 10)

    assert_rows_equal(skew.filter_by_keys(df, dense_keys_df), dense_keys_df.collect())
    assert_rows_equal(
        skew.filter_by_keys(df, dense_keys_df, exact=False),
        spark.range(10, 21).collect(),
    )
    assert_rows_equal(
        skew.filter_by_keys(df, sparse_keys_df, exact=False), sparse_keys_df.collect()
    )
