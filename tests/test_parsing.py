"""Test CSV and JSON parsing against hand-written expected results. All malformed input is synthetic."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.crashing import simulate_crash
from tests.made_up import HEADER, create_df, write_text_file, write_parquet_file
from tillstream.functions.csv_fields import cast_field
from tillstream.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from tillstream.jobs import csv_feeds, ingest, topics
from tillstream.operators.rows import with_json_object
from tillstream.plans.ingest import json_schema_drift
from tillstream.schemas import (
    AIR_DOCUMENTS_SCHEMA,
    MESSAGES_SCHEMA,
    NUMBERED_LINES_SCHEMA,
)

WIDE_LINE = "1,,,wide,3,,,,Spain," + ',"x"' * 25_000
LINES = [
    HEADER,
    WIDE_LINE,
    "\t",
    "  ",
    "2,,,bare\rreturn,4,,,,Spain,",
    '3,,,"say ""hi"", twice",5,,,,"",',
]
EXPECTED_RECORDS = [
    (1, "wide", 3, "Spain"),
    (None,) * 4,
    (2, "bare\rreturn", 4, "Spain"),
    (3, 'say "hi", twice', 5, None),
]
NOON = datetime(2025, 3, 9, 12)


@pytest.fixture(params=["LF", "CRLF", "archive"])
def numbered(request, folders):
    """Write the test lines in each input format and return whether the source is an archive of numbered lines."""
    if request.param == "archive":
        write_parquet_file(
            folders["source"],
            NUMBERED_LINES_SCHEMA,
            [(1, line_no, NOON, line) for line_no, line in enumerate(LINES, 1)],
        )
    else:
        write_text_file(
            folders["source"],
            *(line + "\r" * (request.param == "CRLF") for line in LINES),
        )
    return request.param == "archive"


def test_each_non_blank_line_yields_one_record(spark, folders, tmp_path, numbered):
    (tmp_path / "short").mkdir()
    job = ingest.LoadInvoiceTable(
        spark, **folders, short_source=str(tmp_path / "short"), numbered=numbered
    ).drain()

    assert_rows_equal(
        job.result().select("id", "description", "quantity", "country"),
        EXPECTED_RECORDS,
    )


def test_wide_line_is_quarantined_for_field_count(spark, folders, tmp_path, numbered):
    job = ingest.QuarantineCsvLines(
        spark, **folders, quarantine=str(tmp_path / "bad"), numbered=numbered
    ).drain()

    expected = [(2, 25_010, "field_count"), (3, 1, "field_count")]
    assert_rows_equal(
        job.rejected().select("line_no", "field_count", "reason"), expected
    )


def test_country_counts_include_all_non_blank_lines(spark, folders):
    write_text_file(folders["source"], *LINES)

    counts_df = csv_feeds.CountryLineCounts(spark, **folders).drain().result()

    assert_rows_equal(counts_df, [("Country", 1), ("Spain", 2), (None, 2)])


def test_topic_csv_parsing_matches_file_parsing(spark, folders):
    write_parquet_file(
        folders["source"],
        MESSAGES_SCHEMA,
        [{"topic": "input", "msg_value": line.encode()} for line in LINES],
    )

    totals_df = topics.TopicCountryTotals(spark, **folders).drain().result()

    assert_rows_equal(totals_df, [("Spain", 2, 7, None), (None, 1, 5, None)])


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "int",
            {"7": 7, "+2": 2, "-007": -7},
            [" 4", "4 ", "2.5", "2147483648", "٣", "1\n", "-"],
        ),
        (
            "bigint",
            {"2147483648": 2**31},
            ["C201000007", "300012K", "9223372036854775808"],
        ),
        (
            "double",
            {"1.5": 1.5, " 2 ": 2.0, "-0.25": -0.25},
            ["n/a", "1,5", "12d", ".", "1.2.3", "\t1"],
        ),
        (
            "date",
            {" 2025-03-09 ": date(2025, 3, 9)},
            ["1200", "2025-02-30", "17/02/2025", "2025-03-09 12:00:00"],
        ),
        (
            "timestamp_ntz",
            {" 2025-03-09 12:00:00": NOON},
            ["2025-03-09 25:00:00", "12:00:00", "2025"],
        ),
    ],
)
def test_cast_field_parses_valid_values_and_returns_null_for_invalid(
    spark, kind, good, bad
):
    fields_df = create_df(spark, "field string", [(text,) for text in [*good, *bad]])

    assert_rows_equal(
        fields_df.select("field", cast_field(fields_df.field, kind)),
        (good | dict.fromkeys(bad)).items(),
    )


def parse_json_numbers(spark, json_strings):
    return with_json_object(
        create_df(spark, "text string", zip(json_strings)), "it", F.col("text"), "n int"
    )


def test_json_parser_allows_duplicate_keys_and_rejects_trailing_content(spark):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    valid = {'{"n":1,"n":2}': 2, ' {"a":{"b":1,"b":2},"a":3,"n":4}\n': 4, "{}": None}
    malformed = [
        '{"n":1},"end-of-text"] junk',
        '{"n":1}]',
        '{"n":1},{}',
        '{"n":1} 2',
        '{"n":' + "[" * 5000,
        '{"n":"' * 9,
    ]

    result_df = parse_json_numbers(session, [*valid, *malformed]).select(
        "text", F.isnotnull("it"), "it.n"
    )

    assert_rows_equal(
        result_df,
        [
            *((text, True, n) for text, n in valid.items()),
            *((text, False, None) for text in malformed),
        ],
    )


@pytest.mark.parametrize(
    "members",
    [
        pytest.param(lambda: f'"a":"{"x" * 21_000_000}"', id="string"),
        pytest.param(lambda: f'"{"x" * 60_000}":1', id="name"),
        pytest.param(lambda: f'"a":{"7" * 1500}', id="number"),
        pytest.param(lambda: f'"a":{"[" * 1500}{"]" * 1500}', id="depth"),
    ],
)
def test_exceeding_parser_limit_raises_instead_of_marking_record_malformed(
    spark, members
):
    with pytest.raises(SparkRuntimeException, match="too large or too deep"):
        parse_json_numbers(spark, [f'{{{members()},"n":1}}']).select("it").collect()


def test_schema_drift_profile_accumulates_across_crash_and_restart(
    spark, folders, tmp_path
):
    (broker_dir := tmp_path / "broker").mkdir()
    early = datetime(2025, 3, 1)
    late = datetime(2025, 3, 9, 2, 30)
    invalid_payloads = [
        None,
        b"[1]",
        b'{"a":NaN}',
        b'{"a":"\xff"}',
        b"{} {}",
        b'{"a":' + b"[" * 100_000,
    ]
    write_parquet_file(
        folders["source"],
        AIR_DOCUMENTS_SCHEMA,
        [(1, late, '{"a":[1,"7",[null]],"b":{"c":1},"b":true}')],
    )
    write_parquet_file(
        broker_dir,
        MESSAGES_SCHEMA,
        [{"sent_at": late, "msg_value": value} for value in invalid_payloads],
    )
    simulate_crash(
        ingest.JsonSchemaDrift(spark, **folders, broker=str(broker_dir)).drain()
    )
    write_parquet_file(
        folders["source"], AIR_DOCUMENTS_SCHEMA, [(2, early, '{"\\u0061":[2.5,1e400]}')]
    )
    write_parquet_file(
        broker_dir,
        MESSAGES_SCHEMA,
        [{"topic": "audit", "sent_at": NOON, "msg_value": b'{"x.y":0,"x":{"y":0}}'}]
        * 2,
    )

    profile_df = (
        ingest.JsonSchemaDrift(spark, **folders, broker=str(broker_dir))
        .drain()
        .result()
    )

    expected = [
        ("air", "$", "object", 2, 2, early, late),
        ("air", "$.a", "array", 2, 2, early, late),
        ("air", "$.a[]", "number", 3, 2, early, late),
        ("air", "$.a[]", "string", 1, 1, late, late),
        ("air", "$.a[]", "array", 1, 1, late, late),
        ("air", "$.a[][]", "null", 1, 1, late, late),
        ("air", "$.b", "boolean", 1, 1, late, late),
        ("topic", "$", "object", 2, 2, NOON, NOON),
        ("topic", "$.x", "object", 2, 2, NOON, NOON),
        ("topic", "$.x.y", "number", 4, 2, NOON, NOON),
    ]
    assert_rows_equal(profile_df, expected)


def test_schema_drift_profile_counts_every_field_in_sample(spark, sample_archive):
    bodies_sql = """
        FROM (SELECT body FROM air_documents UNION ALL SELECT try(decode(msg_value)) FROM topic_messages)
        WHERE json_valid(body) AND regexp_matches(body, '^\\s*[{]')"""
    expected, actual = Counter(), Counter()
    for (body,) in fetch_sql_rows(sample_archive, bodies_sql):
        json.loads(body, object_hook=lambda obj: expected.update(obj.keys()))

    for row in (
        json_schema_drift(spark, sample_archive)
        .where("member_path RLIKE '\\\\w$'")
        .collect()
    ):
        actual[row.member_path.rpartition(".")[2]] += row.value_count

    assert actual == expected
