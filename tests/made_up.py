"""Small test tables covering edge cases. All data is synthetic, including the malformed text and bytes."""

import itertools
import json
import math
import os
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import ARCHIVE_SCHEMAS

HEADER = "Id,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerId,Country,InvoiceTimestamp"
MICROSECOND = timedelta(microseconds=1)

# Start of the hour skipped by daylight saving time in the test session's time zone.
DST_GAP_HOUR = datetime(2025, 3, 9, 2)

_mtime_counter = itertools.count(1_700_000_000)


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Mappings may omit null columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def _publish_file(temp_path: Path, modified: int | None = None) -> None:
    """Set a hidden temp file's mtime and rename it atomically, so a running query never reads a partial file."""
    next_mtime = next(_mtime_counter)
    os.utime(temp_path, (modified or next_mtime, modified or next_mtime))
    temp_path.rename(temp_path.with_name(f"{next_mtime}{temp_path.suffix}"))


def write_parquet_file(
    folder: str, schema: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Write a Parquet file with a later mtime than all previously written files."""
    temp_path = Path(folder, ".landing.parquet")
    pq.write_table(create_arrow_table(schema, rows), temp_path)
    _publish_file(temp_path)


def write_text_file(folder: str, *lines: str, modified: int | None = None) -> None:
    """Write a text file, by default with a later mtime than all previously written files."""
    temp_path = Path(folder, ".landing.txt")
    temp_path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    _publish_file(temp_path, modified)


def invoice_lines(rng: random.Random) -> list[dict]:
    offsets = [timedelta(minutes=m) for m in (0, 30, 60, 90, 121)] + [
        timedelta(days=d) for d in (-14, -7, 14, 16)
    ]
    times = [
        DST_GAP_HOUR + offset + jitter * MICROSECOND
        for offset in offsets
        for jitter in (-1, 0, 0, 1)
    ]
    arrivals = {
        2: datetime(2025, 3, 3) - MICROSECOND,
        9: datetime(2025, 3, 3),
        10: datetime(2025, 3, 30, 2),
    }
    rows = []
    for _ in range(900):
        delivery = rng.choice(list(arrivals))
        event_times = [
            time
            for time in times
            if delivery == 10 or time <= DST_GAP_HOUR + timedelta(hours=delivery - 1)
        ]
        rows.append(
            {
                "id": rng.choice([None, 1, 2]),
                "invoice_no": rng.choice(
                    [None, -7, 0, 2**40, *range(1, 12 * delivery)]
                ),
                "stock_code": rng.choice([None, -3, 9, 10, 11, 2**35]),
                "description": rng.choice([None, "", ' a "b",\nc ', "smør"]),
                "quantity": rng.choice(
                    [None, 0, 1, 2, 10, 11, 250, -2, -(2**31), 2**31 - 1, 1, 2, 3]
                ),
                "invoice_date": rng.choice(
                    [None, date(2025, 3, 2), date(2025, 3, 8), date(2025, 3, 9)]
                ),
                "unit_price": rng.choice([None, 0.0, -1.5, 0.25, 2.5, 2.5, 4096.0]),
                "customer_id": rng.choice(
                    [None, 1, 1, *range(2, 8), rng.randrange(500)]
                ),
                "country": rng.choice(
                    [None, "", "France", "france", "Spain", " Spain", "United Kingdom"]
                ),
                "invoice_timestamp": rng.choice([None, *event_times]),
                "arrived_at": arrivals[delivery],
                "delivery_no": delivery,
            }
        )
    for row, price in zip(rows, [math.nan, math.inf, -math.inf] * 2):
        row["unit_price"] = price
    redelivered = [
        row | {"delivery_no": 10, "arrived_at": arrivals[10]} for row in rows[:40]
    ]
    pre_epoch = [
        row | {"invoice_timestamp": datetime(1969, 12, 31, 22, 30)}
        for row in rows[40:52]
    ]
    return rows + rows[:20] + redelivered + pre_epoch


def _random_csv_line(rng: random.Random, with_id: bool) -> str:
    int_inputs = [
        "",
        "1",
        "+2",
        "-3",
        "007",
        " 4",
        "2.5",
        "C201",
        "300012K",
        "#REF",
        "٣",
        "9223372036854775808",
    ]
    fields = [
        *([rng.choice(int_inputs)] if with_id else []),
        rng.choice(int_inputs),
        rng.choice(["5", *int_inputs]),
        rng.choice(
            [
                "",
                '""',
                "plain",
                " spaced ",
                '"with, comma"',
                '"say ""hi"", twice"',
                "back\\slash",
                '"end\\"',
            ]
        ),
        rng.choice(
            ["", "1", "2", "10", "11", "11", "-5", "2.5", "2147483647", "2147483648"]
        ),
        rng.choice(
            ["", "2025-03-09", " 2025-03-08 ", "2025-02-30", "17/02/2025", "1200"]
        ),
        rng.choice(["", "1.5", " 2 ", "-0.25", "0", "n/a", '"1,5"', "12d"]),
        rng.choice(["6", "6", ""]),
        rng.choice(
            [
                "",
                "France",
                "France ",
                "Spain",
                "United Kingdom",
                "united kingdom",
                '"Isles, Upper"',
            ]
        ),
        rng.choice(
            [
                "",
                "2025-03-09 02:00:00",
                " 2025-03-09 02:14:59 ",
                "2025-03-09 02:15:00",
                "2025-03-09 25:00:00",
            ]
        ),
    ]
    variants = [fields] * 8 + [
        fields[:3],
        [*fields, "extra"],
        [*fields[:3], "a", *fields[3:]],
        [""],
        ["   "],
        ["", ""],
    ]
    rare_variants = [
        ["\t"],
        [*fields[:3], "bare\rreturn", *fields[4:]],
        fields + ["wide"] * 25_000,
    ]
    return ",".join(rng.choice(variants * 5 + rare_variants))


def generate_numbered_lines(rng: random.Random, with_id: bool) -> list[tuple]:
    header = HEADER if with_id else HEADER.removeprefix("Id,")
    first, second, third = (
        [header, *(_random_csv_line(rng, with_id) for _ in range(200))]
        for _ in range(3)
    )
    before_midnight = datetime(2025, 3, 2, 23, 59, 50)
    files = [
        (first, 0, 1),
        (second, 9.999999, 1),
        (third, 10, 1),
        (first, 0, 1),
        (second, -60, 3),
        ([header, *reversed(first[1:])], 25, 1),
        ([header], 30, 1),
        (["", "  "], 90, 1),
    ]
    rows = [
        (file_id, 1 + index * step, before_midnight + timedelta(seconds=seconds), line)
        for file_id, (lines, seconds, step) in enumerate(files)
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _random_texts(rng: random.Random, tokens: list[str], count: int) -> list[str]:
    return ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(count)]


def text_lines(rng: random.Random, tokens: list[str]) -> list[tuple]:
    times = [
        datetime(2025, 3, day) - jitter * MICROSECOND
        for day in (2, 3, 4, 9)
        for jitter in (0, 1)
    ]
    return [
        (line_id, rng.choice(times), text)
        for line_id, text in enumerate(_random_texts(rng, tokens, 400))
    ]


def topic_messages(rng: random.Random) -> list[tuple]:
    numbers = [
        '"7"',
        "7",
        "-0",
        '"-007"',
        "7.0",
        "1e2",
        '"+7"',
        '" 7"',
        "1234567890",
        "null",
        "true",
        "[7]",
        '"7\\n"',
    ]
    payloads = [
        f'{{"word":"{word}","value":{number}}}'
        for word in ("tea", "t\\u0065a", "")
        for number in numbers
    ] + [
        ' {"value": 3, "word": "tea", "more": {"word": "no"}} ',
        '{"word":5,"value":1}',
        '{"word":null}',
        '{"Word":"tea","value":1}',
        '{"word":"tea","value2":1}',
        '{"word":"tea","val',
        '{"word":"tea"} and more',
        '{"word":"tea"}{"word":"tea"}',
        '{"word":"tea"},5]',
        '{"word":"tea"},"end-of-text"] junk',
        '{"word":"tea","value":4,"note":1,"note":{"a":1,"a":2}}',
        '[{"word":"tea"}]',
        "{'word':'tea'}",
    ]
    rows = []
    for topic, partition, offset in [
        ("input", 0, 0),
        ("input", 1, 99_950),
        ("input", 2, 2**33),
        ("Input", 0, 5),
    ]:
        for _ in range(150):
            offset += rng.choice([1] * 20 + [2, 250_000])
            value = rng.choice(
                [
                    None,
                    b"",
                    b"\xff\xfe",
                    _random_csv_line(rng, True).encode(),
                    rng.choice(payloads).encode(),
                ]
            )
            key = rng.choice(
                [
                    None,
                    None,
                    None,
                    b"",
                    b"a",
                    b"A",
                    b"\xff",
                    b"\xfe",
                    b"\xed\xa0\x80",
                    "é".encode(),
                ]
            )
            sent_at = DST_GAP_HOUR + timedelta(
                minutes=rng.choice([0, 15, 29, 60, -20_000])
            )
            rows.append((topic, partition, offset, sent_at, key, value))
    rows += [
        ("input", 3, offset, DST_GAP_HOUR, b"j", payload.encode())
        for offset, payload in enumerate(payloads)
    ]
    return rng.sample(rows, len(rows))


def offset_commits(rng: random.Random) -> list[tuple]:
    return [
        (
            commit_id,
            rng.choice(["key_counter", "Key_counter", "other"]),
            rng.choice(["input", "input", "Input", "gone"]),
            rng.choice([0, 1, 2, 7]),
            rng.choice([-1, 0, 9, 99_960, 100_000, 350_010, 2**33 + 12, 2**40]),
            DST_GAP_HOUR + timedelta(hours=rng.randrange(2)),
        )
        for commit_id in range(120)
    ]


def air_documents(rng: random.Random) -> list[tuple]:
    def inject_missing_values(fields: dict) -> dict | None:
        sampled = {
            name: None if rng.random() < 0.1 else value
            for name, value in fields.items()
            if rng.random() < 0.9
        }
        return None if rng.random() < 0.05 else sampled

    def make_measurement() -> dict | None:
        return inject_missing_values(
            {
                "parameter": "pm25",
                "value": rng.choice([-99, 0, 19, 0.1, 1e-7, 123456.789012]),
                "Value": 1,
                "lastUpdated": "2025-03-09T02:30:00.250Z",
                "unit": "µg/m³",
                "sourceName": 'a "source"',
                "averagingPeriod": inject_missing_values(
                    {"value": 0.25, "unit": "hours"}
                ),
            }
        )

    def make_report() -> dict | None:
        return inject_missing_values(
            {
                "location": " 河道",
                "city": "",
                "country": "XX",
                "distance": rng.random() * 1e7,
                "coordinates": inject_missing_values(
                    {"latitude": -12.5, "longitude": 180}
                ),
                "measurements": [make_measurement() for _ in range(rng.randrange(4))],
            }
        )

    valid = [
        json.dumps({"meta": {}, "results": [make_report() for _ in range(n)]}, indent=2)
        for n in range(12)
    ]
    invalid = [
        "",
        " ",
        "<html>",
        "null",
        "[]",
        "{}",
        valid[3][:-9],
        valid[3] + "}",
        f"[{valid[3]}]",
    ]
    bad_results = [
        '{"results": null}',
        '{"results": {}}',
        '{"results": "[]"}',
        '{"Results": []}',
    ]
    duplicate_keys = [valid[5].replace('"meta": {}', '"meta": {}, "meta": 1')]
    return [
        (doc_id, DST_GAP_HOUR, body)
        for doc_id, body in enumerate(valid + invalid + bad_results + duplicate_keys)
    ]


def air_reports(rng: random.Random) -> list[dict]:
    def make_measurement() -> dict | None:
        updated = (
            DST_GAP_HOUR
            + timedelta(hours=rng.randrange(-30, 30))
            + rng.choice([0, 0, 0, 1]) * MICROSECOND
        )
        fields = {
            "pollutant": rng.choice(
                [None, "pm25", "pm25", "pm25", "pm10", "pm10", "no2"]
            ),
            "reading": rng.choice(
                [None, math.nan, math.inf, -99.0, 0.0, 25.0, 25.5, 30.0, 40.0, 80.0]
            ),
            "last_updated": None if rng.random() < 0.05 else updated,
            "unit": rng.choice([None, "ppm", *["µg/m³"] * 6]),
        }
        return None if rng.random() < 0.05 else fields

    invalid_coords = [None, (None, 0.0), (91.0, 0.0), (math.nan, 0.0)]
    coord_choices = [
        *invalid_coords,
        (10.0, 179.99),
        (10.0, -179.99),
        (90.0, 0.0),
        (89.95, 120.0),
    ]
    rows = []
    for report_id in range(400):
        coords = rng.choice(coord_choices)
        rows.append(
            {
                "report_id": report_id,
                "fetched_at": DST_GAP_HOUR
                + timedelta(hours=rng.choice([30, 30, 50, 53, 190])),
                "location_name": rng.choice([None, "Mill", " Mill", "Mill", "Park"]),
                "city": rng.choice([None, "Å", "B", "B"]),
                "country": rng.choice([None, *["XX"] * 9]),
                "measurements": rng.choice(
                    [None, [], *[[make_measurement() for _ in range(5)]] * 8]
                ),
                "coordinates": coords and dict(zip(("latitude", "longitude"), coords)),
            }
        )
    return rows


def listener_events(rng: random.Random) -> list[tuple]:
    def make_payload() -> str | None:
        fields = {
            "name": rng.choice([None, "sum"]),
            "exception": rng.choice([None, None, None, "", "boom"]),
            "batchId": rng.choice([None, 0, 1, 2, 3]),
            "numInputRows": rng.choice([None, 0, 7, 2**40]),
            "durationMs": rng.choice(
                [None, {}, {"triggerExecution": 0}, {"triggerExecution": 30}]
            ),
            "stateOperators": rng.choice(
                [None, [], [{"numRowsTotal": 4}, {}, None, {"numRowsTotal": 5}]]
            ),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.9}
        )
        return rng.choice(
            [None, "[]", text[:-1], '{"note":1,"note":2,' + text[1:], *[text] * 8]
        )

    rows = [
        (
            event_id,
            DST_GAP_HOUR
            + timedelta(
                seconds=rng.choice([0, 0.5, 1800, 90_000, 200_000, 400_000.25])
            ),
            rng.choice(["started", "terminated", "Progress", *["progress"] * 5]),
            rng.choice(["q1", "q2"]),
            rng.choice(["a", "B", "é", f"r{rng.randrange(30)}"]),
            make_payload(),
        )
        for event_id in range(300)
    ]
    return rows + rows[:30]


def generate_file_blocks(rng: random.Random) -> list[tuple]:
    bom = "\ufeff".encode()
    tokens = [
        b"a,b",
        b'"',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\x00",
        b"\xff",
        b" ",
        b"\t",
        "é\u2028".encode(),
        bom,
    ]
    files = [
        b"",
        bom,
        bom * 2,
        b"\n",
        b"\r",
        bom + b"a\r",
        bom + b"a\r\n",
        b"a\r\r\n",
        b"x," * 25_000,
    ]
    files += [b"".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(30)]
    rows = [
        (
            file_id,
            2 * index,
            DST_GAP_HOUR + rng.randrange(3) * MICROSECOND,
            content[start : start + block_size],
        )
        for file_id, content in enumerate(files, -2)
        for block_size in [2 + len(content) // 20]
        for index, start in enumerate(range(0, len(content) or 1, block_size), 1)
    ]
    return rng.sample(rows, len(rows))


def generate_order_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def or_null(*values: object) -> object:
        return rng.choice([None, *values])

    lines = [
        (
            or_null(*range(14)),
            or_null(*range(7)),
            or_null(1, 2),
            or_null(0.0, 2.5),
            or_null(DST_GAP_HOUR),
        )
        for _ in range(200)
    ]
    return {
        "lineitem": lines + lines[:10],
        "orders": [
            (key, or_null(*range(8)), or_null(DST_GAP_HOUR)) for key in range(12)
        ],
        "customer": [(key, or_null(*range(4))) for key in range(7)],
        "nation": [(0, "Here"), (1, None), (2, "There")],
        "part": [(key, or_null("mug", ""), or_null(1.5)) for key in range(5)],
    }


def write_archive(folder: Path, seed: int = 7) -> str:
    """Write a synthetic table for each archived feed, each as a directory of three Parquet files."""
    rng = random.Random(seed)
    tokens = [
        "a",
        "A",
        "é",
        "é",
        "\U0001f600",
        "～",
        " ",
        " ",
        " ",
        "\t",
        " ",
        "\r",
        "\ufeff",
    ]
    tables = {
        "invoice_lines": invoice_lines(rng),
        "invoice_csv": generate_numbered_lines(rng, with_id=True),
        "invoice_csv_short": generate_numbered_lines(rng, with_id=False),
        "text_lines": text_lines(rng, tokens),
        "keyed_lines": text_lines(
            rng, ["a", "A", "é", " ", ":", ":", "\r", "\n", "\ufeff"]
        ),
        "documents": list(
            enumerate([None, *_random_texts(rng, [*tokens, "\n", "\n"], 200)])
        ),
        "topic_messages": topic_messages(rng),
        "offset_commits": offset_commits(rng),
        "listener_events": listener_events(rng),
        "air_documents": air_documents(rng),
        "air_reports": air_reports(rng),
        "csv_file_blocks": generate_file_blocks(rng),
        **generate_order_tables(rng),
    }
    for name, schema in ARCHIVE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            write_parquet_file(
                str(folder / f"{name}.parquet"), schema, tables[name][part::3]
            )
    return str(folder)
