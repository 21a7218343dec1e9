"""Profile the fields and types of JSON documents with no known schema.

Spark's built-in functions can only traverse to a depth fixed in the query plan, so tasks traverse the documents
in Python. They emit one row per field for each batch of documents, rather than one per value.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.operators.aggregates import aggregate
from tillstream.shipping import ship_package

FIELD_KEYS = ["feed", "member_path", "json_type"]

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_STATS_SCHEMA = "feed string, member_path string, json_type string, n_values long, n_documents long, first long, last long"


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)


def _parse_json(body: bytes) -> object:
    """Parse UTF-8 JSON, returning None if malformed. Raise if a complete document is nested too deeply to parse."""
    try:
        return _DECODER.decode(body.decode())
    except ValueError:
        return None
    except RecursionError:
        char_counts = Counter(re.sub(r'"(?:[^"\\]++|\\.)*+"?', "", body.decode()))
        if (char_counts["["], char_counts["{"]) == (char_counts["]"], char_counts["}"]):
            raise
        return None


def _count_fields(body: bytes) -> Counter:
    """Count the values in a JSON object by path and type. Return an empty counter for any other input."""
    field_counts = Counter()
    document = _parse_json(body)
    stack = [("$", document)] if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        field_counts[path, _TYPE_NAMES[type(value)]] += 1
        if isinstance(value, dict):
            stack += ((f"{path}.{name}", child) for name, child in value.items())
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
    return field_counts


def _aggregate_field_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        field_stats = {}
        for feed, seen_at, body in zip(
            batch["feed"].to_pylist(), batch["time"].to_pylist(), batch["body"]
        ):
            for (path, json_type), count in _count_fields(body.as_py()).items():
                # Field names may contain unpaired surrogates, which cannot be encoded as UTF-8.
                field_key = feed, path.encode(errors="replace").decode(), json_type
                value_count, document_count, first_seen, last_seen = field_stats.get(
                    field_key, (0, 0, seen_at, seen_at)
                )
                field_stats[field_key] = (
                    value_count + count,
                    document_count + 1,
                    min(first_seen, seen_at),
                    max(last_seen, seen_at),
                )
        if field_stats:
            columns = [*zip(*field_stats), *zip(*field_stats.values())]
            yield pa.record_batch(
                columns, [*FIELD_KEYS, "n_values", "n_documents", "first", "last"]
            )


def profile_json_fields(documents: DataFrame) -> DataFrame:
    """Compute value and document counts and first and last seen times per ``feed``, ``member_path`` and ``json_type``.

    ``documents`` has ``feed``, ``body`` and ``seen_at`` columns and may be a streaming DataFrame. The root
    path is ``$``; object fields append ``.name`` and array elements append ``[]``. For duplicate keys, the
    last value is used. Bodies that are not valid UTF-8 JSON objects are skipped.
    """
    ship_package(documents.sparkSession)
    objects = documents.where(F.col("body").cast("string").rlike(r"\A\s*\{"))
    timestamped_objects = objects.select(
        "feed",
        clock.to_micros(F.col("seen_at")).alias("time"),
        F.col("body").cast("binary"),
    )
    return aggregate(
        timestamped_objects.mapInArrow(_aggregate_field_stats, _FIELD_STATS_SCHEMA),
        FIELD_KEYS,
        value_count=F.sum("n_values"),
        document_count=F.sum("n_documents"),
        first_seen=clock.from_micros(F.min("first")),
        last_seen=clock.from_micros(F.max("last")),
    )
