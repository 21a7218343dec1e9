"""Serialize and parse topic records. Keys are raw bytes, and a null key is distinct from an empty key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import after_first, before_first
from tillstream.operators.aggregates import count_by, sum_by
from tillstream.operators.rows import parse_csv, with_json_object
from tillstream.operators.skew import join_lookup
from tillstream.schemas import INVOICE_LAYOUT


def decode_utf8(column: str) -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def value_size() -> Column:
    """Return the size of a record's value in bytes, or 0 if it is null."""
    return F.zeroifnull(F.octet_length("msg_value"))


def to_messages(
    lines: DataFrame, topic: str, key_separator: str | None = None
) -> DataFrame:
    """Replace ``raw_line`` with the topic, key and value columns of a record.

    With ``key_separator``, each line is split into key and value at the first occurrence, and lines without
    the separator are dropped. Otherwise, the whole line is the value and the key is null.
    """
    line = F.col("raw_line")
    key, value = F.lit(None), line
    if key_separator:
        lines = lines.where(line.contains(key_separator))
        key = before_first(line, key_separator)
        value = after_first(line, key_separator)
    record = {
        "topic": F.lit(topic),
        "msg_key": key.cast("binary"),
        "msg_value": value.cast("binary"),
    }
    return lines.withColumns(record).drop("raw_line")


def decode(records: DataFrame) -> DataFrame:
    """Decode keys and values to text, flagging records as ``undecodable`` if either is invalid UTF-8."""
    key_text = decode_utf8("msg_key")
    value_text = decode_utf8("msg_value")
    is_invalid_key = F.col("msg_key").isNotNull() & key_text.isNull()
    is_invalid_value = F.col("msg_value").isNotNull() & value_text.isNull()
    return records.select(
        "partition_no",
        "msg_offset",
        key_text.alias("key_text"),
        value_text.alias("value_text"),
        (is_invalid_key | is_invalid_value).alias("undecodable"),
    )


def count_messages_by_key(records: DataFrame) -> DataFrame:
    return count_by(records, ["msg_key"], "message_count")


def parse_invoice_lines(records: DataFrame) -> DataFrame:
    """Parse unkeyed records into typed invoice lines. Lines without a quantity, such as headers, are dropped."""
    lines = parse_csv(
        records.where("msg_key IS NULL"), decode_utf8("msg_value"), INVOICE_LAYOUT
    )
    return lines.where("quantity IS NOT NULL")


def parse_word_numbers(records: DataFrame) -> DataFrame:
    """The ``word`` and ``number`` of values like ``{"word": "tea", "value": "7"}``.

    Values that are no JSON object with a string ``word`` are dropped. ``number`` is null unless
    ``value`` is a number or string of one to nine digits, with or without a minus.
    """
    parsed = with_json_object(
        records, "message", decode_utf8("msg_value"), "word variant, value variant"
    )
    value_text = F.col("message.value").cast("string")
    is_number = F.schema_of_variant("message.value").isin(
        "STRING", "BIGINT"
    ) & value_text.rlike(r"\A-?\d{1,9}\z")
    return parsed.where(F.schema_of_variant("message.word") == "STRING").select(
        F.col("message.word").cast("string").alias("word"),
        F.when(is_number, value_text.cast("bigint")).alias("number"),
    )


def with_window_share(rates: DataFrame) -> DataFrame:
    """Add each key's share of the messages in its window."""
    totals = sum_by(rates, ["window_start"], "message_count", "window_total")
    share = F.col("message_count") / F.col("window_total")
    return join_lookup(rates, totals, ["window_start"]).select(
        *rates.columns, share.alias("window_share")
    )
