"""Strict JSON object parsing that distinguishes malformed input from input exceeding Spark's parser limits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark rejects objects with duplicate keys unless this session setting is enabled, which keeps the last value.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Parser limits. The first is the maximum string length; input below it also fits within the variant size limit.
_MAX_CHARS = 20_000_000
_MAX_NAME_CHARS = 50_000
_MAX_NUMBER_CHARS = 1000
_MAX_DEPTH = 999

_OBJECT_START_PATTERN = r"\A\s*\{"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'


def _sentinel(text: Column) -> Column:
    """Return the text's MD5 hash as a sentinel that the text itself cannot feasibly contain."""
    return F.md5(text)


def _may_exceed_parser_limits(text: Column) -> Column:
    """Check whether the text has equal numbers of opening and closing brackets and exceeds a parser limit."""
    without_strings = F.regexp_replace(text, _STRING_PATTERN, "")
    brackets = F.regexp_extract_all(
        F.translate(without_strings, "{}", "[]"), F.lit(r"[\[\]]"), 0
    )

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket == "[", 1).otherwise(-1)
        return F.array(depth, F.greatest(acc[1], depth))

    keys = F.regexp_extract_all(
        text, F.lit(rf"({_STRING_PATTERN})\s*+:|{_STRING_PATTERN}"), 1
    )
    is_too_long = (
        (F.octet_length(text) > _MAX_CHARS)
        | F.exists(keys, lambda key: F.octet_length(key) > _MAX_NAME_CHARS)
        | without_strings.rlike(rf"(?<![\d.])\d[\d.eE+-]{{{_MAX_NUMBER_CHARS}}}")
    )
    return F.aggregate(
        brackets,
        F.lit([0, 0]),
        track_depth,
        lambda acc: (acc[0] == 0) & (is_too_long | (acc[1] > _MAX_DEPTH)),
    )


def parse_with_sentinel(text: Column) -> Column:
    """Parse the text as a variant for :func:`extract_json_object`.

    Spark stops parsing after the first value, so a sentinel is appended to detect trailing content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), _sentinel(text), F.lit('"]'))
    return F.when(text.rlike(_OBJECT_START_PATTERN), F.try_parse_json(wrapped))


def extract_json_object(parsed: Column, text: Column, fields_ddl: str) -> Column:
    """Return a struct with the fields in ``fields_ddl``, or null unless the text is exactly one well-formed object.

    Raises an error at query execution if the parser may have rejected the text only for its size or depth.
    """
    is_single_object = F.try_variant_get(parsed, "$[1]", "string") == _sentinel(text)
    may_exceed_limits = (
        parsed.isNull()
        & text.rlike(_OBJECT_START_PATTERN)
        & _may_exceed_parser_limits(text)
    )
    error_msg = F.concat(
        F.lit("a JSON text is too large or too deep for Spark's parser: "),
        F.left(text, F.lit(200)),
    )
    extracted = F.try_variant_get(parsed, "$[0]", f"struct<{fields_ddl}>")
    return F.when(is_single_object, extracted).when(
        may_exceed_limits, F.raise_error(error_msg)
    )
