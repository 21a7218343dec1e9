"""Row-level operators. All are shuffle-free and support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock, json_text
from tillstream.functions.csv_fields import get_field, split_line, cast_fields
from tillstream.schemas import CsvLayout


def filter_rows(rows: DataFrame, *predicates: Column | str) -> DataFrame:
    """Keep rows that satisfy every predicate. A null result is treated as false."""
    for predicate in predicates:
        rows = rows.where(predicate)
    return rows


def project(
    rows: DataFrame, keep: Sequence[str] = ("*",), drop: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep``, in order, excluding those in ``drop``."""
    return rows.select(*keep).drop(*drop)


def to_pairs(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Convert each row to a string ``pair_key`` and a double ``pair_value``. Non-numeric values become null."""
    return rows.select(
        F.col(key).cast("string").alias("pair_key"),
        F.col(value).try_cast("double").alias("pair_value"),
    )


def stamp_processing_time(
    rows: DataFrame, output_col: str = "processing_time"
) -> DataFrame:
    """Add the micro-batch timestamp in UTC. A replayed micro-batch keeps its original timestamp."""
    return rows.withColumn(output_col, clock.from_instant(F.current_timestamp()))


def with_column_evaluated_once(
    rows: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column, evaluated once. With a plain projection, each filter on it would recompute it."""
    return rows.withColumn(output_col, F.explode(F.array(value)))


def with_csv_fields(rows: DataFrame, line: Column, layout: CsvLayout) -> DataFrame:
    """Add one string column per field in ``layout``, plus the ``field_count`` of the CSV ``line``."""
    fields = {
        name: get_field(F.col("_fields"), index) for index, name in enumerate(layout)
    }
    split_rows = with_column_evaluated_once(rows, "_fields", split_line(line))
    return split_rows.withColumns(
        fields | {"field_count": F.array_size("_fields")}
    ).drop("_fields")


def parse_csv(
    rows: DataFrame, line: Column, layout: CsvLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return typed CSV fields followed by the ``keep`` columns. Empty, missing or uncastable fields become null."""
    return with_csv_fields(rows, line, layout).select(*cast_fields(layout), *keep)


def with_json_object(
    rows: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into a struct column with ``schema``; null unless it is a single well-formed JSON object.

    Missing or invalid fields are null, and field names are case-sensitive. Duplicate keys use the last
    value. Spark only supports this through a config option, which is enabled on the session as a side effect.
    """
    rows.sparkSession.conf.set(json_text.ALLOW_DUPLICATE_KEYS_CONF, "true")
    parsed = with_column_evaluated_once(
        rows, output_col, json_text.parse_with_sentinel(text)
    )
    return with_column_evaluated_once(
        parsed,
        output_col,
        json_text.extract_json_object(F.col(output_col), text, schema),
    )
