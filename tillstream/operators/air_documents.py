"""Parse and validate raw JSON responses from an air-quality API, given as ``document_id`` and ``body`` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.operators.aggregates import alias_columns
from tillstream.operators.rows import with_json_object

RESPONSE_SCHEMA = """
    results array<struct<
        location string, city string, country string, distance double,
        coordinates struct<latitude double, longitude double>,
        measurements array<struct<
            parameter string, value double, lastUpdated string, unit string, sourceName string,
            averagingPeriod struct<value double, unit string>>>>>
"""

_VALIDATION_SCHEMA = """
    results array<struct<
        coordinates struct<latitude double, longitude double>, measurements array<struct<value double>>>>
"""


def flatten_measurements(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per raw measurement. Malformed documents produce no rows."""
    return (
        with_json_object(documents, "response", F.col("body"), RESPONSE_SCHEMA)
        .select(
            "document_id", F.posexplode("response.results").alias("entry_no", "entry")
        )
        .select("document_id", "entry_no", "entry.*")
        .select(
            "*", F.posexplode("measurements").alias("measurement_no", "measurement")
        )
        .select(
            "document_id",
            "entry_no",
            "measurement_no",
            F.col("location").alias("location_name"),
            "city",
            "country",
            "distance",
            "coordinates.latitude",
            "coordinates.longitude",
            F.col("measurement.parameter").alias("pollutant"),
            F.col("measurement.value").alias("reading"),
            clock.parse_iso(F.col("measurement.lastUpdated")).alias("last_updated"),
            "measurement.unit",
            F.col("measurement.sourceName").alias("source_name"),
            F.col("measurement.averagingPeriod.value").alias("period_amount"),
            F.col("measurement.averagingPeriod.unit").alias("period_unit"),
        )
    )


def _sum_over_entries(metric_fn: Callable[[Column], Column]) -> Column:
    """Sum ``metric_fn`` over the response's entries. Return null if the ``results`` array is missing."""
    return F.aggregate(
        "response.results",
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + F.zeroifnull(metric_fn(entry)),
    )


def _is_missing_coordinates(entry: Column) -> Column:
    return entry.coordinates.latitude.isNull() | entry.coordinates.longitude.isNull()


def _is_invalid_measurement(measurement: Column) -> Column:
    return measurement.value.isNull() | (measurement.value < 0)


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return each document's ``status`` (``ok``, ``no_results`` or ``malformed``) and data quality counts."""
    status = (
        F.when(F.col("response").isNull(), "malformed")
        .when(F.col("response.results").isNull(), "no_results")
        .otherwise("ok")
    )
    validation_cols = {
        "status": status,
        "entry_count": F.array_size("response.results").cast("bigint"),
        "unplaced_entries": _sum_over_entries(
            lambda entry: _is_missing_coordinates(entry).cast("int")
        ),
        "measurement_count": _sum_over_entries(
            lambda entry: F.array_size(entry.measurements)
        ),
        "unusable_readings": _sum_over_entries(
            lambda entry: F.array_size(
                F.filter(entry.measurements, _is_invalid_measurement)
            )
        ),
    }
    parsed_df = with_json_object(
        documents, "response", F.col("body"), _VALIDATION_SCHEMA
    )
    return parsed_df.select("document_id", "body", *alias_columns(validation_cols))
