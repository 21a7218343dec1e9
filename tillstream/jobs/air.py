"""Jobs for the air-quality feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.jobs.base import FromParquet, ToAppendTable, ToKeyedTable
from tillstream.models.fine_particles import FineParticleModel, average_pollutant_levels
from tillstream.operators import air_readings
from tillstream.operators.air_documents import flatten_measurements, validate_documents
from tillstream.schemas import AIR_REPORTS_SCHEMA
from tillstream.storage import checkpoint_dataframe, save_table


def load_measurements(documents: DataFrame, target: str) -> DataFrame:
    """Flatten JSON responses into a new table with one row per measurement."""
    return save_table(flatten_measurements(documents), target)


def check_documents(documents: DataFrame, quarantine: str) -> DataFrame:
    """Report each JSON response's validation status and copy those that are not ``ok`` to a new quarantine table."""
    is_invalid = F.col("status") != "ok"
    validated_df = checkpoint_dataframe(
        validate_documents(documents).withColumn(
            "body", F.when(is_invalid, F.col("body"))
        )
    )
    validated_df.where(is_invalid).select(
        "document_id", "status", "body"
    ).write.parquet(quarantine)
    return validated_df.drop("body")


class LatestAirReadings(FromParquet, ToKeyedTable):
    """Upsert the latest valid reading for each sensor and flag stuck sensors."""

    source_schema = AIR_REPORTS_SCHEMA
    keys = air_readings.SENSOR_KEYS

    def stream(self) -> DataFrame:
        return air_readings.get_latest_readings(self.read_source())


def _is_fetched_before(cutoff: str) -> Column:
    return F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz")


def learn_fine_particles(reports: DataFrame, model: str, before: str) -> None:
    """Train a PM2.5 model on reports fetched before the given timestamp and save it."""
    FineParticleModel.fit(
        average_pollutant_levels(reports.where(_is_fetched_before(before)))
    ).save(reports.sparkSession, model)


@dataclass(kw_only=True)
class FineParticleEstimates(FromParquet, ToAppendTable):
    """Predict PM2.5 with a saved ``model`` for each report with a PM10 level fetched at or after ``since``."""

    model: str
    since: str | None = None

    source_schema = AIR_REPORTS_SCHEMA

    def stream(self) -> DataFrame:
        reports = self.read_source()
        if self.since:
            reports = reports.where(~_is_fetched_before(self.since))
        return FineParticleModel.load(self.spark, self.model).score(
            average_pollutant_levels(reports)
        )
