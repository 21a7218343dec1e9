"""Metrics over nested air-quality station reports, where the same reading is repeated in every poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.functions.numbers import is_non_negative
from tillstream.operators.aggregates import aggregate, latest_by
from tillstream.operators.proximity import cluster_by_proximity
from tillstream.operators.sessions import merge_session_slots, aggregate_session_slots
from tillstream.operators.skew import with_preceding_aggregates
from tillstream.operators.windows import window_agg
from tillstream.storage import materialize_to_parquet

STATION_KEYS = ["country", "city", "location_name"]
SENSOR_KEYS = [*STATION_KEYS, "pollutant", "unit"]
MICROGRAMS = "µg/m³"

# When a reading is reported more than once, the last report in this order has the corrected value.
_POLL_ORDER = ["fetched_at", "report_id", "position"]


def extract_valid_measurements(reports: DataFrame) -> DataFrame:
    """Return one row per measurement with non-null sensor keys and timestamp and a finite, non-negative reading."""
    return (
        reports.select("*", F.posexplode("measurements").alias("position", "m"))
        .select(
            *STATION_KEYS,
            *_POLL_ORDER,
            "m.pollutant",
            "m.unit",
            "m.last_updated",
            "m.reading"
        )
        .dropna(subset=[*SENSOR_KEYS, "last_updated"])
        .where(is_non_negative(F.col("reading")))
    )


def deduplicate_readings(reports: DataFrame) -> DataFrame:
    """Keep the most recently polled ``reading`` for each sensor and ``last_updated``."""
    readings = latest_by(
        extract_valid_measurements(reports),
        [*SENSOR_KEYS, "last_updated"],
        _POLL_ORDER,
        ["reading"],
    )
    return readings.drop(*_POLL_ORDER)


def get_latest_readings(reports: DataFrame, stale_hours: int = 24) -> DataFrame:
    """Return each sensor's latest reading, flagged ``stale`` if it was over ``stale_hours`` old at the last fetch."""
    latest = latest_by(
        extract_valid_measurements(reports),
        SENSOR_KEYS,
        ["last_updated", *_POLL_ORDER],
        ["reading"],
        last_fetched=F.max("fetched_at"),
    )
    age = clock.to_micros(F.col("last_fetched")) - clock.to_micros(
        F.col("last_updated")
    )
    return latest.drop(*_POLL_ORDER).withColumn("stale", age > stale_hours * clock.HOUR)


def daily_city_averages(reports: DataFrame) -> DataFrame:
    """Compute the mean and maximum reading per city, pollutant, unit and day. Units are never mixed."""
    return aggregate(
        deduplicate_readings(reports),
        [
            "country",
            "city",
            "pollutant",
            "unit",
            F.col("last_updated").cast("date").alias("reading_date"),
        ],
        reading_count=F.count("*"),
        station_count=F.count_distinct("location_name"),
        avg_reading=F.avg("reading"),
        max_reading=F.max("reading"),
    )


def sliding_sensor_means(
    reports: DataFrame, size: str = "8 hours", slide: str = "1 hour"
) -> DataFrame:
    """Compute each sensor's mean reading over sliding windows. Missing hours are not imputed."""
    metrics = {"reading_count": F.count("*"), "avg_reading": F.avg("reading")}
    means = window_agg(
        deduplicate_readings(reports),
        "last_updated",
        size,
        SENSOR_KEYS,
        slide=slide,
        **metrics
    )
    return means.select(*SENSOR_KEYS, "window_start", "window_end", *metrics)


def pollution_episodes(
    reports: DataFrame,
    pollutant: str = "pm25",
    limit: float = 25.0,
    max_gap_hours: int = 3,
) -> DataFrame:
    """Find runs of two or more consecutive readings above ``limit`` at each station.

    A run ends at a reading at or below the limit, or at a gap longer than ``max_gap_hours``. High readings
    are grouped by the preceding low reading, and each group is sessionized into episodes.
    """
    pollutant_filter = (F.col("pollutant") == pollutant) & (F.col("unit") == MICROGRAMS)
    readings = materialize_to_parquet(
        deduplicate_readings(reports).where(pollutant_filter).drop("pollutant", "unit")
    )
    is_high = F.col("reading") > limit
    with_last_low = with_preceding_aggregates(
        readings,
        STATION_KEYS,
        order=["last_updated"],
        block=F.col("last_updated").cast("date"),
        maxima={"last_low": F.when(~is_high, F.col("last_updated"))},
    )
    session_keys = [*STATION_KEYS, "last_low"]
    gap = max_gap_hours * clock.HOUR
    slots = aggregate_session_slots(
        with_last_low.where(is_high),
        session_keys,
        "last_updated",
        gap,
        n=F.count("*"),
        peak=F.max("reading"),
    )
    episodes = merge_session_slots(
        slots, session_keys, gap, reading_count=F.sum("n"), peak_reading=F.max("peak")
    )
    return (
        episodes.where("reading_count >= 2")
        .drop("last_low")
        .withColumnsRenamed({"first_event": "started_at", "last_event": "ended_at"})
    )


def station_clusters(reports: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Cluster stations into monitoring areas by transitively linking those at most ``radius_km`` apart.

    Each station's location comes from its latest report with valid coordinates. ``cluster_id`` is the
    minimum ID among those reports in the cluster.
    """
    geolocated_reports = (
        reports.select(*STATION_KEYS, "fetched_at", "report_id", "coordinates.*")
        .dropna(subset=STATION_KEYS)
        .where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    )
    stations = latest_by(
        geolocated_reports,
        STATION_KEYS,
        ["fetched_at", "report_id"],
        ["latitude", "longitude"],
    )
    return cluster_by_proximity(stations, "report_id", radius_km).select(
        *STATION_KEYS, "cluster_id", "cluster_size"
    )
