"""The air-quality jobs, run over the archived responses and station reports."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import air as jobs
from tillstream.operators import air_readings
from tillstream.plans.replay import Replay, drain_table
from tillstream.plans.shared_sql import json_object_sql, sliding_windows_sql
from tillstream.sources.archive import read_table
from tillstream.storage import create_scratch_dir

TRAINING_CUTOFF = "2025-03-17"

_RESPONSES = f"(SELECT document_id, {json_object_sql('body')} AS j FROM air_documents)"
_SENSOR_KEYS = "country, city, location_name, pollutant, unit"
_READINGS = f"""(
    SELECT * FROM (SELECT country, city, location_name, fetched_at, report_id, place, m.*
                   FROM (SELECT *, unnest(measurements) AS m, generate_subscripts(measurements, 1) AS place
                         FROM air_reports))
    WHERE isfinite(reading) AND reading >= 0 AND last_updated IS NOT NULL
      AND country || city || location_name || pollutant || unit IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {_SENSOR_KEYS}, last_updated ORDER BY fetched_at DESC, report_id DESC, place DESC) = 1)"""


def air_measurements_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the JSON responses into a table with one row per measurement and read it back."""
    return jobs.load_measurements(
        read_table(spark, sf_dir, "air_documents"),
        f"{create_scratch_dir(spark)}/measurements",
    )


AIR_MEASUREMENTS_FLATTEN_SQL = f"""
WITH entries AS (
    SELECT document_id, unnest(items) AS e, generate_subscripts(items, 1) - 1 AS entry_no
    FROM (SELECT document_id, j -> '$.results[*]' AS items FROM {_RESPONSES})),
measurements AS (
    SELECT document_id, entry_no, e, unnest(items) AS m, generate_subscripts(items, 1) - 1 AS measurement_no
    FROM (SELECT *, e -> '$.measurements[*]' AS items FROM entries))
SELECT document_id, entry_no::INT AS entry_no, measurement_no::INT AS measurement_no,
       e ->> 'location' AS location_name, e ->> 'city' AS city, e ->> 'country' AS country,
       (e ->> 'distance')::DOUBLE AS distance, (e ->> '$.coordinates.latitude')::DOUBLE AS latitude,
       (e ->> '$.coordinates.longitude')::DOUBLE AS longitude, m ->> 'parameter' AS pollutant,
       (m ->> 'value')::DOUBLE AS reading, (m ->> 'lastUpdated')::TIMESTAMP AS last_updated, m ->> 'unit' AS unit,
       m ->> 'sourceName' AS source_name, (m ->> '$.averagingPeriod.value')::DOUBLE AS period_amount,
       m ->> '$.averagingPeriod.unit' AS period_unit
FROM measurements
"""


def air_document_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each JSON response and return its status and counts of invalid entries and readings."""
    return jobs.check_documents(
        read_table(spark, sf_dir, "air_documents"),
        f"{create_scratch_dir(spark)}/quarantine",
    )


AIR_DOCUMENT_VALIDATION_SQL = f"""
SELECT document_id, status, len(entries) AS entry_count,
       len(list_filter(entries, lambda e: (e ->> '$.coordinates.latitude') IS NULL
                                       OR (e ->> '$.coordinates.longitude') IS NULL)) AS unplaced_entries,
       len(measurements) AS measurement_count,
       len(list_filter(measurements, lambda m: coalesce((m ->> 'value')::DOUBLE, -1) < 0)) AS unusable_readings
FROM (SELECT document_id,
             CASE WHEN j IS NULL THEN 'malformed' WHEN json_type(j, '$.results') = 'ARRAY' THEN 'ok'
                  ELSE 'no_results' END AS status,
             CASE WHEN status = 'ok' THEN json_extract(j, '$.results[*]') END AS entries,
             CASE WHEN status = 'ok' THEN json_extract(j, '$.results[*].measurements[*]') END AS measurements
      FROM {_RESPONSES})
"""


def air_latest_readings_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest reading for each sensor and flag stale sensors."""
    return drain_table(spark, sf_dir, "air_reports", jobs.LatestAirReadings)


AIR_LATEST_READINGS_UPSERT_SQL = f"""
SELECT {_SENSOR_KEYS}, max(r.last_updated) AS last_updated, arg_max(r.reading, r.last_updated) AS reading,
       max(fetched_at) AS last_fetched, max(fetched_at) > max(r.last_updated) + INTERVAL 24 HOUR AS stale
FROM {_READINGS} r GROUP BY {_SENSOR_KEYS}
"""


def air_daily_city_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily mean and maximum of deduplicated readings per city and pollutant."""
    return air_readings.daily_city_averages(read_table(spark, sf_dir, "air_reports"))


AIR_DAILY_CITY_AVERAGES_SQL = f"""
SELECT country, city, pollutant, unit, last_updated::DATE AS reading_date, count(*) AS reading_count,
       count(DISTINCT location_name) AS station_count, avg(reading) AS avg_reading, max(reading) AS max_reading
FROM {_READINGS} GROUP BY ALL
"""


def air_sliding_station_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each sensor's mean reading over eight-hour windows that slide hourly."""
    return air_readings.sliding_sensor_means(read_table(spark, sf_dir, "air_reports"))


AIR_SLIDING_STATION_MEANS_SQL = f"""
SELECT {_SENSOR_KEYS}, window_start, window_end, count(*) AS reading_count, avg(reading) AS avg_reading
FROM {sliding_windows_sql(_READINGS, "last_updated", 60, 8)} GROUP BY ALL
"""


def air_pollution_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each station's episodes of consecutive PM2.5 readings above 25 micrograms per cubic metre."""
    return air_readings.pollution_episodes(read_table(spark, sf_dir, "air_reports"))


AIR_POLLUTION_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, (lag(reading) OVER w > 25 AND last_updated <= lag(last_updated) OVER w + INTERVAL 3 HOUR) IS NOT TRUE
              AS starts
    FROM {_READINGS} WHERE pollutant = 'pm25' AND unit = 'µg/m³'
    WINDOW w AS (PARTITION BY {_SENSOR_KEYS} ORDER BY last_updated))
SELECT country, city, location_name, min(last_updated) AS started_at, max(last_updated) AS ended_at,
       count(*) AS reading_count, max(reading) AS peak_reading
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY {_SENSOR_KEYS} ORDER BY last_updated) AS episode_no FROM marked)
WHERE reading > 25 GROUP BY country, city, location_name, episode_no HAVING count(*) >= 2
"""


def air_station_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster stations into connected components, linking those at most 10 km apart."""
    return air_readings.station_clusters(read_table(spark, sf_dir, "air_reports"))


def air_pm25_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the last two weeks of reports and estimate PM2.5 with a model trained on the earlier weeks."""
    replay = Replay(spark, sf_dir, "air_reports")
    model_path = replay.folder("fine_particles.json")
    jobs.learn_fine_particles(replay.rows, model_path, before=TRAINING_CUTOFF)
    return replay.drain(
        jobs.FineParticleEstimates, model=model_path, since=TRAINING_CUTOFF
    ).result()
