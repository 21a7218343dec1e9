"""Tests for model outputs: exact values of deterministic columns, holdout accuracy and absence of data leakage."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.made_up import create_df
from tillstream.jobs.customers import assign_segments, learn_segments
from tillstream.models.fine_particles import FineParticleModel, average_pollutant_levels
from tillstream.models.forecast import forecast_week
from tillstream.plans import air, customers, products
from tillstream.schemas import AIR_REPORTS_SCHEMA, INVOICE_LINES_SCHEMA
from tillstream.sources.archive import read_table


def test_segments_are_compact_and_match_nearest_centroid(spark, archive):
    segmented_df = customers.customer_segments(spark, archive)

    profiles_sql = """
        SELECT customer_id, count(*), avg(quantity), sum(quantity * unit_price) FROM invoice_lines
        WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price) GROUP BY ALL"""
    assert_rows_equal(
        segmented_df.drop("segment"), fetch_sql_rows(archive, profiles_sql)
    )

    rows = np.array(segmented_df.collect())
    log_features = np.log(rows[:, 1:4])
    labels = rows[:, 4].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()


def test_saved_model_reproduces_segments_and_is_not_overwritten(
    spark, odd_archive, tmp_path
):
    lines_df = read_table(spark, odd_archive, "invoice_lines")
    model_path = str(tmp_path / "segments.json")
    expected = learn_segments(lines_df, model_path).where("customer_id < 5").collect()

    assert_rows_equal(
        assign_segments(lines_df.where("customer_id < 5"), model_path), expected
    )
    with pytest.raises(FileExistsError):
        learn_segments(lines_df.limit(1), model_path)


@pytest.mark.parametrize("prices", [[], [1.0], [0.1] * 3, [1.0, 1.0, 5.0]])
def test_identical_customers_share_a_segment_in_small_datasets(spark, tmp_path, prices):
    lines = [
        {"customer_id": index, "quantity": 3, "unit_price": price}
        for index, price in enumerate(prices)
    ]
    segmented_df = learn_segments(
        create_df(spark, INVOICE_LINES_SCHEMA, lines), str(tmp_path / "segments.json")
    )

    assert segmented_df.where("segment BETWEEN 0 AND 3").count() == len(prices)
    assert segmented_df.select("segment").distinct().count() == len(set(prices))


def test_forecast_covers_every_hour_for_every_known_country(spark, archive):
    forecast_df = products.hourly_invoice_forecast(spark, archive)

    expected_sql = """
        WITH volumes AS (
            SELECT country, date_trunc('hour', invoice_timestamp) AS hour, count(DISTINCT invoice_no) AS n
            FROM invoice_lines WHERE country IS NOT NULL AND invoice_no IS NOT NULL GROUP BY ALL),
        known AS (
            SELECT country, coalesce(sum(n) FILTER (hour >= '2025-02-03'), 0) / 1176 AS baseline
            FROM volumes WHERE hour < '2025-03-24' GROUP BY ALL)
        SELECT country, hour, coalesce(n, 0), baseline
        FROM (SELECT *, TIMESTAMP '2025-03-24' + to_hours(unnest(range(168))) AS hour FROM known)
        LEFT JOIN volumes USING (country, hour)"""
    assert_rows_equal(
        forecast_df.drop("forecast_invoices"), fetch_sql_rows(archive, expected_sql)
    )
    assert all(0 <= row.forecast_invoices < math.inf for row in forecast_df.collect())


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_archive):
    forecast_df = products.hourly_invoice_forecast(spark, sample_archive)
    actual, baseline, predicted = np.array([row[2:] for row in forecast_df.collect()]).T
    assert ((predicted - actual) ** 2).sum() <= 0.8 * ((baseline - actual) ** 2).sum()

    train_df = read_table(spark, sample_archive, "invoice_lines").where(
        "invoice_timestamp < TIMESTAMP_NTZ '2025-03-24'"
    )
    train_only_forecast_df = forecast_week(train_df, datetime(2025, 3, 24))
    assert_rows_equal(
        train_only_forecast_df.drop("actual_invoices"),
        forecast_df.drop("actual_invoices").collect(),
    )


def test_forecast_uses_history_before_baseline_window(spark):
    sale = {
        "country": "Spain",
        "invoice_no": 1,
        "invoice_timestamp": datetime(2024, 12, 2),
    }
    lines_df = create_df(spark, INVOICE_LINES_SCHEMA, [sale])

    nonzero_forecast_df = forecast_week(lines_df, datetime(2025, 3, 24)).where(
        "forecast_invoices > 0"
    )

    assert_rows_equal(
        nonzero_forecast_df, [("Spain", datetime(2025, 3, 24), 0, 0.0, 1.0)]
    )


def test_every_streamed_report_with_pm10_gets_an_estimate(spark, archive):
    estimates_df = air.air_pm25_estimates(spark, archive)

    levels_sql = """
        SELECT report_id, avg(m.reading) FILTER (m.pollutant = 'pm10') AS pm10,
               avg(m.reading) FILTER (m.pollutant = 'pm25')
        FROM (SELECT report_id, unnest(measurements) AS m FROM air_reports WHERE fetched_at >= '2025-03-17')
        WHERE m.unit = 'µg/m³' AND isfinite(m.reading) AND m.reading >= 0 GROUP BY ALL HAVING pm10 IS NOT NULL"""
    assert_rows_equal(
        estimates_df.drop("pm25_estimate"), fetch_sql_rows(archive, levels_sql)
    )
    assert all(0 <= row.pm25_estimate < math.inf for row in estimates_df.collect())


@pytest.mark.parametrize("factor", [1, 10_000])
def test_fine_particle_model_beats_training_mean_without_target_leakage(
    spark, sample_archive, factor
):
    scaled_measurements = F.transform(
        "measurements", lambda m: m.withField("reading", m.reading * factor)
    )
    df = read_table(spark, sample_archive, "air_reports").withColumn(
        "measurements", scaled_measurements
    )
    is_train = F.expr("fetched_at < TIMESTAMP_NTZ '2025-03-17'")
    train_df = average_pollutant_levels(df.where(is_train))
    test_df = average_pollutant_levels(df.where(~is_train))
    model = FineParticleModel.fit(train_df)

    measured, estimated = np.array(
        model.score(test_df).dropna().select("pm25_level", "pm25_estimate").collect()
    ).T
    (train_mean,) = train_df.select(F.avg("pm25_level")).first()
    assert np.linalg.norm(estimated - measured) <= 0.85 * np.linalg.norm(
        train_mean - measured
    )
    unlabeled_scores_df = model.score(test_df.withColumn("pm25_level", F.lit(None)))
    assert_rows_equal(
        unlabeled_scores_df.drop("pm25_level"),
        model.score(test_df).drop("pm25_level").collect(),
    )


@pytest.mark.parametrize(
    "pairs",
    [[], [(20.0, 10.0)], [(20.0, 10.0), (20.0, 14.0)], [(1e308, 1e308), (1.0, 0.0)]],
)
def test_fine_particle_model_handles_minimal_training_data(spark, pairs):
    def make_report(**levels):
        readings = [
            {"pollutant": name, "reading": level, "unit": "µg/m³"}
            for name, level in levels.items()
        ]
        return {"report_id": 1, "measurements": readings}

    train_df = create_df(
        spark,
        AIR_REPORTS_SCHEMA,
        [make_report(pm10=pm10, pm25=pm25) for pm10, pm25 in pairs],
    )
    model = FineParticleModel.fit(average_pollutant_levels(train_df))

    (scored,) = model.score(
        average_pollutant_levels(
            create_df(spark, AIR_REPORTS_SCHEMA, [make_report(pm10=30.0, co=1e308)])
        )
    ).collect()
    assert 0 <= scored.pm25_estimate < math.inf
