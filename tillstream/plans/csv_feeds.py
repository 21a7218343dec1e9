"""The CSV jobs, run over archived lines replayed as input files."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.jobs import csv_feeds as jobs
from tillstream.jobs.base import StreamingJob
from tillstream.plans.replay import (
    MIDPOINT_DATE,
    Replay,
    single_wave,
    waves_by_midpoint,
)
from tillstream.plans.shared_sql import (
    PARSED_INVOICE_CSV_SQL,
    PARSED_INVOICE_CSV_SHORT_SQL,
    sliding_windows_sql,
)
from tillstream.sources.files import ARRIVAL_FOLDER


def _run_csv_job(
    spark: SparkSession,
    sf_dir: str,
    table: str,
    job_class: type[StreamingJob],
    **job_options: str,
) -> DataFrame:
    replay = Replay(spark, sf_dir, table)
    return replay.feed(
        job_class, replay.text_inbox(waves_by_midpoint()), **job_options
    ).result()


def uk_invoice_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line whose country is exactly ``United Kingdom``."""
    return _run_csv_job(spark, sf_dir, "invoice_csv", jobs.CountryInvoiceLines)


UK_INVOICE_LINES_SQL = f"""
SELECT id, invoice_no, stock_code, description, quantity, invoice_time AS invoice_date, unit_price,
       customer_id, country, invoice_timestamp
FROM {PARSED_INVOICE_CSV_SQL} WHERE country = 'United Kingdom'
"""


def france_order_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invoice, product and quantity of lines from France with more than one unit."""
    return _run_csv_job(spark, sf_dir, "invoice_csv", jobs.OrderDetails)


FRANCE_ORDER_DETAILS_SQL = f"""
SELECT invoice_no, stock_code, description, quantity FROM {PARSED_INVOICE_CSV_SQL} WHERE country = 'France' AND quantity > 1
"""


def country_line_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines per country. Header rows are treated as data and counted under ``Country``."""
    return _run_csv_job(spark, sf_dir, "invoice_csv", jobs.CountryLineCounts)


COUNTRY_LINE_COUNTS_SQL = (
    f"SELECT country, count(*) AS line_count FROM {PARSED_INVOICE_CSV_SQL} GROUP BY ALL"
)


def invoice_quantity_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum quantity per invoice. Headers and credit notes are grouped under a null invoice number."""
    return _run_csv_job(spark, sf_dir, "invoice_csv", jobs.InvoiceQuantityTotals)


INVOICE_QUANTITY_TOTALS_SQL = f"""
SELECT invoice_no, sum(quantity)::BIGINT AS total_quantity FROM {PARSED_INVOICE_CSV_SQL} GROUP BY ALL
"""


def bulk_price_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean unit price per invoice date and country for lines with more than ten units."""
    return _run_csv_job(spark, sf_dir, "invoice_csv", jobs.BulkPriceAverages)


BULK_PRICE_AVERAGES_SQL = f"""
SELECT invoice_date, country, avg(unit_price) AS avg_unit_price FROM {PARSED_INVOICE_CSV_SQL} WHERE quantity > 10 GROUP BY ALL
"""


def bulk_price_averages_drain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute bulk price averages in three scheduled runs: one per half of the files, then one with no new input."""
    replay = Replay(spark, sf_dir, "invoice_csv")
    with replay.text_inbox(waves_by_midpoint()) as inbox:
        job = replay.job(jobs.ScheduledBulkPriceAverages, inbox.path)
        for wave in (0, 1):
            inbox.land(wave)
            job.drain()
        return job.drain().result()


BULK_PRICE_AVERAGES_DRAIN_SQL = BULK_PRICE_AVERAGES_SQL


def concurrent_retail_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sum, average and count queries concurrently and union their results."""
    return _run_csv_job(spark, sf_dir, "invoice_csv", jobs.ConcurrentRetailAggregates)


CONCURRENT_RETAIL_AGGREGATES_SQL = f"""
SELECT query_name, invoice_no, invoice_date, country, total_quantity, avg_unit_price, line_count
FROM (SELECT 'sum' AS query_name, * FROM ({INVOICE_QUANTITY_TOTALS_SQL})
      UNION ALL BY NAME SELECT 'average' AS query_name, * FROM ({BULK_PRICE_AVERAGES_SQL})
      UNION ALL BY NAME SELECT 'count' AS query_name, * FROM ({COUNTRY_LINE_COUNTS_SQL}))
"""


def country_counts_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the job halfway, resume it, and return each country's checkpointed and final counts."""
    replay = Replay(spark, sf_dir, "invoice_csv")
    with replay.text_inbox(waves_by_midpoint()) as inbox:
        inbox.land(0)
        stopped_job = replay.job(jobs.CountryLineCounts, inbox.path).drain()
        inbox.land(1)
        resume_paths = {
            "target": stopped_job.target,
            "checkpoint": stopped_job.checkpoint,
        }
        return (
            replay.job(jobs.ResumeCountryLineCounts, inbox.path, **resume_paths)
            .drain()
            .result()
        )


COUNTRY_COUNTS_RESUME_SQL = f"""
SELECT country, count(*) FILTER (arrived_at < '{MIDPOINT_DATE}') AS count_at_stop, count(*) AS line_count
FROM {PARSED_INVOICE_CSV_SQL} GROUP BY ALL
"""


def hourly_country_price_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum unit prices per country in hourly tumbling windows, including late data."""
    return _run_csv_job(spark, sf_dir, "invoice_csv", jobs.HourlyPriceSums)


HOURLY_COUNTRY_PRICE_SUMS_SQL = f"""
SELECT window_start, window_end, country, sum(unit_price) AS price_sum
FROM {sliding_windows_sql(PARSED_INVOICE_CSV_SQL, "invoice_timestamp", 60, 1)} GROUP BY ALL
"""


def sliding_price_sums_drain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum prices per country in one-hour windows sliding by 15 minutes, processing the backlog in one run."""
    replay = Replay(spark, sf_dir, "invoice_csv_short")
    with replay.text_inbox(single_wave()) as inbox:
        return replay.job(jobs.SlidingPriceSums, inbox.land(0)).drain().result()


SLIDING_PRICE_SUMS_DRAIN_SQL = f"""
SELECT window_start, window_end, country, sum(unit_price) AS price_sum
FROM {sliding_windows_sql(PARSED_INVOICE_CSV_SHORT_SQL, "invoice_timestamp", 15, 4)} GROUP BY ALL
"""


def spain_sliding_price_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum prices for Spain in one-hour windows sliding by 15 minutes."""
    return _run_csv_job(
        spark, sf_dir, "invoice_csv_short", jobs.SlidingPriceSums, country="Spain"
    )


SPAIN_SLIDING_PRICE_SUMS_SQL = (
    f"SELECT * FROM ({SLIDING_PRICE_SUMS_DRAIN_SQL}) WHERE country = 'Spain'"
)


def arrival_window_prices_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write mean prices for closed 10-second arrival windows to JSON and read them back.

    The input is partitioned into one directory per window and processed in several micro-batches.
    The last window is still open, so it is not emitted.
    """
    replay = Replay(spark, sf_dir, "invoice_csv")
    window_duration = 10 * clock.SECOND
    partition_col = (
        clock.period_no(F.col("arrived_at"), window_duration) * window_duration
    ).alias(ARRIVAL_FOLDER)
    with replay.inbox_of(
        replay.rows.select("raw_line", single_wave(), partition_col),
        "text",
        [ARRIVAL_FOLDER],
    ) as inbox:
        return (
            replay.job(jobs.ArrivalWindowPrices, inbox.land(0), min_batches=2)
            .drain()
            .result()
        )


ARRIVAL_WINDOW_PRICES_TO_JSON_SQL = f"""
SELECT window_start, window_end, invoice_date, avg(unit_price) AS avg_unit_price
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start,
             window_start + INTERVAL 10 SECOND AS window_end, max(arrived_at) OVER () AS watermark
      FROM {PARSED_INVOICE_CSV_SQL})
WHERE window_end <= watermark GROUP BY ALL
"""


def wall_clock_window_prices(
    spark: SparkSession, sf_dir: str, seconds: int = 10
) -> DataFrame:
    """Compute mean prices per invoice date and processing-time window, blocking until the last window closes."""
    replay = Replay(spark, sf_dir, "invoice_csv")
    with replay.text_inbox(single_wave()) as inbox:
        job = replay.job(
            jobs.WallClockWindowPrices, inbox.land(0), window=f"{seconds} seconds"
        ).drain()
        time.sleep(seconds - time.time() % seconds)
        return job.drain().result()
