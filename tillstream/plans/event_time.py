"""The event-time jobs and lateness reports, run over the archived invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import event_time as jobs
from tillstream.operators import lateness
from tillstream.plans.replay import drain_table, run_deliveries
from tillstream.plans.shared_sql import sliding_windows_sql
from tillstream.sources.archive import read_table

_HOURLY_COLUMNS = ["country", "unit_price", "invoice_timestamp"]

_WATERMARKED = f"""(
    SELECT * FROM {sliding_windows_sql("invoice_lines", "invoice_timestamp", 60, 1)} JOIN (
        SELECT delivery_no, max(newest) OVER () AS last_watermark,
               max(newest) OVER (ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_at
        FROM (SELECT delivery_no, max(invoice_timestamp) AS newest FROM invoice_lines GROUP BY ALL)
    ) USING (delivery_no))"""
_SALES = "(FROM invoice_lines WHERE stock_code IS NOT NULL AND invoice_timestamp IS NOT NULL AND quantity > 0)"


def closed_hourly_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-country aggregates for hourly windows closed by a zero-delay watermark, dropping late lines."""
    return run_deliveries(
        spark, sf_dir, jobs.ClosedHourlyWindows, _HOURLY_COLUMNS
    ).result()


CLOSED_HOURLY_WINDOWS_SQL = f"""
SELECT window_start, window_end, country, count(*) AS line_count, sum(unit_price) AS price_sum
FROM {_WATERMARKED} WHERE window_end <= last_watermark AND (window_end <= watermark_at) IS NOT TRUE GROUP BY ALL
"""


def late_lines_side_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the late lines that :func:`closed_hourly_windows` drops, each with the watermark at its arrival."""
    late_df = run_deliveries(spark, sf_dir, jobs.LateLines).result()
    return late_df.select(
        "delivery_no", "id", *_HOURLY_COLUMNS, "window_end", "watermark_at"
    )


LATE_LINES_SIDE_OUTPUT_SQL = f"""
SELECT delivery_no, id, country, unit_price, invoice_timestamp, window_end, watermark_at
FROM {_WATERMARKED} WHERE window_end <= watermark_at
"""


def hourly_window_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each delivery's updates to previously emitted hourly aggregates."""
    return run_deliveries(
        spark, sf_dir, jobs.HourlyWindowRevisions, [*_HOURLY_COLUMNS, "delivery_no"]
    ).revisions()


HOURLY_WINDOW_REVISIONS_SQL = """
SELECT delivery_no, window_start, country,
       sum(n) OVER earlier::BIGINT AS lines_before, sum(n) OVER so_far::BIGINT AS lines_after,
       sum(prices) OVER earlier AS price_sum_before, sum(prices) OVER so_far AS price_sum_after
FROM (SELECT delivery_no, date_trunc('hour', invoice_timestamp) AS window_start, country,
             count(*) AS n, sum(unit_price) AS prices
      FROM invoice_lines WHERE invoice_timestamp IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY window_start, country ORDER BY delivery_no),
       earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY lines_before > 0
"""


def watermark_delay_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count dropped, written and pending lines for watermark delays from zero to two weeks."""
    return lateness.delay_tradeoff(read_table(spark, sf_dir, "invoice_lines"))


WATERMARK_DELAY_TRADEOFF_SQL = " UNION ALL ".join(f"""
    SELECT {hours} AS delay_hours, count(*) FILTER (fate = 'dropped') AS dropped_lines,
           count(*) FILTER (fate = 'written') AS written_lines, count(*) FILTER (fate IS NULL) AS pending_lines
    FROM (SELECT CASE WHEN window_end <= watermark_at - to_hours({hours}) THEN 'dropped'
                      WHEN window_end <= last_watermark - to_hours({hours}) THEN 'written' END AS fate
          FROM {_WATERMARKED})""" for hours in lateness.CANDIDATE_DELAY_HOURS)


def approx_arrival_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90, p99 and maximum sale-to-arrival delay per country, in seconds."""
    return lateness.arrival_delay_quantiles(read_table(spark, sf_dir, "invoice_lines"))


def hourly_to_daily_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the streamed hourly table into daily aggregates and the peak hour per country."""
    return drain_table(spark, sf_dir, "invoice_lines", jobs.HourlyToDailyRollup)


HOURLY_TO_DAILY_ROLLUP_SQL = """
SELECT hour::DATE AS event_date, country, count(*) AS line_count, avg(unit_price) AS avg_unit_price,
       count(DISTINCT hour)::INT AS active_hours, first(hour ORDER BY hour_lines DESC, hour) AS peak_hour,
       max(hour_lines) AS peak_lines
FROM (SELECT *, date_trunc('hour', invoice_timestamp) AS hour, count(*) OVER (PARTITION BY hour, country) AS hour_lines
      FROM invoice_lines WHERE invoice_timestamp IS NOT NULL)
GROUP BY ALL
"""


def product_sliding_week_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum units sold per product in seven-day sliding windows that start daily at midnight."""
    return drain_table(spark, sf_dir, "invoice_lines", jobs.ProductWeekUnits)


PRODUCT_SLIDING_WEEK_UNITS_SQL = f"""
SELECT window_start, window_end, stock_code, sum(quantity)::BIGINT AS units, count(*) AS line_count
FROM {sliding_windows_sql(_SALES, "invoice_timestamp", 24 * 60, 7)} GROUP BY ALL
"""


def daily_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five products by units sold per day and country."""
    return drain_table(spark, sf_dir, "invoice_lines", jobs.DailyTopProducts)


DAILY_TOP_PRODUCTS_SQL = f"""
SELECT event_date, country,
       row_number() OVER (PARTITION BY event_date, country ORDER BY units DESC, stock_code)::INT AS rank_no,
       stock_code, units
FROM (SELECT invoice_timestamp::DATE AS event_date, country, stock_code, sum(quantity)::BIGINT AS units
      FROM {_SALES} GROUP BY ALL)
QUALIFY rank_no <= 5
"""
