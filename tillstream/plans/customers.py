"""The customer jobs, run over the archived invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import customers as jobs
from tillstream.operators.customers import PURCHASE_KEYS
from tillstream.plans.replay import Replay, drain_table, run_deliveries
from tillstream.sources.archive import read_table
from tillstream.storage import create_scratch_dir

_VOLUME_COLUMNS = ["customer_id", "quantity", "delivery_no"]


def customer_units_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a changelog of running totals for the customers in each delivery."""
    return run_deliveries(
        spark, sf_dir, jobs.CustomerUnitsChangelog, _VOLUME_COLUMNS
    ).result()


CUSTOMER_UNITS_CHANGELOG_SQL = """
SELECT delivery_no, customer_id, sum(count(*)) OVER w::BIGINT AS line_count,
       sum(sum(quantity)) OVER w::BIGINT AS total_quantity
FROM invoice_lines GROUP BY delivery_no, customer_id WINDOW w AS (PARTITION BY customer_id ORDER BY delivery_no)
"""


def customer_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each delivery in which a customer reaches 500 units since their previous alert."""
    return run_deliveries(
        spark, sf_dir, jobs.CustomerVolumeAlerts, _VOLUME_COLUMNS
    ).result()


CUSTOMER_VOLUME_ALERTS_SQL = """
WITH RECURSIVE bought AS (
    SELECT customer_id, delivery_no, sum(quantity)::BIGINT AS units,
           row_number() OVER (PARTITION BY customer_id ORDER BY delivery_no) AS step
    FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY customer_id, delivery_no),
counter AS (
    SELECT * FROM bought WHERE step = 1
    UNION ALL
    SELECT b.customer_id, b.delivery_no, b.units + CASE WHEN c.units < 500 THEN c.units ELSE 0 END, b.step
    FROM counter c JOIN bought b ON b.customer_id = c.customer_id AND b.step = c.step + 1)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY step)::INT AS alert_no, delivery_no, units
FROM counter WHERE units >= 500
"""


def customer_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each customer's orders, splitting on inactivity gaps of more than 30 minutes."""
    return drain_table(spark, sf_dir, "invoice_lines", jobs.CustomerSessions)


CUSTOMER_SESSIONS_SQL = """
WITH paused AS (
    SELECT customer_id, quantity, invoice_timestamp AS t, t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) AS pause
    FROM invoice_lines WHERE customer_id IS NOT NULL AND t IS NOT NULL)
SELECT customer_id, min(t) AS first_event, max(t) AS last_event, count(*) AS line_count,
       sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY t) AS session_no
      FROM paused)
GROUP BY customer_id, session_no
"""


def returns_matched_to_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each return to the customer's purchases of that product in the preceding 14 days."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    columns = [*PURCHASE_KEYS, "invoice_timestamp", "quantity"]
    return replay.feed_halves(
        jobs.ReturnsMatchedToSales, "arrived_at", columns
    ).result()


RETURNS_MATCHED_TO_SALES_SQL = """
SELECT r.*, coalesce(sum(s.quantity), 0)::BIGINT AS sold_units, max(s.invoice_timestamp) AS last_sold_at
FROM (SELECT customer_id, stock_code, invoice_timestamp AS returned_at, -sum(quantity)::BIGINT AS returned_units
      FROM invoice_lines
      WHERE quantity < 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_timestamp IS NOT NULL
      GROUP BY ALL) r
LEFT JOIN invoice_lines s
  ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.quantity > 0
 AND s.invoice_timestamp BETWEEN returned_at - INTERVAL 14 DAY AND returned_at
GROUP BY ALL
"""


def approx_rolling_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct customer counts per country and invoice date."""
    return drain_table(spark, sf_dir, "invoice_lines", jobs.RollingCustomers)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute three purchase features per customer and cluster the customers into four segments."""
    return jobs.learn_segments(
        read_table(spark, sf_dir, "invoice_lines"),
        f"{create_scratch_dir(spark)}/segments.json",
    )
