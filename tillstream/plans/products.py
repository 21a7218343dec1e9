"""Batch analyses of prices, baskets and demand in the archived invoice lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.models.forecast import forecast_week
from tillstream.operators.baskets import frequent_sets
from tillstream.operators.outliers import clipped_prices
from tillstream.sources.archive import read_table

LAST_WEEK_START = datetime(2025, 3, 24)


def clipped_product_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's mean price after iteratively removing outliers until none remain."""
    return clipped_prices(read_table(spark, sf_dir, "invoice_lines"))


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products with a minimum support of five invoices and 0.5%."""
    return frequent_sets(read_table(spark, sf_dir, "invoice_lines"))


def hourly_invoice_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual hourly invoice counts per country for the archive's last week."""
    return forecast_week(read_table(spark, sf_dir, "invoice_lines"), LAST_WEEK_START)
