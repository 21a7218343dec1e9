"""The master-data jobs, run over the archived order lines and invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import catalogue as jobs
from tillstream.operators.catalogue import PRICE_POINT_KEYS
from tillstream.plans.replay import Replay, drain_table
from tillstream.sources.archive import read_table


def enrich_order_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join order lines to master data to build invoice lines, flagging whether every lookup matched."""
    table_names = {
        "orders": "orders",
        "customers": "customer",
        "nations": "nation",
        "parts": "part",
    }
    lookup_dfs = {
        name: read_table(spark, sf_dir, table) for name, table in table_names.items()
    }
    return drain_table(spark, sf_dir, "lineitem", jobs.EnrichOrderLines, **lookup_dfs)


ENRICH_ORDER_LINES_SQL = """
SELECT l_linenumber AS id, l_orderkey AS invoice_no, l_partkey AS stock_code, p_name AS description,
       l_quantity AS quantity, o_orderdate::DATE AS invoice_date, p_retailprice AS unit_price,
       o_custkey AS customer_id, n_name AS country, l_shipdate AS invoice_timestamp,
       list_count([o_orderkey, c_custkey, n_nationkey, p_partkey]) = 4 AS matched
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
     LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN part ON p_partkey = l_partkey
"""


def product_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent daily price."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    return replay.feed_halves(
        jobs.ProductPriceHistory, "arrived_at", [*PRICE_POINT_KEYS, "quantity"]
    ).result()


PRODUCT_PRICE_HISTORY_SQL = """
WITH points AS (
    SELECT stock_code, invoice_date, unit_price, count(*) AS n FROM invoice_lines
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0
      AND isfinite(unit_price) GROUP BY ALL),
days AS (
    SELECT stock_code, invoice_date, first(unit_price ORDER BY n DESC, unit_price DESC) AS unit_price, sum(n) AS n
    FROM points GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_date)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY invoice_date) AS run FROM days)
SELECT stock_code, min(invoice_date) AS valid_from,
       lead(min(invoice_date)) OVER (PARTITION BY stock_code ORDER BY min(invoice_date)) AS valid_to,
       unit_price, sum(n)::BIGINT AS line_count
FROM runs GROUP BY stock_code, unit_price, run
"""
