"""Plans that populate the serving tables and the keyed store from archived invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.text import joined
from tillstream.jobs import serving as jobs
from tillstream.operators.retail import is_bulk
from tillstream.plans.replay import Replay, waves_by_delivery, run_deliveries
from tillstream.schemas import INVOICE_LAYOUT
from tillstream.streaming.keyed_store import KeyedStore

_ORDER_COLUMNS = ["invoice_no", "stock_code", "quantity"]


def invoice_summary_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invoice totals table after upserting several micro-batches."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    columns = [
        "invoice_no",
        "quantity",
        "unit_price",
        "invoice_timestamp",
        "arrived_at",
    ]
    return replay.feed_halves(jobs.InvoiceSummaries, "arrived_at", columns).result()


INVOICE_SUMMARY_UPSERT_SQL = """
SELECT invoice_no, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       coalesce(sum(quantity * unit_price) FILTER (quantity > 0 AND unit_price > 0 AND isfinite(unit_price)), 0)
           AS sales_amount,
       min(invoice_timestamp) AS first_event, max(arrived_at) AS last_arrival
FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY ALL
"""


def daily_country_revenue_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the date-partitioned sales and refunds table after late-arriving lines update earlier days."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    columns = ["invoice_no", "quantity", "unit_price", "invoice_date", "country"]
    return replay.feed_halves(jobs.DailyCountryRevenue, "arrived_at", columns).result()


DAILY_COUNTRY_REVENUE_TABLE_SQL = """
SELECT invoice_date, country, count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
       coalesce(sum(quantity * unit_price) FILTER (quantity > 0), 0) AS sales_amount,
       coalesce(-sum(quantity * unit_price) FILTER (quantity < 0), 0) AS refund_amount
FROM invoice_lines WHERE invoice_date IS NOT NULL AND quantity <> 0 AND unit_price > 0 AND isfinite(unit_price)
GROUP BY ALL
"""


def deduplicate_invoice_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate invoice lines, keeping the first delivery number of each."""
    return run_deliveries(
        spark, sf_dir, jobs.DeduplicateInvoiceLines, [*INVOICE_LAYOUT, "delivery_no"]
    ).result()


DEDUPLICATE_INVOICE_LINES_SQL = f"""
SELECT {", ".join(INVOICE_LAYOUT)}, min(delivery_no) AS first_delivery_no FROM invoice_lines GROUP BY ALL
"""


def country_count_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a full snapshot of the running count per country after each delivery."""
    return run_deliveries(
        spark, sf_dir, jobs.CountryCountSnapshots, ["country", "delivery_no"]
    ).result()


COUNTRY_COUNT_SNAPSHOTS_SQL = """
SELECT d.delivery_no, country, count(*) AS line_count
FROM (SELECT DISTINCT delivery_no FROM invoice_lines) d JOIN invoice_lines l ON l.delivery_no <= d.delivery_no
GROUP BY ALL
"""


def live_country_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the country dashboard once all input is processed. Uses a shorter trigger interval than a live run."""
    job = Replay(spark, sf_dir, "invoice_lines").job(
        jobs.LiveCountryBoard, trigger="200 milliseconds"
    )
    return job.run_until_idle().result()


LIVE_COUNTRY_BOARD_SQL = """
SELECT country, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       max(invoice_timestamp) AS latest_event, count(*) / sum(count(*)) OVER () AS line_share
FROM invoice_lines GROUP BY country
"""


def keyed_sink_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the store entries appended by two concurrent writers: one for French lines, one for bulk lines."""
    replay = Replay(spark, sf_dir, "invoice_lines")
    shared_settings = {
        "target": replay.folder("store"),
        "value": joined(*_ORDER_COLUMNS),
        "max_files": None,
    }
    with replay.inbox(
        waves_by_delivery(), [*_ORDER_COLUMNS, "country", "delivery_no"]
    ) as replay_source:
        france_job, bulk_job = (
            replay.job(
                jobs.AppendToKeyedStore,
                replay_source.path,
                name=key,
                key=F.lit(key),
                where=predicate,
                **shared_settings,
            )
            for key, predicate in {
                "france": F.col("country") == "France",
                "bulk": is_bulk(),
            }.items()
        )
        with france_job.start() as france_query, bulk_job.start() as bulk_query:
            replay_source.feed(france_query, bulk_query)
    return KeyedStore(spark, shared_settings["target"]).entries()


KEYED_SINK_APPEND_SQL = """
SELECT store_key, delivery_no, concat(invoice_no, '|', stock_code, '|', quantity) AS stored_value
FROM (SELECT 'france' AS store_key, * FROM invoice_lines WHERE country = 'France'
      UNION ALL SELECT 'bulk', * FROM invoice_lines WHERE quantity > 10)
"""


def _populate_store(
    spark: SparkSession, sf_dir: str, key_column: str, value_columns: list[str]
) -> KeyedStore:
    replay = Replay(spark, sf_dir, "invoice_lines")
    job = replay.drain(
        jobs.AppendToKeyedStore,
        key=key_column,
        value=joined(*value_columns),
        where=F.col(key_column).isNotNull(),
    )
    return KeyedStore(spark, job.target)


def keyed_values_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate a store keyed by invoice and return each invoice's list of products and quantities."""
    return _populate_store(
        spark, sf_dir, "invoice_no", ["stock_code", "quantity"]
    ).all_values()


KEYED_VALUES_ALL_SQL = """
SELECT invoice_no::VARCHAR AS store_key, count(*) AS value_count, list(v ORDER BY delivery_no, v) AS stored_values
FROM (SELECT *, concat(stock_code, '|', quantity) AS v FROM invoice_lines WHERE invoice_no IS NOT NULL) GROUP BY ALL
"""


def keyed_values_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up ``Spain`` and the missing key ``Nowhere`` in a store keyed by country."""
    return _populate_store(spark, sf_dir, "country", _ORDER_COLUMNS).lookup(
        ["Spain", "Nowhere"]
    )


KEYED_VALUES_LOOKUP_SQL = """
SELECT country AS store_key, concat(invoice_no, '|', stock_code, '|', quantity) AS stored_value
FROM invoice_lines WHERE country IN ('Spain', 'Nowhere')
"""
