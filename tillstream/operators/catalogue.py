"""Enrich order lines with master data and derive price histories from sales."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_positive
from tillstream.operators.aggregates import aggregate, count_by
from tillstream.operators.skew import join_lookup, filter_by_keys
from tillstream.storage import checkpoint_dataframe

PRICE_POINT_KEYS = ["stock_code", "invoice_date", "unit_price"]


class MasterData(NamedTuple):
    """Dimension tables referenced by order lines, each with one row per key."""

    orders: DataFrame
    customers: DataFrame
    nations: DataFrame
    parts: DataFrame


def _count_foreign_keys(df: DataFrame, foreign_key: str) -> DataFrame:
    """Return the row ``count`` per foreign key value, reused for both dimension pruning and hot key detection."""
    return checkpoint_dataframe(count_by(df, [foreign_key]))


def _prune_dimension(
    dimension: DataFrame,
    primary_key: str,
    key_counts: DataFrame,
    *columns: Column | str
) -> DataFrame:
    """Filter out most unreferenced dimension rows and rename the primary key to match the foreign key."""
    keys = key_counts.drop("count")
    return filter_by_keys(
        dimension.select(F.col(primary_key).alias(keys.columns[0]), *columns),
        keys,
        stored=True,
        exact=False,
    )


def enrich_order_lines(lines: DataFrame, master: MasterData) -> DataFrame:
    """Convert order lines to invoice lines using master data. Failed lookups yield nulls and set ``matched`` to false.

    Dimension tables are pruned to approximately the referenced rows before joining, so the cost scales with
    the number of lines. Hot keys, such as a huge order or a best seller, are not concentrated in one task.
    Product and country names are joined last to avoid shuffling them with every line.
    """
    order_counts = _count_foreign_keys(lines, "l_orderkey")
    part_counts = _count_foreign_keys(lines, "l_partkey")
    invoice_date = F.col("o_orderdate").cast("date").alias("invoice_date")
    orders = _prune_dimension(
        master.orders, "o_orderkey", order_counts, "o_custkey", invoice_date
    )
    customer_counts = _count_foreign_keys(orders, "o_custkey")
    customers = _prune_dimension(
        master.customers, "c_custkey", customer_counts, "c_nationkey"
    )
    parts = _prune_dimension(
        master.parts, "p_partkey", part_counts, "p_partkey", "p_name", "p_retailprice"
    )
    nations = master.nations.select(
        F.col("n_nationkey").alias("c_nationkey"), "n_nationkey", "n_name"
    )

    orders = join_lookup(
        orders, customers, ["o_custkey"], "left", counts=customer_counts
    )
    lines = join_lookup(lines, orders, ["l_orderkey"], "left", counts=order_counts)
    lines = join_lookup(lines, parts, ["l_partkey"], "left", counts=part_counts)
    return join_lookup(lines, nations, ["c_nationkey"], "left").selectExpr(
        "l_linenumber AS id",
        "l_orderkey AS invoice_no",
        "l_partkey AS stock_code",
        "p_name AS description",
        "l_quantity AS quantity",
        "invoice_date",
        "p_retailprice AS unit_price",
        "o_custkey AS customer_id",
        "n_name AS country",
        "l_shipdate AS invoice_timestamp",
        "n_nationkey IS NOT NULL AND p_partkey IS NOT NULL AS matched",
    )


def price_points(lines: DataFrame) -> DataFrame:
    """Count sales lines per product, date and unit price."""
    sales = lines.where(
        "stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0"
    )
    return count_by(
        sales.where(is_positive(F.col("unit_price"))), PRICE_POINT_KEYS, "line_count"
    )


def build_price_histories(price_counts: DataFrame) -> DataFrame:
    """Build each product's price ``versions``: date ranges with the same daily modal price (the highest on ties).

    Window partitions have one row per product and day, so their size is bounded by the date range, not sales volume.
    """
    modal_price = F.max(F.struct("line_count", "unit_price"))["unit_price"]
    daily_prices = aggregate(
        price_counts,
        ["stock_code", "invoice_date"],
        unit_price=modal_price,
        line_count=F.sum("line_count"),
    )
    date_window = Window.partitionBy("stock_code").orderBy("invoice_date")
    price_changes = daily_prices.select(
        "*",
        F.sum("line_count")
        .over(Window.partitionBy("stock_code").orderBy(F.desc("invoice_date")))
        .alias("lines_since"),
        F.lag("unit_price").over(date_window).alias("price_before"),
    ).where("unit_price IS DISTINCT FROM price_before")
    version = F.struct(
        F.col("invoice_date").alias("valid_from"),
        F.lead("invoice_date").over(date_window).alias("valid_to"),
        "unit_price",
        (
            F.col("lines_since") - F.lead("lines_since", default=0).over(date_window)
        ).alias("line_count"),
    )
    versions = price_changes.select("stock_code", version.alias("version"))
    return aggregate(
        versions, ["stock_code"], versions=F.sort_array(F.collect_list("version"))
    )
