"""Customer purchase aggregates and matching of returns to sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.functions.numbers import is_positive
from tillstream.operators.aggregates import aggregate, sum_by
from tillstream.operators.skew import (
    join_lookup,
    filter_by_keys,
    with_preceding_aggregates,
)
from tillstream.storage import checkpoint_dataframe

PURCHASE_KEYS = ["customer_id", "stock_code"]
TRADE_SCHEMA = "customer_id bigint, stock_code bigint, traded_at timestamp_ntz, sold bigint, returned bigint"
COUNTER_SCHEMA = (
    "customer_id bigint, alert_no int, delivery_no int, units bigint, alerted boolean"
)
MATCHED_RETURN_SCHEMA = (
    "customer_id bigint, stock_code bigint, returned_at timestamp_ntz, returned_units bigint,"
    " sold_units bigint, last_sold_at timestamp_ntz"
)


def build_customer_profiles(lines: DataFrame) -> DataFrame:
    """Compute each customer's purchase line count, average quantity and total sales amount."""
    purchases = lines.where("customer_id IS NOT NULL AND quantity > 0").where(
        is_positive(F.col("unit_price"))
    )
    return aggregate(
        purchases,
        ["customer_id"],
        line_count=F.count("*"),
        avg_quantity=F.avg("quantity"),
        sales_amount=F.sum(F.col("quantity") * F.col("unit_price")),
    )


def sum_units_bought(purchases: DataFrame) -> DataFrame:
    return aggregate(
        purchases,
        ["customer_id"],
        bought=F.sum("quantity"),
        delivery_no=F.max("delivery_no"),
    )


def update_counters(
    counters: DataFrame, batch_totals: DataFrame, threshold: int
) -> DataFrame:
    """Return updated counters for the customers in one micro-batch's :func:`sum_units_bought` output.

    A counter that reaches the threshold is flagged ``alerted`` and restarts from 0 on its next update.
    ``alert_no`` is the customer's cumulative alert count.
    """
    units = F.col("bought") + F.when(~F.col("alerted"), F.col("units")).otherwise(0)
    alerted = units >= threshold
    return batch_totals.join(
        counters.drop("delivery_no"), "customer_id", "left"
    ).select(
        "customer_id",
        (F.zeroifnull("alert_no") + alerted.cast("int")).alias("alert_no"),
        "delivery_no",
        units.alias("units"),
        alerted.alias("alerted"),
    )


def aggregate_trades(lines: DataFrame) -> DataFrame:
    """Sum units ``sold`` and ``returned`` per customer, product and timestamp. A total is null if there are none."""
    quantity = F.col("quantity").cast("bigint")
    return aggregate(
        lines.dropna(subset=[*PURCHASE_KEYS, "invoice_timestamp"]).where(
            "quantity != 0"
        ),
        [*PURCHASE_KEYS, F.col("invoice_timestamp").alias("traded_at")],
        sold=F.sum(F.when(quantity > 0, quantity)),
        returned=F.sum(F.when(quantity < 0, -quantity)),
    )


def match_returns(
    existing_trades: DataFrame, new_trades: DataFrame, lookback_days: int
) -> DataFrame:
    """Match each return that ``new_trades`` can affect to the sales in the ``lookback_days`` up to and including it.

    Both inputs come from :func:`aggregate_trades`. ``existing_trades`` must contain all other trades within
    ``lookback_days`` of the date of any new trade. Trades for unrelated customers and products are filtered
    out before aggregation.
    """
    trade_date = F.col("traded_at").cast("date")
    related_trades = filter_by_keys(
        existing_trades, new_trades.select(PURCHASE_KEYS)
    ).unionByName(new_trades)
    related_trades = checkpoint_dataframe(
        join_lookup(
            related_trades,
            aggregate(new_trades, PURCHASE_KEYS, fresh_days=F.collect_set(trade_date)),
            PURCHASE_KEYS,
        )
    )
    affected_trades = related_trades.where(
        F.exists(
            "fresh_days",
            lambda new_date: F.datediff(trade_date, new_date).between(0, lookback_days),
        )
    )
    returns = sum_by(
        affected_trades.where("returned IS NOT NULL"),
        [*PURCHASE_KEYS, "traded_at"],
        "returned",
        "returned",
    )
    sales = join_lookup(
        related_trades.where("sold IS NOT NULL"),
        returns.select(PURCHASE_KEYS).distinct(),
        PURCHASE_KEYS,
    )
    return _sales_before_returns(_build_timeline(sales, returns, lookback_days))


def _build_timeline(
    sales: DataFrame, returns: DataFrame, lookback_days: int
) -> DataFrame:
    """Union sales with two boundary rows per return: one at the return time, one just before its lookback window."""
    event_micros = clock.to_micros(F.col("traded_at"))
    window_bounds = F.array(
        F.struct(event_micros.alias("moment"), F.lit(1).alias("sign")),
        F.struct(
            (event_micros - lookback_days * clock.DAY - 1).alias("moment"),
            F.lit(-1).alias("sign"),
        ),
    )
    boundary_rows = returns.select(
        *PURCHASE_KEYS,
        F.col("traded_at").alias("returned_at"),
        "returned",
        F.inline(window_bounds),
    )
    sale_rows = sales.select(
        *PURCHASE_KEYS,
        event_micros.alias("moment"),
        "sold",
        F.col("traded_at").alias("sold_at"),
    )
    return sale_rows.unionByName(boundary_rows, allowMissingColumns=True)


def _sales_before_returns(timeline: DataFrame) -> DataFrame:
    """Compute each return's sales as the difference of running totals at its boundary rows, avoiding a range join."""
    is_boundary = F.col("sign").isNotNull()
    running_totals = with_preceding_aggregates(
        timeline,
        PURCHASE_KEYS,
        order=["moment", is_boundary],
        block=F.expr(f"moment div {clock.HOUR}"),
        sums={"sold_so_far": F.col("sold")},
        maxima={"last_sale": F.col("sold_at")},
    )
    sold_units = F.sum(F.col("sign") * F.col("sold_so_far"))
    return aggregate(
        running_totals.where(is_boundary),
        [*PURCHASE_KEYS, "returned_at"],
        returned_units=F.max("returned"),
        sold_units=sold_units,
        last_sold_at=F.when(sold_units > 0, F.max("last_sale")),
    )
