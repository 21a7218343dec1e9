"""Metrics over typed invoice lines. Functions that take ``lines`` support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_positive
from tillstream.operators.aggregates import aggregate, avg_by, count_by, sum_by
from tillstream.operators.windows import window_agg
from tillstream.schemas import INVOICE_LAYOUT

BULK_QUANTITY = 10


def is_bulk() -> Column:
    return F.col("quantity") > BULK_QUANTITY


def lines_per_country(lines: DataFrame) -> DataFrame:
    return count_by(lines, ["country"], "line_count")


def quantity_per_invoice(lines: DataFrame) -> DataFrame:
    return sum_by(lines, ["invoice_no"], "quantity", "total_quantity")


def bulk_price_per_day(lines: DataFrame) -> DataFrame:
    """Return the mean unit price of bulk lines per invoice date and country, not weighted by quantity."""
    return avg_by(
        lines.where(is_bulk()),
        ["invoice_date", "country"],
        "unit_price",
        "avg_unit_price",
    )


def hourly_price_sums(
    lines: DataFrame,
    *,
    slide: str | None = None,
    watermark: str | None = None,
    **aggs: Column
) -> DataFrame:
    """Compute any extra ``aggs``, followed by the unit price sum, per country and one-hour event-time window."""
    aggs["price_sum"] = F.sum("unit_price")
    return window_agg(
        lines,
        "invoice_timestamp",
        "1 hour",
        ["country"],
        slide=slide,
        watermark=watermark,
        **aggs
    )


def roll_up_to_daily(hourly_totals: DataFrame) -> DataFrame:
    """Roll up hourly ``line_count``, ``price_count`` and ``price_sum`` to daily metrics, including the peak hour."""
    return aggregate(
        hourly_totals,
        [F.col("window_start").cast("date").alias("event_date"), "country"],
        line_count=F.sum("line_count"),
        avg_unit_price=F.try_divide(F.sum("price_sum"), F.sum("price_count")),
        active_hours=F.count("*").cast("int"),
        peak_hour=F.min_by(
            "window_start", F.struct(-F.col("line_count"), "window_start")
        ),
        peak_lines=F.max("line_count"),
    )


def filter_product_sales(lines: DataFrame) -> DataFrame:
    """Keep lines with a stock code, an invoice timestamp and a positive quantity."""
    return lines.where(
        "stock_code IS NOT NULL AND invoice_timestamp IS NOT NULL AND quantity > 0"
    )


def _sum_amount_if(condition: Column) -> Column:
    """Sum the absolute amounts of lines that match ``condition`` and have a positive price; 0 if none do."""
    amount = F.abs(F.col("quantity") * F.col("unit_price"))
    return F.sum(
        F.when(condition & is_positive(F.col("unit_price")), amount).otherwise(0.0)
    )


def summarize_invoices(lines: DataFrame) -> DataFrame:
    """Return each invoice's line count, total quantity, sales amount and time span."""
    return aggregate(
        lines.where("invoice_no IS NOT NULL"),
        ["invoice_no"],
        line_count=F.count("*"),
        total_quantity=F.sum("quantity"),
        sales_amount=_sum_amount_if(F.col("quantity") > 0),
        first_event=F.min("invoice_timestamp"),
        last_arrival=F.max("arrived_at"),
    )


def revenue_per_invoice(lines: DataFrame) -> DataFrame:
    """Sum sales and refunds per date, country and invoice. This grain allows counting invoices downstream."""
    valid_lines = lines.where("invoice_date IS NOT NULL AND quantity != 0").where(
        is_positive(F.col("unit_price"))
    )
    return aggregate(
        valid_lines,
        ["invoice_date", "country", "invoice_no"],
        line_count=F.count("*"),
        sales_amount=_sum_amount_if(F.col("quantity") > 0),
        refund_amount=_sum_amount_if(F.col("quantity") < 0),
    )


def revenue_per_day(invoices: DataFrame) -> DataFrame:
    """Roll up the output of :func:`revenue_per_invoice` by date and country."""
    return aggregate(
        invoices,
        ["invoice_date", "country"],
        line_count=F.sum("line_count"),
        invoice_count=F.count("invoice_no"),
        sales_amount=F.sum("sales_amount"),
        refund_amount=F.sum("refund_amount"),
    )


def product_subtotals(lines: DataFrame, *, history: bool) -> DataFrame:
    """Convert each line to a product subtotal that :func:`merge_subtotals` can combine with others."""
    return lines.select(
        "stock_code",
        F.lit(int(history)).cast("bigint").alias("history_lines"),
        F.lit(1).cast("bigint").alias("line_count"),
        F.col("quantity").cast("bigint").alias("total_quantity"),
        F.col("unit_price").alias("price_sum"),
        F.col("unit_price").isNotNull().cast("bigint").alias("price_count"),
    )


def merge_subtotals(subtotals: DataFrame) -> DataFrame:
    """Sum subtotals into one row per product."""
    sums = {name: F.sum(name) for name in subtotals.columns if name != "stock_code"}
    return aggregate(subtotals, ["stock_code"], **sums)


def line_digest() -> Column:
    """Return the SHA-256 digest of a line's ten fields, length-prefixed to distinguish null from empty."""
    # Adding zero normalizes -0.0 to 0.0, so equal prices hash identically.
    values = [
        F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in INVOICE_LAYOUT.items()
    ]
    fields = [
        F.concat_ws(":", F.octet_length(value.cast("string")), value.cast("string"))
        for value in values
    ]
    return F.unhex(F.sha2(F.concat_ws(",", *fields), 256))


def deduplicate_lines(
    lines: DataFrame, seen: DataFrame, *, with_digest: bool = False
) -> DataFrame:
    """Return distinct lines with their ``first_delivery_no``, excluding those whose ``digest`` is in ``seen``.

    Map-side aggregation collapses duplicates before the shuffle, so heavily duplicated lines cause no skew.
    ``with_digest`` keeps the ``digest`` column, so callers can record lines as seen without rehashing them.
    """
    hashed = lines.select(
        line_digest().alias("digest"),
        F.struct(*INVOICE_LAYOUT).alias("line"),
        "delivery_no",
    )
    deduped = aggregate(
        hashed,
        ["digest"],
        line=F.any_value("line"),
        first_delivery_no=F.min("delivery_no"),
    )
    unseen = deduped.join(seen.select("digest"), "digest", "left_anti").select(
        "line.*", "first_delivery_no", "digest"
    )
    return unseen if with_digest else unseen.drop("digest")


def hourly_revisions(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new metrics for updated hourly windows that were already published."""
    old = published.alias("old")
    new = updates.alias("new")
    join_condition = F.expr(
        "old.window_start = new.window_start AND old.country <=> new.country"
    )
    return new.join(old, join_condition).selectExpr(
        "new.delivery_no",
        "new.window_start",
        "new.country",
        "old.line_count AS lines_before",
        "new.line_count AS lines_after",
        "old.price_sum AS price_sum_before",
        "new.price_sum AS price_sum_after",
    )
