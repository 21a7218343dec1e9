"""Jobs that build streaming state, bootstrap it from historical data, and migrate it between checkpoints."""

from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.base import BranchedJob, FromParquet, ToKeyedTable
from tillstream.operators import retail
from tillstream.operators.aggregates import aggregate
from tillstream.sources.files import parquet_stream
from tillstream.streaming.sinks import Sink, noop_sink
from tillstream.streaming.state import committed_batches, read_state, state_sizes

_AGGREGATES = {
    "sum": retail.quantity_per_invoice,
    "average": retail.bulk_price_per_day,
    "count": retail.lines_per_country,
}


@dataclass(kw_only=True)
class RetailState(FromParquet, BranchedJob):
    """Maintain the ``sum``, ``average`` and ``count`` aggregates as checkpointed state. Set ``only`` to run just one.

    No output is written, so no ``target`` is needed. Use :mod:`tillstream.streaming.state` to read
    the aggregates on demand.
    """

    target: str | None = None
    only: str | None = None

    def branches(self) -> dict[str, tuple[DataFrame, Sink]]:
        lines = self.read_source()
        names = [self.only] if self.only else _AGGREGATES
        return {name: (_AGGREGATES[name](lines), noop_sink()) for name in names}

    def result(self) -> DataFrame:
        """Return the stateful operator and state size for each checkpoint."""
        size_dfs = [
            state_sizes(self.spark, query.checkpoint).select(
                F.lit(name).alias("query_name"), "*"
            )
            for name, query in self.branch.items()
        ]
        return reduce(DataFrame.unionByName, size_dfs).drop("operator_id")


def arrived_before(cutover: str) -> Column:
    return F.col("arrived_at") < F.lit(cutover).cast("timestamp_ntz")


def save_history_totals(lines: DataFrame, seed: str, cutover: str) -> None:
    """Write per-product totals of lines that arrived before ``cutover`` to ``seed``, for use as initial state."""
    history = lines.where(arrived_before(cutover))
    retail.merge_subtotals(
        retail.product_subtotals(history, history=True)
    ).write.parquet(seed)


@dataclass(kw_only=True)
class ProductTotals(FromParquet, ToKeyedTable):
    """Maintain running product totals, starting from the ``seed`` written by :func:`save_history_totals`.

    The seed is loaded into state once, in the first micro-batch. It already includes lines that arrived
    before ``cutover``, so any still in the source directory are filtered out.
    """

    seed: str
    cutover: str

    keys = ("stock_code",)

    def stream(self) -> DataFrame:
        live_df = retail.product_subtotals(
            self.read_source().where(~arrived_before(self.cutover)), history=False
        )
        totals = retail.merge_subtotals(
            live_df.unionByName(parquet_stream(self.spark, self.seed, live_df.schema))
        )
        avg_price = F.try_divide("price_sum", "price_count")
        return totals.withColumn("avg_unit_price", avg_price).drop(
            "price_sum", "price_count"
        )


def save_invoice_state(spark: SparkSession, checkpoint: str, seed: str) -> None:
    """Export per-invoice totals from a stopped query's state to ``seed`` without modifying the checkpoint."""
    read_state(spark, checkpoint).select(
        "invoice_no", F.col("sum").alias("quantity")
    ).write.parquet(seed)


@dataclass(kw_only=True)
class RescaledInvoiceTotals(FromParquet, ToKeyedTable):
    """Resume per-invoice totals with a new ``state_partitions`` value, which an existing checkpoint cannot change.

    ``seed`` is written by :func:`save_invoice_state`. ``source`` must contain only lines that the
    previous job has not read.
    """

    seed: str

    keys = ("invoice_no",)

    def stream(self) -> DataFrame:
        seed_df = parquet_stream(
            self.spark, self.seed, "invoice_no bigint, quantity bigint"
        )
        live_df = self.read_source().select(seed_df.columns)
        combined = seed_df.withColumn("is_saved", F.lit(True)).unionByName(
            live_df.withColumn("is_saved", F.lit(False))
        )
        return aggregate(
            combined,
            self.keys,
            carried_over=F.some("is_saved"),
            total_quantity=F.sum("quantity"),
        )


class InvoiceLineTotals(FromParquet, ToKeyedTable):
    """Maintain a line count and total quantity per invoice, with state that supports rolling back a bad delivery.

    The state records each invoice's latest delivery number, so every state version shows the job's progress.
    """

    keys = ("invoice_no",)

    def stream(self) -> DataFrame:
        aggs = {"line_count": F.count("*"), "total_quantity": F.sum("quantity")}
        return aggregate(
            self.read_source(), self.keys, **aggs, delivery_no=F.max("delivery_no")
        )


def save_state_before(
    spark: SparkSession, checkpoint: str, withdrawn: int, seed: str
) -> None:
    """Export the last state that a stopped :class:`InvoiceLineTotals` job committed before delivery ``withdrawn``.

    The job must have processed deliveries in order, at most one per micro-batch. Its checkpoint is not modified.
    """

    def includes_withdrawn_delivery(batch_id: int) -> bool:
        return (
            not read_state(spark, checkpoint, batch_id)
            .where(F.col("max") >= withdrawn)
            .isEmpty()
        )

    batch_ids = committed_batches(spark, checkpoint)
    valid_ids = batch_ids[
        : bisect_left(batch_ids, True, key=includes_withdrawn_delivery)
    ]
    if not valid_ids and 0 not in batch_ids:
        raise FileNotFoundError(
            f"{checkpoint} no longer holds the state from before delivery {withdrawn}"
        )
    state_df = (
        read_state(spark, checkpoint, valid_ids[-1])
        if valid_ids
        else read_state(spark, checkpoint).limit(0)
    )
    state_df.selectExpr(
        "invoice_no", "count AS lines", "sum AS quantity"
    ).write.parquet(seed)


@dataclass(kw_only=True)
class CorrectedInvoiceTotals(FromParquet, ToKeyedTable):
    """Restore the ``seed`` written by :func:`save_state_before` and replay the deliveries after ``withdrawn``.

    Other deliveries are not required in ``source``. If present, Parquet statistics let the scan skip their files.
    """

    seed: str
    withdrawn: int

    keys = ("invoice_no",)

    def stream(self) -> DataFrame:
        seed_df = parquet_stream(
            self.spark, self.seed, "invoice_no bigint, lines bigint, quantity bigint"
        )
        later_deliveries = self.read_source().where(
            F.col("delivery_no") > self.withdrawn
        )
        replayed_df = later_deliveries.selectExpr(
            "invoice_no", "1L AS lines", "quantity", "0L AS restored"
        )
        combined = seed_df.withColumn("restored", seed_df.lines).unionByName(
            replayed_df
        )
        aggs = {"line_count": F.sum("lines"), "total_quantity": F.sum("quantity")}
        return aggregate(combined, self.keys, restored_lines=F.sum("restored"), **aggs)
