"""Running customer metrics over typed invoice lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.jobs.base import FromParquet, TableJob, ToKeyedTable
from tillstream.models.segments import SegmentModel
from tillstream.operators import customers, sketches
from tillstream.operators.aggregates import aggregate
from tillstream.operators.sessions import merge_session_slots, aggregate_session_slots
from tillstream.storage import checkpoint_dataframe
from tillstream.streaming.tables import (
    DAY_NO_COLUMN,
    BatchLog,
    DatePartitionedLog,
    KeyedTable,
    Table,
)


class CustomerUnitsChangelog(FromParquet, TableJob):
    """Emit a change feed of running totals for the customers updated in each micro-batch."""

    def stream(self) -> DataFrame:
        totals = aggregate(
            self.read_source(),
            ["customer_id"],
            delivery_no=F.max("delivery_no"),
            line_count=F.count("*"),
            total_quantity=F.sum("quantity"),
        )
        return totals.select(
            "delivery_no", "customer_id", "line_count", "total_quantity"
        )

    def open_table(self, schema: StructType) -> Table:
        return BatchLog(self.spark, self.target, schema, mode="update")


@dataclass(kw_only=True)
class CustomerSessions(FromParquet, ToKeyedTable):
    """Sessionize each customer's invoice lines. A late line can merge two sessions.

    Without a watermark, Spark's session window must rewrite every session in every micro-batch. This
    job upserts only the time slots that changed and merges them into sessions on read.
    """

    gap_minutes: int = 30

    keys = ("customer_id", "slot_no")

    def stream(self) -> DataFrame:
        lines = self.read_source().where(
            "customer_id IS NOT NULL AND invoice_timestamp IS NOT NULL"
        )
        aggs = {"line_count": F.count("*"), "total_quantity": F.sum("quantity")}
        return aggregate_session_slots(
            lines,
            ["customer_id"],
            "invoice_timestamp",
            self.gap_minutes * clock.MINUTE,
            **aggs,
        )

    def result(self) -> DataFrame:
        aggs = {
            "line_count": F.sum("line_count"),
            "total_quantity": F.sum("total_quantity"),
        }
        return merge_session_slots(
            self.table.read(), ["customer_id"], self.gap_minutes * clock.MINUTE, **aggs
        )


class _AlertSink(BatchLog):
    """Updates customer counters and logs alerts. Counters are versioned by micro-batch, so retries are idempotent."""

    def __init__(self, spark: SparkSession, path: str, counters: str, threshold: int):
        schema = StructType.fromDDL(customers.COUNTER_SCHEMA)
        super().__init__(
            spark,
            path,
            StructType([field for field in schema if field.name != "alerted"]),
        )
        self.counters = KeyedTable(
            spark, counters, ["customer_id"], schema, ordered=True
        )
        self.threshold = threshold

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint_dataframe(customers.sum_units_bought(df))
        prev_counters = self.counters.read(
            before=batch_id, keys=batch_totals.select("customer_id")
        )
        self.counters.write(
            customers.update_counters(prev_counters, batch_totals, self.threshold),
            batch_id,
        )
        super().write(
            self.counters.written(batch_id).where("alerted").drop("alerted"), batch_id
        )

    def superseded(self) -> list[str]:
        return self.counters.superseded()


@dataclass(kw_only=True)
class CustomerVolumeAlerts(FromParquet, TableJob):
    """Emit an alert whenever a customer has bought ``threshold`` units since their previous alert.

    Each micro-batch is pre-aggregated per customer before updating the counters. This avoids the skew of
    a stateful Python operator, which would receive all of the largest customer's lines in one task.
    """

    threshold: int = 500

    def stream(self) -> DataFrame:
        purchases = self.read_source().where("customer_id IS NOT NULL AND quantity > 0")
        return purchases.select("customer_id", "quantity", "delivery_no")

    def open_table(self, schema: StructType) -> Table:
        return _AlertSink(
            self.spark, self.target, f"{self.checkpoint}/counters", self.threshold
        )


class _MatchedReturnsSink(KeyedTable):
    """Upserts the returns affected by each micro-batch.

    Lines can arrive arbitrarily late, so every sale must be retained. A columnar ledger is much cheaper
    than the state store of a stream-stream join, which would also emit every matching pair. Each micro-batch
    reads only the date partitions within ``days`` of its own transactions.
    """

    mode = "append"

    def __init__(self, spark: SparkSession, path: str, ledger: str, days: int):
        keys = [*customers.PURCHASE_KEYS, "returned_at"]
        super().__init__(
            spark, path, keys, StructType.fromDDL(customers.MATCHED_RETURN_SCHEMA)
        )
        self.ledger = DatePartitionedLog(
            spark, ledger, customers.TRADE_SCHEMA, customers.PURCHASE_KEYS
        )
        self.days = days

    def write(self, df: DataFrame, batch_id: int) -> None:
        trades = checkpoint_dataframe(
            customers.aggregate_trades(df).withColumn(
                DAY_NO_COLUMN, F.unix_date(F.col("traded_at").cast("date"))
            )
        )
        scan_days = {
            day + offset
            for day in self.ledger.days_of(trades)
            for offset in range(-self.days, self.days + 1)
        }
        super().write(
            customers.match_returns(
                self.ledger.read(scan_days, before=batch_id), trades, self.days
            ),
            batch_id,
        )
        self.ledger.write(trades, batch_id)


@dataclass(kw_only=True)
class ReturnsMatchedToSales(FromParquet, TableJob):
    """Match returns to the customer's purchases of the product in the preceding ``days``, in any arrival order."""

    days: int = 14

    def stream(self) -> DataFrame:
        return self.read_source().select(
            *customers.PURCHASE_KEYS, "invoice_timestamp", "quantity"
        )

    def open_table(self, schema: StructType) -> Table:
        return _MatchedReturnsSink(
            self.spark, self.target, f"{self.checkpoint}/ledger", self.days
        )


class RollingCustomers(FromParquet, ToKeyedTable):
    """Estimate distinct customers per country by day and trailing week, from one small sketch per day."""

    keys = ("invoice_date", "country")

    # Number of 16 KB sketches a task can hold before falling back to sort-based aggregation.
    settings = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}

    def stream(self) -> DataFrame:
        return sketches.daily_customer_sketches(self.read_source())

    def result(self) -> DataFrame:
        return sketches.rolling_customers(self.table.read())


def learn_segments(lines: DataFrame, model: str, segments: int = 4) -> DataFrame:
    """Fit a segmentation model on invoice lines, save it to ``model``, and return each customer's segment."""
    profiles = checkpoint_dataframe(customers.build_customer_profiles(lines))
    fitted_model = SegmentModel.fit(profiles, segments)
    fitted_model.save(lines.sparkSession, model)
    return fitted_model.assign(profiles)


def assign_segments(lines: DataFrame, model: str) -> DataFrame:
    """Assign each customer in ``lines`` to a segment using a saved model."""
    return SegmentModel.load(lines.sparkSession, model).assign(
        customers.build_customer_profiles(lines)
    )
