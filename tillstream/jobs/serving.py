"""Serving tables for downstream systems, maintained from a stream of typed invoice lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.jobs.base import FromParquet, TableJob, ToKeyedTable
from tillstream.operators import retail
from tillstream.operators.aggregates import aggregate
from tillstream.streaming.keyed_store import KeyedStore, to_entries
from tillstream.streaming.sinks import BatchSink, persisted
from tillstream.streaming.tables import (
    DAY_NO_COLUMN,
    BatchLog,
    DatePartitionedLog,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
    Table,
    create_empty_df,
)


class InvoiceSummaries(FromParquet, ToKeyedTable):
    """Maintain a table of invoice totals, upserting only the invoices affected by each micro-batch."""

    keys = ("invoice_no",)

    def stream(self) -> DataFrame:
        return retail.summarize_invoices(self.read_source())


class _DeduplicatingSink(BatchLog):
    """Sink that deduplicates lines against the digests recorded by earlier micro-batches.

    Duplicates share an invoice date, so digests are partitioned by date and a micro-batch reads only its own dates.
    Lines are read and hashed once. Reused DataFrames are persisted to disk to leave memory for sorting.
    """

    def __init__(self, spark: SparkSession, path: str, ledger: str, lines: StructType):
        self.seen = DatePartitionedLog(spark, ledger, "digest binary")
        super().__init__(
            spark,
            path,
            retail.deduplicate_lines(
                create_empty_df(spark, lines), self.seen.read([], 0)
            ).schema,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        epoch_day = F.zeroifnull(F.unix_date("invoice_date")).alias(DAY_NO_COLUMN)
        with persisted(batch_df, StorageLevel.DISK_ONLY):
            seen_digests_df = self.seen.read(
                self.seen.days_of(batch_df.select(epoch_day)), before=batch_id
            )
            with persisted(
                retail.deduplicate_lines(batch_df, seen_digests_df, with_digest=True),
                StorageLevel.DISK_ONLY,
            ) as new_lines_df:
                super().write(new_lines_df.drop("digest"), batch_id)
                self.seen.write(new_lines_df.select("digest", epoch_day), batch_id)


class DeduplicateInvoiceLines(FromParquet, TableJob):
    """Deduplicate invoice lines, however late a line or file is redelivered. Stores a 32-byte digest per unique line."""

    # Without this, Spark does not coalesce the small partitions of a persisted result, and each would become a file.
    settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

    def stream(self) -> DataFrame:
        return self.read_source().drop("arrived_at")

    def open_table(self, schema: StructType) -> Table:
        return _DeduplicatingSink(
            self.spark, self.target, f"{self.checkpoint}/seen", schema
        )


class _PartitionOverwriteSink(PartitionedTable, BatchSink, Table):
    """Idempotent sink for a partitioned table: a replayed micro-batch overwrites the same partitions."""

    def written(self, batch_id: int) -> DataFrame:
        return self.read()

    def has_output(self) -> bool:
        return self.exists()


class _RevenueSink(_PartitionOverwriteSink):
    """Sink that recomputes daily revenue from an invoice ledger, so an invoice spanning micro-batches counts once."""

    mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, ledger: str, invoices: StructType
    ):
        super().__init__(
            spark,
            path,
            "invoice_date",
            retail.revenue_per_day(create_empty_df(spark, invoices)).schema,
        )
        self.ledger = KeyedTable(
            spark,
            ledger,
            ["invoice_date", "country", "invoice_no"],
            invoices,
            ordered=True,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.write(batch_df, batch_id)
        affected_dates_df = self.ledger.written(batch_id).select("invoice_date")
        self.replace(retail.revenue_per_day(self.ledger.read(keys=affected_dates_df)))

    def superseded(self) -> list[str]:
        return self.ledger.superseded()


class DailyCountryRevenue(FromParquet, TableJob):
    """Maintain a date-partitioned table of sales and refunds per country, recomputing days with late-arriving lines."""

    def stream(self) -> DataFrame:
        return retail.revenue_per_invoice(self.read_source())

    def open_table(self, schema: StructType) -> Table:
        return _RevenueSink(
            self.spark, self.target, f"{self.checkpoint}/ledger", schema
        )


class _DeliverySnapshotSink(_PartitionOverwriteSink):
    """Sink that writes the complete result to the partition for its highest ``delivery_no``."""

    mode = "complete"

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            (latest_delivery_no,) = batch_df.select(F.max("delivery_no")).first()
            self.replace(
                batch_df.withColumn(
                    "delivery_no", F.lit(latest_delivery_no).cast("int")
                )
            )


class CountryCountSnapshots(FromParquet, TableJob):
    """Store a full snapshot of the running counts per country after each delivery."""

    def stream(self) -> DataFrame:
        counts_df = aggregate(
            self.read_source(),
            ["country"],
            delivery_no=F.max("delivery_no"),
            line_count=F.count("*"),
        )
        return counts_df.select("delivery_no", "country", "line_count")

    def open_table(self, schema: StructType) -> Table:
        return _DeliverySnapshotSink(self.spark, self.target, "delivery_no", schema)


class _SnapshotViewSink(SnapshotTable):
    """Sink that exposes the latest snapshot as a view. Unlike a memory sink, it is restored immediately on restart."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, view: str):
        super().__init__(spark, path, schema)
        self.view = view
        self._publish()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write(batch_df, batch_id)
        self._publish()

    def _publish(self) -> None:
        metrics_df = self.read()
        total_lines = metrics_df.select(F.sum("line_count")).scalar()
        metrics_df.withColumn(
            "line_share", F.col("line_count") / total_lines
        ).createOrReplaceGlobalTempView(self.view)


@dataclass(kw_only=True)
class LiveCountryBoard(FromParquet, TableJob):
    """Periodically refresh per-country metrics for dashboards to query as ``global_temp.<name>``."""

    trigger: str | None = "10 seconds"

    def stream(self) -> DataFrame:
        return aggregate(
            self.read_source(),
            ["country"],
            line_count=F.count("*"),
            total_quantity=F.sum("quantity"),
            latest_event=F.max("invoice_timestamp"),
        )

    def open_table(self, schema: StructType) -> Table:
        return _SnapshotViewSink(self.spark, self.target, schema, self.name)

    def result(self) -> DataFrame:
        return self.spark.table(f"global_temp.{self.table.view}")


@dataclass(kw_only=True)
class AppendToKeyedStore(FromParquet, TableJob):
    """Serialize lines as strings and append them to the keyed store at ``target``, which other writers may share.

    ``key``, ``value`` and ``where`` are columns or SQL expressions evaluated per line. The job's ``name``
    identifies the writer, so it must be unique among writers to the same store.
    """

    key: Column | str
    value: Column | str
    where: Column | str = "true"

    def stream(self) -> DataFrame:
        key, value = (
            F.expr(expr) if isinstance(expr, str) else expr
            for expr in (self.key, self.value)
        )
        return to_entries(self.read_source().where(self.where), key, value)

    def open_table(self, schema: StructType) -> Table:
        return KeyedStore(self.spark, self.target).section(self.name)


def keyed_values(
    spark: SparkSession, store: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stored value of ``keys``, or every key with its list of values if ``keys`` is empty."""
    keyed_store = KeyedStore(spark, store)
    return keyed_store.lookup(keys) if keys else keyed_store.all_values()
