"""Filters, running aggregates and windowed aggregates over streams of invoice CSV files."""

from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.jobs.base import (
    BranchedJob,
    FromCsv,
    TableJob,
    ToAppendTable,
    ToKeyedTable,
    ToSnapshotTable,
)
from tillstream.operators import retail
from tillstream.operators.aggregates import aggregate
from tillstream.operators.rows import filter_rows, project
from tillstream.operators.windows import processing_time_agg, window_agg
from tillstream.schemas import INVOICE_SHORT_LAYOUT, INVOICE_TIMESTAMP_LAYOUT
from tillstream.sources.files import list_pending_files
from tillstream.streaming import state
from tillstream.streaming.runner import DRAIN_TRIGGER, RunningQueries
from tillstream.streaming.sinks import Sink
from tillstream.streaming.tables import BatchLog, KeyedTable, SnapshotTable, Table


@dataclass(kw_only=True)
class CountryInvoiceLines(FromCsv, ToAppendTable):
    """Filter typed invoice lines to one country, keeping all columns and parsing the invoice date as a timestamp."""

    country: str = "United Kingdom"
    max_files: int | None = None

    layout = INVOICE_TIMESTAMP_LAYOUT

    def stream(self) -> DataFrame:
        return filter_rows(self.read_source(), F.col("country") == self.country)


@dataclass(kw_only=True)
class OrderDetails(FromCsv, ToAppendTable):
    """Select order details, excluding customer columns, from one country's lines with quantity above one."""

    country: str = "France"
    max_files: int | None = None

    def stream(self) -> DataFrame:
        lines = filter_rows(
            self.read_source(), F.col("country") == self.country, "quantity > 1"
        )
        return project(
            lines, keep=["invoice_no", "stock_code", "description", "quantity"]
        )


class CountryLineCounts(FromCsv, ToSnapshotTable):
    """Maintain a running line count per country."""

    def stream(self) -> DataFrame:
        return retail.lines_per_country(self.read_source())


class ResumeCountryLineCounts(CountryLineCounts):
    """Resume a stopped country count after snapshotting its state operator metadata and checkpointed counts."""

    @cached_property
    def _counts_at_stop(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.checkpoint}/counts_at_stop")

    @cached_property
    def operators_at_stop(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.checkpoint}/operators_at_stop")

    def start(self, trigger: str | None = None) -> RunningQueries:
        saved_counts = state.read_state(self.spark, self.checkpoint).toDF(
            "saved_country", "saved_count"
        )
        batch_id = state.last_committed_batch(self.spark, self.checkpoint)
        self.operators_at_stop.write(
            state.read_state_metadata(self.spark, self.checkpoint), batch_id
        )
        self._counts_at_stop.write(saved_counts, batch_id)
        if self.preview_rows:
            self.operators_at_stop.written(batch_id).show(truncate=False)
        return super().start(trigger)

    def result(self) -> DataFrame:
        """Return each country's ``count_at_stop`` and current line count."""
        joined = self.table.read().join(
            self._counts_at_stop.read(), F.expr("country <=> saved_country"), "left"
        )
        return joined.select(
            "country", F.zeroifnull("saved_count").alias("count_at_stop"), "line_count"
        )


class InvoiceQuantityTotals(FromCsv, ToKeyedTable):
    """Maintain a running total of quantity per invoice."""

    keys = ("invoice_no",)

    def stream(self) -> DataFrame:
        return retail.quantity_per_invoice(self.read_source())


class BulkPriceAverages(FromCsv, ToSnapshotTable):
    """Maintain a running average unit price per invoice date and country for lines with quantity above ten."""

    def stream(self) -> DataFrame:
        return retail.bulk_price_per_day(self.read_source())


@dataclass(kw_only=True)
class ScheduledBulkPriceAverages(BulkPriceAverages):
    """Update the bulk price averages from pending files, then stop. Intended for scheduled runs."""

    max_files: int | None = 2
    trigger: str | None = DRAIN_TRIGGER


class ConcurrentRetailAggregates(FromCsv, BranchedJob):
    """Compute invoice totals, bulk price averages and country counts concurrently from one source."""

    def branches(self) -> dict[str, tuple[DataFrame, Sink]]:
        lines = self.read_source()
        sums = retail.quantity_per_invoice(lines)
        averages = retail.bulk_price_per_day(lines)
        counts = retail.lines_per_country(lines)
        return {
            "sum": (
                sums,
                KeyedTable(
                    self.spark, f"{self.target}/sum", ["invoice_no"], sums.schema
                ),
            ),
            "average": (
                averages,
                SnapshotTable(self.spark, f"{self.target}/average", averages.schema),
            ),
            "count": (
                counts,
                SnapshotTable(self.spark, f"{self.target}/count", counts.schema),
            ),
        }

    def result(self) -> DataFrame:
        """Union the three results, tagged with ``query_name``, filling missing columns with nulls."""
        results = [
            query.sink.read().withColumn("query_name", F.lit(name))
            for name, query in self.branch.items()
        ]
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
        )
        return combined.select(
            "query_name",
            "invoice_no",
            "invoice_date",
            "country",
            "total_quantity",
            "avg_unit_price",
            "line_count",
        )


@dataclass(kw_only=True)
class HourlyPriceSums(FromCsv, ToSnapshotTable):
    """Sum unit prices per country and hourly event-time window. Late lines always update their window."""

    max_files: int | None = 2

    def stream(self) -> DataFrame:
        return retail.hourly_price_sums(self.read_source())


@dataclass(kw_only=True)
class SlidingPriceSums(FromCsv, ToSnapshotTable):
    """Sum the nine-column feed's unit prices per country in sliding one-hour windows, optionally for one country."""

    country: str | None = None
    slide: str = "15 minutes"
    max_files: int | None = 2

    layout = INVOICE_SHORT_LAYOUT

    def stream(self) -> DataFrame:
        lines = self.read_source()
        if self.country is not None:
            lines = filter_rows(lines, F.col("country") == self.country)
        return retail.hourly_price_sums(lines, slide=self.slide)


class _ArrivalWindowSink(BatchLog):
    """Writes closed windows as JSON and keeps open ones in a small checkpoint table, with the watermark in each row.

    Spark reads files in modification time order, which differs from arrival order for restored files, so its
    watermark would advance past pending files. This sink caps its watermark at the earliest pending arrival time.
    """

    _KEYS = ("window_start", "window_end", "invoice_date")
    _WINDOW = "window_start timestamp_ntz, window_end timestamp_ntz, invoice_date date"
    _SUMS = "price_sum double, price_count bigint, newest timestamp_ntz, watermark timestamp_ntz"

    def __init__(
        self, spark: SparkSession, path: str, source: str, checkpoint: str, window: str
    ):
        super().__init__(
            spark,
            path,
            StructType.fromDDL(f"{self._WINDOW}, avg_unit_price double"),
            file_format="json",
        )
        state_schema = StructType.fromDDL(f"{self._WINDOW}, {self._SUMS}")
        self._sums = SnapshotTable(
            spark, f"{checkpoint}/window_sums", state_schema, keep=2
        )
        self.source = source
        self.checkpoint = checkpoint
        self.window = window

    def open_windows(self, before: int | None = None) -> DataFrame:
        return self._sums.read(before).where("window_end > watermark")

    def superseded(self) -> list[str]:
        return self._sums.superseded()

    def write(self, df: DataFrame, batch_id: int) -> None:
        price_aggs = {
            "price_sum": F.sum("unit_price"),
            "price_count": F.count("unit_price"),
        }
        new_sums = window_agg(
            df,
            "arrived_at",
            self.window,
            ["invoice_date"],
            **price_aggs,
            newest=F.max("arrived_at"),
        )
        combined = self.open_windows(before=batch_id).unionByName(
            new_sums, allowMissingColumns=True
        )
        aggs = {name: F.sum(name) for name in price_aggs} | {
            name: F.max(name) for name in ("newest", "watermark")
        }

        # There is only one row per open window and date, so a single partition is enough.
        all_rows = Window.partitionBy()
        min_pending = (
            list_pending_files(df.sparkSession, self.source, self.checkpoint)
            .select(F.min("arrived_at"))
            .scalar()
        )
        prev_watermark = F.coalesce(
            F.max("watermark").over(all_rows),
            clock.from_micros(F.lit(clock.MIN_TIMESTAMP_MICROS)),
        )
        watermark = F.greatest(
            prev_watermark, F.least(F.max("newest").over(all_rows), min_pending)
        )
        sums = aggregate(combined, self._KEYS, **aggs).withColumns(
            {"before": prev_watermark, "watermark": watermark}
        )
        self._sums.write(sums.where("window_end > before").drop("before"), batch_id)

        closed_windows = self._sums.written(batch_id).where("window_end <= watermark")
        super().write(
            closed_windows.select(
                *self._KEYS, F.try_divide(*price_aggs).alias("avg_unit_price")
            ),
            batch_id,
        )


@dataclass(kw_only=True)
class ArrivalWindowPrices(FromCsv, TableJob):
    """Append the average unit price per invoice date and file arrival-time window as JSON.

    A window is emitted and its state evicted once a file has arrived after its end and none of its files
    are pending. Results therefore do not depend on when a backlog is processed or on the batch size.
    A later file whose arrival time falls in an already closed window is dropped as late data.
    """

    window: str = "10 seconds"

    with_arrival = True

    def stream(self) -> DataFrame:
        return self.read_source().select("arrived_at", "invoice_date", "unit_price")

    def open_table(self, schema: StructType) -> Table:
        return _ArrivalWindowSink(
            self.spark, self.target, self.source, self.checkpoint, self.window
        )


@dataclass(kw_only=True)
class WallClockWindowPrices(FromCsv, ToAppendTable):
    """Append the average unit price per invoice date and processing-time window as JSON."""

    window: str = "10 seconds"
    trigger: str | None = "2 seconds"

    file_format = "json"

    def stream(self) -> DataFrame:
        return processing_time_agg(
            self.read_source(),
            self.window,
            ["invoice_date"],
            avg_unit_price=F.avg("unit_price"),
        )

    def run_until_idle(self) -> Self:
        """Drain the input, since heartbeats keep the query from going idle. The next run emits windows left open."""
        return self.drain()
