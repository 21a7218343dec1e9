"""Event-time windows and late data handling for typed invoice lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.jobs.base import FromParquet, TableJob, ToAppendTable, ToKeyedTable
from tillstream.operators import retail
from tillstream.operators.aggregates import aggregate, sum_by, top_per_group
from tillstream.operators.lateness import filter_late_lines
from tillstream.operators.windows import window_agg
from tillstream.storage import StoragePath
from tillstream.streaming.tables import BatchLog, KeyedTable, Table, create_empty_df


@dataclass(kw_only=True)
class ClosedHourlyWindows(FromParquet, ToAppendTable):
    """Emit hourly aggregates per country once, when the watermark closes the window, so state stays bounded.

    The watermark is the maximum event time of all previous micro-batches minus ``delay``. Lines for
    closed windows are dropped; use :class:`LateLines` to capture them.
    """

    delay: str = "0 seconds"

    # By default, Spark filters late rows using the previous batch's watermark to support chained aggregations.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

    def stream(self) -> DataFrame:
        return retail.hourly_price_sums(
            self.read_source(), watermark=self.delay, line_count=F.count("*")
        )


class _LateLineSink(BatchLog):
    """Logs late rows, which Spark drops silently, by tracking its own watermark in one small file per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, lines: StructType, marks: str, delay: int
    ):
        super().__init__(
            spark,
            path,
            filter_late_lines(
                create_empty_df(spark, lines), clock.MIN_TIMESTAMP_MICROS
            ).schema,
        )
        self.marks = marks
        self.delay = delay

    def write(self, df: DataFrame, batch_id: int) -> None:
        prev_max_ts = (
            int(self._mark(batch_id - 1).read_text())
            if batch_id
            else clock.MIN_TIMESTAMP_MICROS
        )
        metrics = Observation()
        max_ts = F.greatest(
            clock.to_micros(F.max("invoice_timestamp")), F.lit(prev_max_ts)
        )
        super().write(
            filter_late_lines(
                df.observe(metrics, max_ts.alias("newest")), prev_max_ts - self.delay
            ),
            batch_id,
        )
        self._mark(batch_id).write_text(str(metrics.get["newest"]))

    def _mark(self, batch_id: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.marks}/{batch_id}")


@dataclass(kw_only=True)
class LateLines(FromParquet, TableJob):
    """Capture lines that arrive after their hourly window closes, with all columns and the watermark at arrival."""

    delay_seconds: int = 0

    def stream(self) -> DataFrame:
        return self.read_source()

    def open_table(self, schema: StructType) -> Table:
        watermark_dir = f"{self.checkpoint}/newest_event"
        return _LateLineSink(
            self.spark,
            self.target,
            schema,
            watermark_dir,
            self.delay_seconds * clock.SECOND,
        )


class _HourlyRevisionSink(KeyedTable):
    """Upserts hourly aggregates and logs changes from the previous version to ``revisions``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(
            spark, f"{path}/figures", ["window_start", "country"], schema, ordered=True
        )
        empty_df = create_empty_df(spark, schema)
        self.revisions = BatchLog(
            spark,
            f"{path}/revisions",
            retail.hourly_revisions(empty_df, empty_df).schema,
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        updated = self.written(batch_id)
        previous = self.read(before=batch_id, keys=updated.select(self.keys))
        self.revisions.write(retail.hourly_revisions(previous, updated), batch_id)


class HourlyWindowRevisions(FromParquet, TableJob):
    """Maintain hourly aggregates that accept arbitrarily late data, and log every revision to a published window."""

    def stream(self) -> DataFrame:
        return retail.hourly_price_sums(
            self.read_source(),
            delivery_no=F.max("delivery_no"),
            line_count=F.count("*"),
        )

    def open_table(self, schema: StructType) -> Table:
        return _HourlyRevisionSink(self.spark, self.target, schema)

    def revisions(self) -> DataFrame:
        return self.table.revisions.read()


class HourlyToDailyRollup(FromParquet, ToKeyedTable):
    """Maintain hourly aggregates per country, and report a daily rollup with each day's peak hour."""

    keys = ("window_start", "country")

    def stream(self) -> DataFrame:
        return retail.hourly_price_sums(
            self.read_source(),
            line_count=F.count("*"),
            price_count=F.count("unit_price"),
        )

    def result(self) -> DataFrame:
        return retail.roll_up_to_daily(self.table.read())


def _aggregate_weekly_windows(days: DataFrame) -> DataFrame:
    """Sum daily totals into sliding seven-day windows, returning only windows that contain a changed day."""
    aggs = {
        "units": F.sum("units"),
        "line_count": F.sum("line_count"),
        "is_changed": F.some("is_changed"),
    }
    weekly_totals = window_agg(
        days, "day", "7 days", ["stock_code"], slide="1 day", **aggs
    )
    return weekly_totals.where("is_changed").drop("is_changed")


class _WeeklyWindowSink(KeyedTable):
    """Builds weekly windows from daily product totals, so each line is aggregated once instead of once per window."""

    def __init__(self, spark: SparkSession, path: str, ledger: str, days: StructType):
        schema = _aggregate_weekly_windows(
            create_empty_df(spark, days).withColumn("is_changed", F.lit(True))
        ).schema
        super().__init__(spark, path, ["window_start", "stock_code"], schema)
        self.days = KeyedTable(spark, ledger, ["day", "stock_code"], days, ordered=True)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.days.write(df, batch_id)
        changed_keys = self.days.written(batch_id).select(
            *self.days.keys, F.lit(True).alias("is_changed")
        )
        day_offsets = changed_keys.selectExpr("*", "explode(sequence(-6, 6)) AS step")
        daily_totals = self.days.read(
            keys=day_offsets.selectExpr(
                "day + make_dt_interval(step) AS day", "stock_code"
            )
        )
        super().write(
            _aggregate_weekly_windows(
                daily_totals.join(changed_keys, self.days.keys, "left")
            ),
            batch_id,
        )

    def superseded(self) -> list[str]:
        return super().superseded() + self.days.superseded()


class ProductWeekUnits(FromParquet, TableJob):
    """Track units sold per product in seven-day windows that slide daily, upserting those that change."""

    def stream(self) -> DataFrame:
        day = F.col("invoice_timestamp").cast("date").cast("timestamp_ntz").alias("day")
        sales = retail.filter_product_sales(self.read_source())
        return aggregate(
            sales, [day, "stock_code"], units=F.sum("quantity"), line_count=F.count("*")
        )

    def open_table(self, schema: StructType) -> Table:
        return _WeeklyWindowSink(
            self.spark, self.target, f"{self.checkpoint}/days", schema
        )


@dataclass(kw_only=True)
class DailyTopProducts(FromParquet, ToKeyedTable):
    """Track units sold per day, country and product, and report the top products per day and country."""

    top: int = 5

    keys = ("event_date", "country", "stock_code")

    def stream(self) -> DataFrame:
        sales = retail.filter_product_sales(self.read_source())
        sales_with_date = sales.withColumn(
            "event_date", F.col("invoice_timestamp").cast("date")
        )
        return sum_by(sales_with_date, self.keys, "quantity", "units")

    def result(self) -> DataFrame:
        group_cols = ["event_date", "country"]
        ranked = top_per_group(
            self.table.read(), group_cols, [F.desc("units"), "stock_code"], self.top
        )
        return ranked.select(*group_cols, "rank_no", "stock_code", "units")
