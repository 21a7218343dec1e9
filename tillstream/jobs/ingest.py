"""Jobs that ingest raw CSV files into tables and maintain output directories."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.jobs.base import (
    FromParquet,
    FromRawLines,
    TableJob,
    ToAppendTable,
    ToKeyedTable,
)
from tillstream.operators import csv_files, json_shapes
from tillstream.operators.aggregates import aggregate
from tillstream.operators.rows import parse_csv, stamp_processing_time
from tillstream.schemas import (
    AIR_DOCUMENTS_SCHEMA,
    INVOICE_LINES_SCHEMA,
    INVOICE_SHORT_LAYOUT,
    NUMBERED_LINES_SCHEMA,
    INVOICE_LAYOUT,
    INVOICE_ALPHANUMERIC_LAYOUT,
    CsvLayout,
)
from tillstream.sources.files import (
    csv_stream,
    line_stream_with_metadata,
    numbered_line_stream,
    parquet_stream,
)
from tillstream.sources.topics import Subscription, open_broker
from tillstream.storage import checkpoint_dataframe
from tillstream.streaming.runner import RunningQueries
from tillstream.streaming.sinks import persisted
from tillstream.streaming.state import last_committed_batch
from tillstream.streaming.tables import (
    AppendTable,
    BatchLog,
    PartitionedTable,
    Table,
    create_empty_df,
)


class NumberCsvLines(TableJob):
    """Archive incoming files as a table of numbered lines, so they can be reloaded or republished.

    A large file can be split across any number of tasks. Lines with invalid UTF-8 are stored in ``bad_bytes``.
    """

    def stream(self) -> DataFrame:
        return line_stream_with_metadata(
            self.spark, self.source, max_files=self.max_files
        )

    def open_table(self, schema: StructType) -> Table:
        def prepare_lines(lines_df: DataFrame) -> DataFrame:
            return csv_files.separate_invalid_utf8(csv_files.add_line_numbers(lines_df))

        return BatchLog(
            self.spark,
            self.target,
            prepare_lines(create_empty_df(self.spark, schema)).schema,
            prepare=prepare_lines,
        )


@dataclass(kw_only=True)
class LoadInvoiceTable(ToAppendTable):
    """Load both CSV feeds, skipping headers, into one table partitioned by invoice date.

    ``source`` contains the ten-field files and ``short_source`` the nine-field files. If ``numbered`` is set,
    both directories contain archives of numbered lines instead of raw CSV files.
    """

    short_source: str
    numbered: bool = False

    partition_by = "invoice_date"

    def stream(self) -> DataFrame:
        long_feed_df = self._feed("invoice_csv", self.source, INVOICE_LAYOUT)
        short_feed_df = self._feed(
            "invoice_csv_short", self.short_source, INVOICE_SHORT_LAYOUT
        )
        return long_feed_df.unionByName(short_feed_df, allowMissingColumns=True)

    def _feed(self, feed_name: str, path: str, layout: CsvLayout) -> DataFrame:
        if self.numbered:
            lines_df = numbered_line_stream(self.spark, path, max_files=self.max_files)
            records_df = parse_csv(
                lines_df.where(csv_files.is_record()), F.col("raw_line"), layout
            )
        else:
            records_df = csv_stream(
                self.spark, path, layout, max_files=self.max_files, header=True
            )
        return records_df.select(F.lit(feed_name).alias("feed"), "*")


class _ValidatedLineSink(BatchLog):
    """Sink that parses each micro-batch once, writing valid lines to the table and invalid ones to ``rejected``."""

    def __init__(
        self, spark: SparkSession, path: str, quarantine: str, layout: CsvLayout
    ):
        self.layout = layout
        validated_df = csv_files.validate_lines(
            create_empty_df(spark, StructType.fromDDL(NUMBERED_LINES_SCHEMA)), layout
        )
        rejected_df = validated_df.select(
            "file_id", "line_no", "raw_line", "field_count", "reason", "bad_fields"
        )
        super().__init__(spark, path, self._accepted(validated_df).schema)
        self.rejected = BatchLog(spark, quarantine, rejected_df.schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            batch_df
            if "line_no" in batch_df.columns
            else csv_files.add_line_numbers(batch_df)
        )
        raw_if_rejected = F.when(F.isnotnull("reason"), F.col("raw_line"))
        with persisted(
            csv_files.validate_lines(lines_df, self.layout).withColumn(
                "raw_line", raw_if_rejected
            )
        ) as validated_df:
            super().write(self._accepted(validated_df), batch_id)
            self._reject(validated_df, batch_id)

    def _accepted(self, validated_df: DataFrame) -> DataFrame:
        return validated_df.where("reason IS NULL").select(
            "file_id", "line_no", *self.layout
        )

    def _reject(self, validated_df: DataFrame, batch_id: int) -> None:
        self.rejected.write(
            validated_df.where("reason IS NOT NULL").select(self.rejected.schema.names),
            batch_id,
        )


@dataclass(kw_only=True)
class QuarantineCsvLines(FromRawLines, TableJob):
    """Parse lines that match the ten-field layout, and quarantine those that would silently lose data."""

    quarantine: str

    layout: ClassVar[CsvLayout] = INVOICE_LAYOUT

    def stream(self) -> DataFrame:
        return self.read_source()

    def open_table(self, schema: StructType) -> Table:
        return _ValidatedLineSink(self.spark, self.target, self.quarantine, self.layout)

    def rejected(self) -> DataFrame:
        return self.table.rejected.read()


class _UpgradedLineSink(_ValidatedLineSink):
    """Validating sink that adds an ``origin`` column. Its first micro-batch is backfilled from the old table."""

    def take_over(self, old_sink: _ValidatedLineSink, last_batch_id: int) -> None:
        """Migrate the old rows and revalidate the old quarantine, skipping uncommitted batches after ``last_batch_id``."""
        if not all(
            last_batch_id in log.batches() for log in (old_sink, old_sink.rejected)
        ):
            raise FileNotFoundError(
                f"{old_sink.path} and {old_sink.rejected.path} are not what the stopped job wrote"
            )
        loaded_df, rejected_df = (
            log.read_batches(log.batches(before=last_batch_id + 1))
            for log in (old_sink, old_sink.rejected)
        )
        cast_df = loaded_df.withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in self.layout.items()
            }
        )
        revalidated_df = csv_files.validate_lines(rejected_df, self.layout)
        self._reject(revalidated_df, last_batch_id)
        migrated_df = self._accepted(
            cast_df.withColumn("reason", F.lit(None)), "migrated"
        )
        BatchLog.write(
            self,
            migrated_df.union(self._accepted(revalidated_df, "recovered")),
            last_batch_id,
        )

    def _accepted(self, validated_df: DataFrame, origin: str = "streamed") -> DataFrame:
        return (
            super()
            ._accepted(validated_df)
            .select("file_id", "line_no", F.lit(origin).alias("origin"), *self.layout)
        )


@dataclass(kw_only=True)
class UpgradeCsvLoad(QuarantineCsvLines):
    """Resume a stopped quarantine job with invoice and stock codes as strings, recovering lines that become valid.

    Reuses the stopped job's ``source`` and ``checkpoint``, so no file is reprocessed. That job's table and
    quarantine, ``old_target`` and ``old_quarantine``, are read on the first start and never modified.
    """

    old_target: str
    old_quarantine: str

    layout = INVOICE_ALPHANUMERIC_LAYOUT

    def open_table(self, schema: StructType) -> Table:
        return _UpgradedLineSink(self.spark, self.target, self.quarantine, self.layout)

    def start(self, trigger: str | None = None) -> RunningQueries:
        if {self.target, self.quarantine} & {self.old_target, self.old_quarantine}:
            raise ValueError(
                "the upgraded table and quarantine need folders of their own"
            )
        last_batch_id = last_committed_batch(self.spark, self.checkpoint)
        if last_batch_id is not None and not self.table.has_output():
            old_sink = _ValidatedLineSink(
                self.spark,
                self.old_target,
                self.old_quarantine,
                QuarantineCsvLines.layout,
            )
            self.table.take_over(old_sink, last_batch_id)
        return super().start(trigger)


@dataclass(kw_only=True)
class JsonSchemaDrift(ToKeyedTable):
    """Profile the fields and types in both JSON feeds, to help define their schemas and detect schema drift.

    One feed is the fetched air-quality documents in ``source``; the other is all topics on ``broker``.
    """

    broker: str

    keys = json_shapes.FIELD_KEYS

    def stream(self) -> DataFrame:
        responses_df = parquet_stream(
            self.spark, self.source, AIR_DOCUMENTS_SCHEMA, max_files=self.max_files
        )
        records_df = open_broker(self.spark, self.broker).subscribe(
            Subscription(None, max_files=self.max_files)
        )
        air_quality_df = responses_df.selectExpr(
            "'air' AS feed", "fetched_at AS seen_at", "binary(body) AS body"
        )
        return json_shapes.profile_json_fields(
            air_quality_df.union(
                records_df.selectExpr("'topic'", "sent_at", "msg_value")
            )
        )


class StampLines(FromParquet, ToAppendTable):
    """Add the micro-batch processing time to each typed invoice line."""

    def stream(self) -> DataFrame:
        return stamp_processing_time(self.read_source())


class ExportLinesToJson(FromParquet, ToAppendTable):
    """Append typed invoice lines, with all columns, to a directory of JSON files."""

    file_format = "json"

    def stream(self) -> DataFrame:
        return self.read_source()


def compact_json_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compact a stream's JSON invoice lines into a date-partitioned table and return control totals.

    Only files committed by the stream are read, and the table's row count is reconciled with their
    line count. Each date partition is fully overwritten, so compaction is idempotent. The table is
    scanned only once, as its row count is derived from the control totals.
    """
    schema = StructType.fromDDL(INVOICE_LINES_SCHEMA)
    lines_df = AppendTable(spark, source, schema, file_format="json").read()
    raw_lines_df = AppendTable(spark, source, file_format="text").read()
    table = PartitionedTable(spark, target, "invoice_date", schema)
    table.replace(lines_df)

    daily_totals_df = aggregate(
        table.read().withColumn("file", F.input_file_name()),
        ["invoice_date"],
        line_count=F.count("*"),
        total_quantity=F.sum("quantity"),
        description_bytes=F.sum(F.octet_length("description")),
        last_event=F.max("invoice_timestamp"),
        file_count=F.count_distinct("file"),
    )
    control_totals_df = checkpoint_dataframe(daily_totals_df)
    source_count, (target_count,) = (
        raw_lines_df.count(),
        control_totals_df.select(F.zeroifnull(F.sum("line_count"))).first(),
    )
    if source_count != target_count:
        raise RuntimeError(
            f"{source} has {source_count} rows, but {target} has {target_count}"
        )
    return control_totals_df
