"""Base classes for streaming jobs: shared configuration, sources and the three output table types."""

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.schemas import INVOICE_LINES_SCHEMA, INVOICE_LAYOUT, CsvLayout
from tillstream.sources.files import (
    csv_stream,
    line_stream_with_metadata,
    numbered_line_stream,
    parquet_stream,
)
from tillstream.sources.topics import Subscription, open_broker
from tillstream.streaming import runner
from tillstream.streaming.runner import Query, RunningQueries
from tillstream.streaming.sinks import Sink
from tillstream.streaming.tables import (
    AppendTable,
    Display,
    KeyedTable,
    SnapshotTable,
    Table,
)


@dataclass
class StreamingJob(ABC):
    """Base class for jobs that stream from ``source`` to ``target``.

    A job restarted with the same ``checkpoint`` resumes where it stopped, without data loss or
    double counting. ``max_files`` limits the files per micro-batch. For the other options, see
    :func:`tillstream.streaming.runner.start`.
    """

    spark: SparkSession
    source: str
    target: str
    checkpoint: str | None = None
    _: KW_ONLY
    max_files: int | None = None
    trigger: str | None = None
    state_partitions: int | None = None
    preview_rows: int = 20
    event_log: str | None = None
    name: str | None = None

    settings: ClassVar[Mapping[str, str]] = {}

    def __post_init__(self) -> None:
        self.name = self.name or self.default_name()
        self.checkpoint = runner.resolve_checkpoint_dir(
            self.spark, self.name, self.checkpoint
        )
        self.event_log = self.event_log or f"{self.checkpoint}/{runner.EVENTS_FOLDER}"

    @classmethod
    def default_name(cls) -> str:
        return re.sub(r"(?<!^)(?=[A-Z])", "_", cls.__name__).lower()

    @abstractmethod
    def queries(self) -> Sequence[Query]:
        """Return the specs of the job's streaming queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def superseded(self) -> list[str]:
        """List obsolete version directories from earlier runs. They are safe to delete, but the job never does so."""
        return [
            directory
            for query in self.queries()
            for directory in query.sink.superseded()
        ]

    def start(self, trigger: str | None = None) -> RunningQueries:
        return runner.start(
            self.queries(),
            trigger=trigger or self.trigger,
            state_partitions=self.state_partitions,
            preview_rows=self.preview_rows,
            event_log=self.event_log,
            settings=self.settings,
        )

    def drain(self) -> Self:
        """Process all currently available input, then stop."""
        self.start(runner.DRAIN_TRIGGER).wait()
        return self

    def run_until_idle(self) -> Self:
        """Run with the configured trigger until all input is processed, including any that arrives during the run."""
        with self.start() as running_queries:
            running_queries.catch_up()
        return self


@dataclass(kw_only=True)
class FromCsv(StreamingJob):
    """Reads invoice CSV files from the ``source`` directory. Header rows are read as data unless ``header`` is set."""

    max_files: int | None = 1
    header: bool = False

    layout: ClassVar[CsvLayout] = INVOICE_LAYOUT
    with_arrival: ClassVar[bool] = False

    def read_source(self) -> DataFrame:
        return csv_stream(
            self.spark,
            self.source,
            self.layout,
            max_files=self.max_files,
            header=self.header,
            with_arrival=self.with_arrival,
        )


@dataclass(kw_only=True)
class FromRawLines(StreamingJob):
    """Reads raw CSV lines from the ``source`` directory, or an archive of numbered lines if ``numbered`` is set."""

    numbered: bool = False

    def read_source(self) -> DataFrame:
        if self.numbered:
            return numbered_line_stream(
                self.spark, self.source, max_files=self.max_files
            )
        return line_stream_with_metadata(
            self.spark, self.source, max_files=self.max_files
        )


class FromParquet(StreamingJob):
    """Reads Parquet files from the ``source`` directory, using the invoice line schema by default."""

    source_schema: ClassVar[str] = INVOICE_LINES_SCHEMA

    def read_source(self) -> DataFrame:
        return parquet_stream(
            self.spark, self.source, self.source_schema, max_files=self.max_files
        )


@dataclass(kw_only=True)
class FromTopic(StreamingJob):
    """Reads a topic from the broker at ``source``: ``kafka://host:port`` or a directory of records.

    ``starting_offsets`` applies only to the first run; restarts resume from the checkpoint. For the
    other options, see :class:`tillstream.sources.topics.Subscription`.
    """

    topic: str = "input"
    starting_offsets: DataFrame | None = None
    max_records: int | None = None
    fail_on_data_loss: bool = True
    partitions: int | None = None

    def read_source(self) -> DataFrame:
        subscription = Subscription(
            self.topic,
            self._first_offsets(),
            self.max_files,
            self.max_records,
            self.fail_on_data_loss,
            self.partitions,
        )
        return open_broker(self.spark, self.source).subscribe(subscription)

    def _first_offsets(self) -> DataFrame | None:
        offsets_table = SnapshotTable(self.spark, f"{self.checkpoint}/starting_offsets")
        if self.starting_offsets is not None and runner.is_new(
            self.spark, self.checkpoint
        ):
            offsets_table.write(self.starting_offsets, 0)
        return offsets_table.read() if offsets_table.has_output() else None


class TableJob(StreamingJob):
    """A job with a single query that writes to a single table.

    For testing on small input, ``target`` can be ``console`` or ``memory``, provided the stream needs no
    further processing in the sink. ``display_mode`` sets the output mode for those targets.
    """

    display_mode: ClassVar[str | None] = None

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame to write."""

    @abstractmethod
    def open_table(self, schema: StructType) -> Table:
        """Open the table at ``target`` for a stream with the given schema."""

    @cached_property
    def rows(self) -> DataFrame:
        return self.stream()

    @cached_property
    def table(self) -> Table:
        if self.target not in Display.KINDS:
            return self.open_table(self.rows.schema)
        if self.display_mode is None:
            raise ValueError(
                f"{self.name} cannot write to {self.target}; it needs a lasting target"
            )
        return Display(self.spark, self.target, self.name, self.display_mode)

    def queries(self) -> Sequence[Query]:
        return [Query(self.name, self.rows, self.table, self.checkpoint)]

    def result(self) -> DataFrame:
        return self.table.read()


class ToAppendTable(TableJob):
    """Appends each row exactly once."""

    display_mode = "append"
    file_format: ClassVar[str] = "parquet"
    partition_by: ClassVar[str | None] = None

    def open_table(self, schema: StructType) -> Table:
        return AppendTable(
            self.spark,
            self.target,
            schema,
            file_format=self.file_format,
            partition_by=self.partition_by,
        )


class ToSnapshotTable(TableJob):
    """Writes a full snapshot after each micro-batch. Intended for low-cardinality aggregates."""

    display_mode = "complete"

    def open_table(self, schema: StructType) -> Table:
        return SnapshotTable(self.spark, self.target, schema)


class ToKeyedTable(TableJob):
    """Upserts the groups updated by each micro-batch. Intended for results that grow with the input."""

    display_mode = "complete"
    keys: ClassVar[Sequence[str]]

    def open_table(self, schema: StructType) -> Table:
        return KeyedTable(self.spark, self.target, self.keys, schema)


class BranchedJob(StreamingJob):
    """A job that runs several queries concurrently, each with its own checkpoint."""

    @abstractmethod
    def branches(self) -> dict[str, tuple[DataFrame, Sink]]:
        """Return each query's streaming DataFrame and sink, keyed by branch name."""

    @cached_property
    def branch(self) -> dict[str, Query]:
        return {
            name: Query(f"{self.name}_{name}", df, sink, f"{self.checkpoint}/{name}")
            for name, (df, sink) in self.branches().items()
        }

    def queries(self) -> Sequence[Query]:
        return list(self.branch.values())
