"""Persistent sinks for streaming queries. Writes run on executors and are idempotent per micro-batch.

=================  ===========  ==============================================================
Table              Output mode  Use
=================  ===========  ==============================================================
``AppendTable``    append       immutable rows: filtered records, closed windows
``BatchLog``       any          the output history of every micro-batch
``ChangeLog``      update       every version of each key, for downstream streams to consume
``SnapshotTable``  complete     a running result with few groups, rewritten every micro-batch
``KeyedTable``     update       a running result of any size; only changed rows are written
=================  ===========  ==============================================================

Readers may omit ``schema`` once these tables have been written to. Use ``PartitionedTable`` for
output that other tools must read as plain Parquet, and ``DatePartitionedLog`` for persistent job state.
"""

import re
from abc import abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillstream.operators.skew import filter_by_keys
from tillstream.storage import StoragePath
from tillstream.streaming.sinks import BatchSink, Sink, console_sink, memory_sink

BATCH_NO_COLUMN = "batch_no"
DAY_NO_COLUMN = "day_no"
_PERIOD_NO_COLUMN = "period_no"

DataFrameTransform = Callable[[DataFrame], DataFrame]
"""A batch transformation applied to a micro-batch before it is written."""

# Beyond this many change directories, listing them costs readers more than compaction would.
_MAX_PENDING_CHANGES = 1000

# Spark's default timestamp formats only have millisecond precision.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def create_empty_df(spark: SparkSession, schema: StructType | None) -> DataFrame:
    """Return an empty DataFrame for a table with no data yet. Raise ``FileNotFoundError`` if ``schema`` is None."""
    if schema is None:
        raise FileNotFoundError("nothing has been written to this table yet")
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def _rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` so that small partitions go to a single task and large ones are split.

    Without this, every task writes a file to every partition.
    """
    return df.hint("rebalance", column)


class PartitionedTable:
    """A plain Parquet table, readable by any tool and updated by dynamic partition overwrite."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.column = column
        self.schema = schema

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        writer = _rebalance_for_write(df, self.column).write.partitionBy(self.column)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def exists(self) -> bool:
        return bool(StoragePath(self.spark, f"{self.path}/{self.column}=*").matches())

    def read(self) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )


class DatePartitionedLog:
    """A log partitioned by week for efficient reads on the integer column ``day_no``.

    Each micro-batch writes one directory per week, so late records spread over many days produce few files.
    Files are sorted by day and then by ``order``, so reads can prune other weeks and skip other days.
    """

    DAYS_PER_FOLDER = 7

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(
            f"{schema}, {DAY_NO_COLUMN} int, {_PERIOD_NO_COLUMN} bigint, {BATCH_NO_COLUMN} int"
        )
        self.order = order

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch. A retry overwrites the previous attempt."""
        partition_cols = {
            _PERIOD_NO_COLUMN: F.floor(F.col(DAY_NO_COLUMN) / self.DAYS_PER_FOLDER),
            BATCH_NO_COLUMN: F.lit(batch_no),
        }
        rebalanced_df = _rebalance_for_write(
            df.withColumns(partition_cols).select(self.schema.names), _PERIOD_NO_COLUMN
        )
        writer = rebalanced_df.sortWithinPartitions(
            *partition_cols, DAY_NO_COLUMN, *self.order
        ).write.partitionBy(*partition_cols)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self, days: Collection[int], before: int) -> DataFrame:
        """Return the rows for ``days`` written by micro-batches earlier than ``before``."""
        candidate_paths = sorted(
            {
                f"{self.path}/{_PERIOD_NO_COLUMN}={day // self.DAYS_PER_FOLDER}"
                for day in days
            }
        )
        existing_paths = [
            path for path in candidate_paths if StoragePath(self.spark, path).exists()
        ]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema).drop(
                _PERIOD_NO_COLUMN, BATCH_NO_COLUMN
            )
        df = self.spark.read.load(
            existing_paths, "parquet", self.schema, basePath=self.path
        )
        day_filter = F.expr(
            f"{DAY_NO_COLUMN} IN ({', '.join(map(str, days))})"
        ) & F.col(DAY_NO_COLUMN).between(min(days), max(days))
        return df.where(day_filter & (F.col(BATCH_NO_COLUMN) < before)).drop(
            _PERIOD_NO_COLUMN, BATCH_NO_COLUMN
        )

    @staticmethod
    def days_of(df: DataFrame) -> list[int]:
        """Return the distinct days in ``df``. Days are low-cardinality, so they are safe to collect."""
        return [day for (day,) in df.select(DAY_NO_COLUMN).distinct().collect()]


class Table(Sink):
    """A sink whose output can be read back, even while the query is running."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the contents as of the last committed micro-batch."""


class Display(Table):
    """A non-persistent sink that writes to the console or to an in-memory table named after the query."""

    KINDS = ("console", "memory")

    def __init__(self, spark: SparkSession, kind: str, query_name: str, mode: str):
        self.spark = spark
        self.kind = kind
        self.query_name = query_name
        self.mode = mode

    def writer(self, df: DataFrame, preview_rows: int = 0) -> DataStreamWriter:
        if self.kind == "memory":
            return memory_sink(self.mode).writer(df)
        return console_sink(self.mode, preview_rows, truncate=False).writer(df)

    def read(self) -> DataFrame:
        if self.kind != "memory":
            raise ValueError("what went to the console cannot be read back")
        return self.spark.table(self.query_name)


class AppendTable(Table):
    """A directory written by Spark's file sink, whose commit log excludes files from failed attempts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.partition_by = partition_by
        self._options = _JSON_OPTIONS if file_format == "json" else {}

    def writer(self, df: DataFrame, preview_rows: int = 0) -> DataStreamWriter:
        writer = df.writeStream
        if self.partition_by:
            writer = _rebalance_for_write(
                df, self.partition_by
            ).writeStream.partitionBy(self.partition_by)
        return writer.format(self.file_format).options(path=self.path, **self._options)

    def has_output(self) -> bool:
        return bool(
            StoragePath(self.spark, f"{self.path}/_spark_metadata/[0-9]*").matches()
        )

    def read(self) -> DataFrame:
        if not self.has_output():
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(
            self.path, self.file_format, self.schema, **self._options
        )
        return df.select(self.schema.names) if self.schema else df


class BatchLog(BatchSink, Table):
    """A log with one ``batch_no=N`` directory per micro-batch.

    A directory is committed once its ``_SUCCESS`` marker exists and is never rewritten, so a downstream
    stream can consume the log without processing a micro-batch twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        mode: str = "append",
        file_format: str = "parquet",
        prepare: DataFrameTransform | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.mode = mode
        self.file_format = file_format
        self.prepare = prepare
        self._options = _JSON_OPTIONS if file_format == "json" else {}
        self._made_here: set[int] = set()

    def write(self, df: DataFrame, batch_no: int) -> None:
        if StoragePath(self.spark, f"{self._folder(batch_no)}/_SUCCESS").exists():
            # Already committed, but the batch must still be evaluated so that a stateful query saves its state.
            df.write.format("noop").mode("append").save()
            return
        output_df = self.prepare(df) if self.prepare else df
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            self._folder(batch_no), self.file_format, "overwrite", **self._options
        )
        self._made_here.add(batch_no)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed micro-batch numbers in ascending order."""
        markers = StoragePath(self.spark, f"{self._folder('*')}/_SUCCESS").matches()
        batch_nos = (
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_no for batch_no in batch_nos if before is None or batch_no < before
        )

    def has_output(self) -> bool:
        return bool(self.batches())

    def read_batches(self, batch_nos: Sequence[int]) -> DataFrame:
        """Read the given micro-batches, including the ``batch_no`` column."""
        if not batch_nos:
            return create_empty_df(self.spark, self.schema).withColumn(
                BATCH_NO_COLUMN, F.lit(0)
            )
        batch_paths = [self._folder(batch_no) for batch_no in batch_nos]
        return self.spark.read.load(
            batch_paths,
            self.file_format,
            self.schema,
            basePath=self.path,
            **self._options,
        )

    def written(self, batch_no: int) -> DataFrame:
        return self.read_batches([batch_no]).drop(BATCH_NO_COLUMN)

    def history(self) -> DataFrame:
        """Read all committed micro-batches, including the ``batch_no`` column."""
        return self.read_batches(self.batches())

    def read(self) -> DataFrame:
        return self.history().drop(BATCH_NO_COLUMN)

    def size_in_bytes(self, batch_nos: Sequence[int]) -> int:
        return sum(
            StoragePath(self.spark, self._folder(batch_no)).size_in_bytes()
            for batch_no in batch_nos
        )

    def retire(self, before: int) -> None:
        """Delete micro-batches earlier than ``before`` that this instance wrote. Output of previous runs is kept."""
        for batch_no in [batch_no for batch_no in self._made_here if batch_no < before]:
            StoragePath(self.spark, self._folder(batch_no)).remove()
            self._made_here.remove(batch_no)

    def folders(self, before: int) -> list[str]:
        return [self._folder(batch_no) for batch_no in self.batches(before)]

    def _folder(self, batch_no: int | str) -> str:
        return f"{self.path}/{BATCH_NO_COLUMN}={batch_no}"


def _get_latest_versions(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = [name for name in versions_df.columns if name != BATCH_NO_COLUMN]
    latest_exprs = [
        F.max_by(name, BATCH_NO_COLUMN).alias(name)
        for name in columns
        if name not in keys
    ]
    return versions_df.groupBy(*keys).agg(*latest_exprs).select(columns)


class _UpsertSink(BatchSink):
    """Base class for sinks that store only changed rows, identified by ``keys``, but preview the full result."""

    keys: list[str]
    _previewed: tuple[int | None, DataFrame | None] = None, None

    @abstractmethod
    def _newest_first(self) -> Iterator[DataFrame]:
        """Iterate over the stored batches, newest first. Keys are unique within each batch."""

    def preview(self, batch_no: int, num_rows: int) -> DataFrame:
        """Return a preview of the changed rows, padded with unchanged rows, without merging the table.

        An older batch is read only after all newer ones have been read in full, so the first row seen for a
        key is its latest version. The previous micro-batch's preview, if cached, replaces all older batches.
        """
        cached_batch_no, cached_df = self._previewed
        latest_by_key = {}
        for batch_df in (
            (self.written(batch_no), cached_df)
            if cached_batch_no == batch_no - 1
            else self._newest_first()
        ):
            arrow_table = batch_df.limit(num_rows).toArrow()
            for i in range(len(arrow_table)):
                latest_by_key.setdefault(
                    tuple(arrow_table[key][i] for key in self.keys),
                    arrow_table.slice(i, 1),
                )
            if len(latest_by_key) >= num_rows:
                break
        preview_df = batch_df.sparkSession.createDataFrame(
            pa.concat_tables([*latest_by_key.values()] or [arrow_table]),
            batch_df.schema,
        )
        self._previewed = batch_no, preview_df
        return preview_df


class ChangeLog(_UpsertSink, BatchLog):
    """A log of every version of each key, never compacted or expired. Reads return the latest version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        *,
        prepare: DataFrameTransform | None = None,
    ):
        super().__init__(spark, path, schema, mode="update", prepare=prepare)
        self.keys = list(keys)

    def read(self) -> DataFrame:
        return _get_latest_versions(self.history(), self.keys)

    def _newest_first(self) -> Iterator[DataFrame]:
        return map(self.written, reversed(self.batches()))


class SnapshotTable(BatchSink, Table):
    """A table that writes a full snapshot of the result on every micro-batch.

    The last ``keep`` snapshots are retained so that in-flight reads can finish.
    """

    mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        keep: int = 20,
    ):
        self.keep = keep
        self._snapshots = BatchLog(spark, path, schema)

    def write(self, df: DataFrame, batch_no: int) -> None:
        self._snapshots.write(df, batch_no)
        self._snapshots.retire(before=batch_no + 1 - self.keep)

    def written(self, batch_no: int) -> DataFrame:
        return self._snapshots.written(batch_no)

    def has_output(self) -> bool:
        return self._snapshots.has_output()

    def superseded(self) -> list[str]:
        return self._snapshots.folders(
            before=max(self._snapshots.batches(), default=0) + 1 - self.keep
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot or, if ``before`` is given, the latest one preceding that micro-batch."""
        return self._snapshots.read_batches(self._snapshots.batches(before)[-1:]).drop(
            BATCH_NO_COLUMN
        )


class KeyedTable(_UpsertSink, Table):
    """A merge-on-read table with one row per key, maintained by upserts. Null is a valid key value.

    Each micro-batch writes only inserted or updated rows. Reads take the latest row per key from the last
    snapshot and later change batches. Keys are unique within each of these, so there are no hot keys.

    Every ``fold_every`` micro-batches, the changes are compacted into a new snapshot if they have reached
    a quarter of the previous snapshot's size. Compaction cost thus scales with change volume, not table size.

    Set ``ordered`` for tables queried with ``read(keys=...)``. Files are then sorted by key and
    snapshots are range-partitioned, so lookups can skip files outside the requested key range.
    """

    mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        *,
        fold_every: int = 20,
        ordered: bool = False,
    ):
        self.keys = list(keys)
        self.fold_every = fold_every
        self._changes = BatchLog(
            spark, f"{path}/changes", schema, prepare=self._sorted if ordered else None
        )
        self._copies = BatchLog(
            spark,
            f"{path}/merged",
            schema,
            prepare=self._in_ranges if ordered else None,
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Upsert ``df``, which must not contain duplicate keys."""
        self._changes.write(df, batch_no)
        snapshot_no, pending_batches = self._parts()
        if self._is_worth_merging(snapshot_no, pending_batches):
            self._copies.write(self.read(), batch_no)
            if snapshot_no is not None:
                # Retain the previous snapshot and its subsequent changes for in-flight reads.
                self._copies.retire(before=snapshot_no)
                self._changes.retire(before=snapshot_no + 1)

    def written(self, batch_no: int) -> DataFrame:
        return self._changes.written(batch_no)

    def has_output(self) -> bool:
        return self._changes.has_output()

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table, or its state at the start of micro-batch ``before``.

        ``keys`` holds values for the key columns or a prefix of them. If given, only matching rows are read and merged.
        """
        snapshot_no, pending_batches = self._parts(before)
        versions_df = (
            self._changes.read_batches(pending_batches)
            if pending_batches or snapshot_no is None
            else None
        )
        if snapshot_no is not None:
            snapshot_df = self._copies.read_batches([snapshot_no])
            versions_df = (
                snapshot_df
                if versions_df is None
                else versions_df.unionByName(snapshot_df)
            )
        if keys is not None:
            versions_df = filter_by_keys(versions_df, keys)
        if len(pending_batches) + (snapshot_no is not None) <= 1:
            return versions_df.drop(BATCH_NO_COLUMN)
        return _get_latest_versions(versions_df, self.keys)

    def superseded(self) -> list[str]:
        snapshot_nos = self._copies.batches()
        if len(snapshot_nos) < 2:
            return []
        return self._copies.folders(before=snapshot_nos[-2]) + self._changes.folders(
            before=snapshot_nos[-2] + 1
        )

    def _newest_first(self) -> Iterator[DataFrame]:
        snapshot_no, pending_batches = self._parts()
        yield from map(self._changes.written, reversed(pending_batches))
        if snapshot_no is not None:
            yield self._copies.written(snapshot_no)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.keys)

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return self._sorted(df.repartitionByRange(*self.keys))

    def _is_worth_merging(
        self, snapshot_no: int | None, pending_batches: list[int]
    ) -> bool:
        if not pending_batches or len(pending_batches) % self.fold_every:
            return False
        if snapshot_no is None or len(pending_batches) >= _MAX_PENDING_CHANGES:
            return True
        return 4 * self._changes.size_in_bytes(
            pending_batches
        ) >= self._copies.size_in_bytes([snapshot_no])

    def _parts(self, before: int | None = None) -> tuple[int | None, list[int]]:
        """Return the latest snapshot's batch number (or None) and the numbers of the change batches after it."""
        snapshot_no = max(self._copies.batches(before), default=None)
        return snapshot_no, [
            batch_no
            for batch_no in self._changes.batches(before)
            if snapshot_no is None or batch_no > snapshot_no
        ]
