"""Sinks for streaming queries. Each sink also determines the query's output mode."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# Maximum number of characters printed per value in a preview.
_PREVIEW_WIDTH = 200


class Sink(ABC):
    @abstractmethod
    def writer(self, df: DataFrame, preview_rows: int = 0) -> DataStreamWriter:
        """Return a writer from ``df`` to this sink, with no query name, trigger or checkpoint set."""

    def has_output(self) -> bool:
        """Return whether any query has already committed micro-batches to this sink."""
        return False

    def superseded(self) -> list[str]:
        """Return the directories of old versions that are no longer needed by readers or micro-batch retries."""
        return []


class BatchSink(Sink):
    """Base class for sinks that process each micro-batch with ``foreachBatch``.

    After a crash, Spark retries the last micro-batch with the same batch number, so :meth:`write` must
    be idempotent for a given batch number.
    """

    mode = "append"

    @abstractmethod
    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def written(self, batch_no: int) -> DataFrame:
        """Return the rows written by the given micro-batch."""

    def preview(self, batch_no: int, min_rows: int) -> DataFrame:
        """Return the rows to display after the latest micro-batch: at least ``min_rows``, if available."""
        return self.written(batch_no)

    def writer(self, df: DataFrame, preview_rows: int = 0) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            self.write(batch_df, batch_no)
            if preview_rows:
                print(f"Batch: {batch_no}")
                self.preview(batch_no, preview_rows + 1).show(
                    preview_rows, truncate=_PREVIEW_WIDTH
                )

        return df.writeStream.outputMode(self.mode).foreachBatch(process_batch)


@contextmanager
def persisted(
    batch: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a micro-batch within a ``with`` block so that repeated actions do not reread its input and state."""
    try:
        yield batch.persist(level)
    finally:
        batch.unpersist()


class FormatSink(Sink):
    """Wrapper for one of Spark's built-in sink formats."""

    def __init__(self, format_name: str, mode: str, **options: str | int | bool):
        self.format_name = format_name
        self.mode = mode
        self.options = options

    def writer(self, df: DataFrame, preview_rows: int = 0) -> DataStreamWriter:
        return (
            df.writeStream.format(self.format_name)
            .outputMode(self.mode)
            .options(**self.options)
        )


def console_sink(
    mode: str = "complete", num_rows: int = 20, truncate: bool = True
) -> Sink:
    """Return a sink that prints each micro-batch. Batches are collected to the driver, so keep results small."""
    return FormatSink("console", mode, numRows=num_rows, truncate=truncate)


def memory_sink(mode: str = "complete") -> Sink:
    """Return a sink that stores a small result in an in-memory table named after the query."""
    return FormatSink("memory", mode)


def noop_sink() -> Sink:
    """Return a sink that discards output, for aggregations that run only to build checkpointed state."""
    return FormatSink("noop", "update")
