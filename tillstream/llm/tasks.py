"""Run NumPy code inside Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.arrays import find_run_starts
from tillstream.shipping import ship_package

BATCH_BYTES = 1 << 20
TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Sequence]


def _configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and lower the Arrow batch size, unless the session already sets it.

    Spark defaults to 64 MB batches, and each task holds several off-heap copies of a batch.
    """
    ship_package(spark)
    spark.conf.set(TRANSFER_BYTES_SETTING, spark.conf.get(TRANSFER_BYTES_SETTING, "4m"))


def _split_batch(
    batch: pa.RecordBatch, starts: np.ndarray, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of roughly ``max_bytes`` of text, only at the row indices in ``starts``."""
    row_sizes = np.full(len(batch), 64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(row_sizes) - row_sizes
    for start, end in pairwise(
        [*starts[find_run_starts(byte_offsets[starts] // max_bytes)], len(batch)]
    ):
        yield batch.slice(start, end - start)


def _rebatch_by_group(
    batches: Batches, key: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = find_run_starts(batch[key].to_numpy())
        yield from _split_batch(batch.slice(0, starts[-1]), starts[:-1], max_bytes)
        pending = [batch.take(np.arange(starts[-1], len(batch)))]
    yield from pending


def _map_in_arrow(
    rows: DataFrame,
    rebatch: Callable[[Batches], Batches],
    function: BatchFunction,
    schema: str,
) -> DataFrame:
    _configure_executors(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(list(function(batch)), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)


def map_batches(
    rows: DataFrame, function: BatchFunction, schema: str, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``function`` to each non-empty batch. It must return the columns of ``schema``.

    A batch holds at most ``max_bytes`` of text plus one row, so the function's memory usage depends
    on the longest row rather than the partition size.
    """

    def rebatch(batches: Batches) -> Batches:
        return (
            chunk
            for batch in batches
            for chunk in _split_batch(batch, np.arange(len(batch)), max_bytes)
        )

    return _map_in_arrow(rows, rebatch, function, schema)


def map_column(
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Like :func:`map_batches`, but as a column expression: ``function`` returns one ``return_type`` value per row."""
    _configure_executors(SparkSession.active())

    def run(values: pa.Array) -> pa.Array:
        chunks = _split_batch(
            pa.record_batch([values], ["value"]), np.arange(len(values)), max_bytes
        )
        return pa.concat_arrays([function(chunk["value"]) for chunk in chunks])

    return F.arrow_udf(run, return_type)(column)


def map_groups(
    rows: DataFrame,
    key: str,
    function: BatchFunction,
    schema: str,
    max_bytes: int = BATCH_BYTES,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`map_batches`, but each batch contains complete, contiguous groups, each sorted by ``order``.

    ``key`` must be a non-null integer column, and the caller must bound the group size. Small
    groups share a function call, which makes them far cheaper than with ``applyInArrow``.
    """
    sorted_df = rows.repartition(key).sortWithinPartitions(key, *order)
    return _map_in_arrow(
        sorted_df,
        lambda batches: _rebatch_by_group(batches, key, max_bytes),
        function,
        schema,
    )


def group_bounds(batch: pa.RecordBatch, key: str) -> Iterator[tuple[int, int]]:
    """Return the ``[start, end)`` row range of each group in a batch from :func:`map_groups`."""
    return pairwise([*find_run_starts(batch[key].to_numpy()).tolist(), len(batch)])
