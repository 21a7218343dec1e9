"""Streaming file sources. Each file is read once, oldest first."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.functions import clock
from tillstream.functions.csv_fields import is_blank
from tillstream.functions.text import strip_carriage_return
from tillstream.operators.rows import parse_csv
from tillstream.schemas import NUMBERED_LINES_SCHEMA, CsvLayout
from tillstream.storage import StoragePath

ARRIVAL_FOLDER = "arrived_micros"
FILE_ID_FOLDER = "file_id"

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def file_reader(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Create a stream reader that reads up to ``max_files`` files per micro-batch, or all available if unset."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _partition_value_from_path(name: str) -> Column:
    """Extract the value of a ``<name>=<number>`` directory from the row's file path, or null if absent."""
    return F.regexp_extract("_metadata.file_path", rf"/{name}=(-?\d+)/", 1).try_cast(
        "bigint"
    )


def arrival_time() -> Column:
    """Return the arrival time of the row's file, which defaults to its modification time.

    Copying a file resets its modification time, so files restored from an archive can override it with a
    parent directory named ``arrived_micros=<microseconds since the epoch>``.
    """
    return clock.from_micros(
        F.coalesce(
            _partition_value_from_path(ARRIVAL_FOLDER),
            F.unix_micros("_metadata.file_modification_time"),
        )
    )


def list_pending_files(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Return ``arrived_at`` for each file the query has not yet read. ``path`` must be the query's only source."""

    def strip_scheme(column: str) -> Column:
        return F.regexp_replace(column, "^[^/]*:/+", "").alias("path")

    source_files = spark.read.format("binaryFile").load(
        path, recursiveFileLookup=True, ignoreMissingFiles=True
    )
    seen_files = spark.read.schema("path string").json(
        f"{checkpoint}/sources/0", mode="DROPMALFORMED"
    )
    file_arrivals = source_files.select(
        strip_scheme("_metadata.file_path"), arrival_time().alias("arrived_at")
    )
    return file_arrivals.join(
        seen_files.select(strip_scheme("path")), "path", "left_anti"
    ).drop("path")


def _drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's first line. Streams have no line numbers, so this relies on each split being read in order."""

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split = [0, -1]
        for batch in filter(len, batches):
            splits = np.vstack(
                [
                    previous_split,
                    np.column_stack([batch["file_id"], batch["split_start"]]),
                ]
            )
            previous_split = splits[-1]
            yield batch.filter(
                (splits[1:] == splits[:-1]).all(axis=1) | (splits[1:, 1] > 0)
            )

    return lines.mapInArrow(drop_first_lines, lines.schema)


def csv_stream(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    *,
    max_files: int | None = None,
    header: bool = False,
    with_arrival: bool = False,
) -> DataFrame:
    """Stream typed rows from a directory of CSV files, mapping fields by position.

    Each LF- or CRLF-terminated line is one record; lines that are empty or all spaces are skipped. Empty, missing
    or malformed fields become null and the row is kept. A file's first line is treated as data unless
    ``header`` is set. ``with_arrival`` adds the ``arrived_at`` column.
    """
    lines = line_stream_with_metadata(spark, path, max_files=max_files)
    line = strip_carriage_return(F.col("raw_line"))
    records = (_drop_headers(lines) if header else lines).where(~is_blank(line))
    return parse_csv(records, line, layout, ["arrived_at"] if with_arrival else [])


def line_stream(
    spark: SparkSession, path: str, *, max_files: int | None = None
) -> DataFrame:
    """Stream lines from a directory of text files as ``raw_line``.

    LF is the only line separator. One leading BOM is stripped from each file.
    """
    lines = file_reader(spark, max_files).text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return lines.withColumnRenamed("value", "raw_line")


def line_stream_with_metadata(
    spark: SparkSession, path: str, *, max_files: int | None = None
) -> DataFrame:
    """Like :func:`line_stream`, with each line's ``file_id``, ``file_size``, ``split_start`` and ``arrived_at``.

    The ID is a hash of the path, unless the file is in its own ``file_id=<number>`` directory.
    """
    return (
        file_reader(spark, max_files)
        .text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            F.coalesce(
                _partition_value_from_path(FILE_ID_FOLDER),
                F.xxhash64("_metadata.file_path"),
            ).alias("file_id"),
            "_metadata.file_size",
            F.col("_metadata.file_block_start").alias("split_start"),
            arrival_time().alias("arrived_at"),
            F.col("value").alias("raw_line"),
        )
    )


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob matching only that file, since streams require a directory or glob."""
    if not StoragePath(spark, path).is_file():
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"


def numbered_line_stream(
    spark: SparkSession, path: str, *, max_files: int | None = None
) -> DataFrame:
    """Stream an archive of numbered lines, discovering its Parquet files recursively."""
    reader = file_reader(spark, max_files).schema(
        f"{NUMBERED_LINES_SCHEMA}, bad_bytes binary"
    )
    lines = reader.parquet(_to_glob_pattern(spark, path), recursiveFileLookup=True)
    return lines.withColumn(
        "raw_line", F.coalesce("raw_line", lines.bad_bytes.cast("string"))
    ).drop("bad_bytes")


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    *,
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from a single Parquet file or a directory, optionally partitioned by invoice date."""
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Spark moves partition columns to the end of the schema, and fails if that first happens mid-query.
    read_schema = StructType(
        sorted(declared_schema, key=lambda field: field.name == "invoice_date")
    )
    return (
        file_reader(spark, max_files)
        .schema(read_schema)
        .parquet(_to_glob_pattern(spark, path))
        .select(declared_schema.names)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row of ``document_id``, ``fetched_at`` and ``body``, for multi-line JSON responses."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("document_id"),
        arrival_time().alias("fetched_at"),
        F.col("value").alias("body"),
    )
