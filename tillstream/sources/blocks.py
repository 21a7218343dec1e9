"""Restore files that were archived as one row per block."""

import shutil
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.sources.files import ARRIVAL_FOLDER, FILE_ID_FOLDER
from tillstream.storage import StoragePath, create_scratch_dir

BLOCKS_PER_PART = 4096
_BUFFER_BYTES = 1 << 20


def _write_parts(blocks: DataFrame, parts_uri: str) -> DataFrame:
    """Write each range of a file's blocks to a uniquely named part file and return one row per part."""

    def write_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(parts_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (file_id, part), part_blocks in groupby(
            rows, itemgetter("file_id", "part")
        ):
            name, max_modified = uuid.uuid4().hex, -(2**63)
            with fs.open_output_stream(
                f"{path}/{name}", buffer_size=_BUFFER_BYTES
            ) as stream:
                for block in part_blocks:
                    stream.write(block["content"])
                    max_modified = max(max_modified, block["modified"])
            yield pa.record_batch(
                {
                    "file_id": [file_id],
                    "part": [part],
                    "name": [name],
                    "modified": [max_modified],
                }
            )

    blocks_with_part = blocks.withColumn(
        "part", F.floor(F.col("block_no") / BLOCKS_PER_PART)
    )
    sorted_blocks = blocks_with_part.repartition(
        "file_id", "part"
    ).sortWithinPartitions("file_id", "block_no")
    contents = sorted_blocks.select(
        "file_id",
        "part",
        "content",
        clock.to_micros(F.col("modified_at")).alias("modified"),
    )
    return contents.mapInArrow(
        write_part_files, "file_id bigint, part bigint, name string, modified bigint"
    )


def restore_files(blocks: DataFrame, folder: str) -> None:
    """Restore one file per ``file_id``, byte for byte, by concatenating its ``content`` in ``block_no`` order.

    Partition directories encode the file ID and its latest ``modified_at``. Spark's writers would append a
    newline, so tasks write through Arrow, which must support both the output and scratch file systems.
    Ranges of ``BLOCKS_PER_PART`` blocks are sorted and written to scratch part files in parallel. A single writer
    per file then concatenates the parts into a hidden temporary file and renames it, so task retries are idempotent.
    """
    root = StoragePath(blocks.sparkSession, folder)
    root.make_dir()
    output_uri = root.uri()
    parts_uri = StoragePath(
        blocks.sparkSession, create_scratch_dir(blocks.sparkSession)
    ).uri()

    def merge_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_fs, output_path = FileSystem.from_uri(output_uri)
        parts_fs, parts_path = FileSystem.from_uri(parts_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_id, file_parts in groupby(rows, itemgetter("file_id")):
            temp_path = f"{output_path}/.{uuid.uuid4().hex}"
            arrival_micros = -(2**63)
            with output_fs.open_output_stream(temp_path) as output_stream:
                for part in file_parts:
                    with parts_fs.open_input_stream(
                        f"{parts_path}/{part['name']}"
                    ) as input_stream:
                        shutil.copyfileobj(input_stream, output_stream, _BUFFER_BYTES)
                    arrival_micros = max(arrival_micros, part["modified"])
            partition_dir = f"{output_path}/{ARRIVAL_FOLDER}={arrival_micros}/{FILE_ID_FOLDER}={file_id}"
            output_fs.create_dir(partition_dir)
            output_fs.move(temp_path, f"{partition_dir}/restored.csv")
            yield pa.record_batch({"file_id": [file_id]})

    parts = _write_parts(blocks, parts_uri)
    sorted_parts = parts.repartition("file_id").sortWithinPartitions("file_id", "part")
    sorted_parts.mapInArrow(merge_part_files, "file_id bigint").write.format(
        "noop"
    ).mode("append").save()
