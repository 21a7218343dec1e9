"""Replay archived tables through streaming jobs, using scratch directories."""

import math
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.base import StreamingJob
from tillstream.sources.archive import read_table, table_path
from tillstream.sources.blocks import restore_files
from tillstream.storage import StoragePath, create_scratch_dir
from tillstream.streaming.inbox import REPLAY_BATCH_COLUMN, ReplaySource

Job = TypeVar("Job", bound=StreamingJob)

# Splits the eight weeks of archived data for runs that stop halfway and then resume.
MIDPOINT_DATE = "2025-03-03"

_MIN_BYTES_PER_CORE = 512 * 1024
_BYTES_PER_PARTITION = 128 * 1024**2
_BATCH_BYTES_PER_CORE = 512 * 1024**2
_ROW_IDS_PER_TASK = 2**33


def single_wave() -> Column:
    """Assign all rows to wave (replay batch) 0."""
    return F.lit(0).alias(REPLAY_BATCH_COLUMN)


def waves_by_midpoint(time_column: str = "arrived_at") -> Column:
    """Assign rows before :data:`MIDPOINT_DATE` to wave 0 and the rest to wave 1."""
    return (
        (F.col(time_column) >= F.lit(MIDPOINT_DATE).cast("timestamp_ntz"))
        .cast("int")
        .alias(REPLAY_BATCH_COLUMN)
    )


def waves_by_delivery() -> Column:
    """Assign each delivery to its own wave."""
    return F.col("delivery_no").alias(REPLAY_BATCH_COLUMN)


def choose_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Choose the number of state partitions from the input size.

    Each state partition writes files in every micro-batch, so use no more than needed: up to one per core
    for small inputs, and up to the session's shuffle partition count for large ones.
    """
    partitions_by_cores = min(
        math.ceil(input_bytes / _MIN_BYTES_PER_CORE),
        spark.sparkContext.defaultParallelism,
    )
    partitions_by_size = min(
        math.ceil(input_bytes / _BYTES_PER_PARTITION),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(2, partitions_by_cores, partitions_by_size)


class Replay:
    """Runs streaming jobs against one archived table, with a shared scratch directory."""

    def __init__(self, spark: SparkSession, archive_dir: str, table: str):
        self.spark = spark
        self.source = table_path(archive_dir, table)
        self.rows = read_table(spark, archive_dir, table)
        self._bytes = StoragePath(spark, self.source).size_in_bytes()
        self._input = len(self.rows.inputFiles()), self._bytes
        self._root = create_scratch_dir(spark)
        self._tag = uuid.uuid4().hex[:8]

    def folder(self, name: str) -> str:
        return f"{self._root}/{name}"

    def job(
        self,
        job_class: type[Job],
        source: str | None = None,
        min_batches: int = 1,
        **settings: Any,
    ) -> Job:
        """Create a job that reads ``source``, or the table by default, and writes to scratch directories.

        Micro-batches are sized from the most recently staged input, or else the table's own files.
        Limiting their size means a failure only reprocesses part of the run.
        """
        (num_files, input_bytes), num_cores = (
            self._input,
            self.spark.sparkContext.defaultParallelism,
        )
        num_batches = max(
            min_batches, math.ceil(input_bytes / (num_cores * _BATCH_BYTES_PER_CORE))
        )
        name = f"{settings.pop('name', job_class.default_name())}_{self._tag}"
        defaults = {
            "target": self.folder(f"{name}/output"),
            "checkpoint": self.folder(f"{name}/checkpoint"),
            "max_files": math.ceil(num_files / num_batches),
            "state_partitions": choose_state_partitions(self.spark, self._bytes),
        }
        return job_class(
            self.spark, source or self.source, name=name, **(defaults | settings)
        )

    def drain(self, job_class: type[Job], **settings: Any) -> Job:
        """Stream the table's files in place. Use when results do not depend on micro-batch boundaries."""
        return self.job(job_class, **settings).drain()

    def feed(
        self, job_class: type[Job], replay_source: ReplaySource, **settings: Any
    ) -> Job:
        """Feed a replay source to the job, then delete the source. ``max_files=None`` gives one batch per wave."""
        with replay_source:
            job = self.job(job_class, replay_source.path, **settings)
            with job.start() as query:
                replay_source.feed(query)
        return job

    def feed_halves(
        self, job_class: type[Job], time_column: str, columns: Sequence[str] = ("*",)
    ) -> Job:
        """Run the job in two waves, split on ``time_column`` at :data:`MIDPOINT_DATE`."""
        return self.feed(job_class, self.inbox(waves_by_midpoint(time_column), columns))

    def inbox(self, wave: Column, columns: Sequence[str] = ("*",)) -> ReplaySource:
        """Stage the table as a Parquet replay source. Only ``columns`` are copied; jobs read the rest as null."""
        return self.inbox_of(self.rows.select(*columns, wave))

    def inbox_of(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        subfolders: Sequence[str] = (),
    ) -> ReplaySource:
        """Create a replay source from a DataFrame derived from the table."""
        replay_source = ReplaySource(df, file_format, subfolders)
        self._input = replay_source.files, replay_source.size_in_bytes
        return replay_source

    def restored_files(self) -> str:
        """Reassemble files from the table's blocks and return their directory."""
        restore_files(self.rows, output_dir := self.folder("restored"))
        self._input = StoragePath(self.spark, output_dir).contents()
        return output_dir

    def text_inbox(self, wave: Column) -> ReplaySource:
        """Stage the table's raw lines as a text replay source with waves 0 and 1.

        Each file is prefixed with a BOM. Readers strip one BOM, so this preserves any that the first line contains.
        """
        is_first_line = F.monotonically_increasing_id() % _ROW_IDS_PER_TASK == 0
        wave_dfs = (
            self.rows.select("raw_line", wave).where(
                F.col(REPLAY_BATCH_COLUMN) == wave_no
            )
            for wave_no in (0, 1)
        )
        lines = reduce(
            DataFrame.union,
            (df.withColumn("opens_file", is_first_line) for df in wave_dfs),
        )
        line_with_bom = F.concat(
            F.when(lines.opens_file, "\ufeff").otherwise(""), "raw_line"
        ).alias("raw_line")
        return self.inbox_of(
            lines.sortWithinPartitions(REPLAY_BATCH_COLUMN, ~lines.opens_file).select(
                line_with_bom, REPLAY_BATCH_COLUMN
            ),
            "text",
        )


def drain_table(
    spark: SparkSession,
    archive_dir: str,
    table: str,
    job_class: type[Job],
    **settings: Any,
) -> DataFrame:
    """Run a job over an entire archived table and return its result."""
    return Replay(spark, archive_dir, table).drain(job_class, **settings).result()


def run_deliveries(
    spark: SparkSession,
    archive_dir: str,
    job_class: type[Job],
    columns: Sequence[str] = ("*",),
    **settings: Any,
) -> Job:
    """Run a job over the given invoice line columns, one micro-batch per delivery, and return the job."""
    replay = Replay(spark, archive_dir, "invoice_lines")
    return replay.feed(
        job_class,
        replay.inbox(waves_by_delivery(), columns),
        max_files=None,
        **settings,
    )
