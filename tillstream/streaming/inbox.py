"""Replay stored rows as a streaming file source, one batch at a time."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame

from tillstream.storage import StoragePath, create_scratch_dir
from tillstream.streaming.runner import RunningQueries

REPLAY_BATCH_COLUMN = "wave"

# Small row groups allow parallel reads of a batch that was written by a single task.
_WRITE_OPTIONS = {"parquet.block.size": 4 * 1024**2}


class ReplaySource:
    """File source at ``path`` that replays rows in batches, ordered by the integer column ``wave``.

    Executors stage all batches in one pass, using any number of files. Each batch is then published by
    renaming its directory, so a query never sees a partial batch. Like Spark checkpoints, this requires
    storage with atomic renames. The files are temporary copies, deleted on exiting a ``with`` block.
    """

    def __init__(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_cols: Sequence[str] = (),
    ):
        self._spark = df.sparkSession
        self._root = create_scratch_dir(self._spark)
        self._file_format = file_format
        self._nothing = df.drop(REPLAY_BATCH_COLUMN, *partition_cols).limit(0)
        self.path = f"{self._root}/landed/*"

        df.write.options(**_WRITE_OPTIONS).partitionBy(
            REPLAY_BATCH_COLUMN, *partition_cols
        ).save(f"{self._root}/waiting", file_format)
        self.files, self.size_in_bytes = StoragePath(
            self._spark, f"{self._root}/waiting"
        ).contents()
        batch_dirs = StoragePath(
            self._spark, f"{self._root}/waiting/{REPLAY_BATCH_COLUMN}=*"
        ).matches()
        self._waiting = {
            int(batch_dir.rpartition("=")[2]): batch_dir for batch_dir in batch_dirs
        }
        StoragePath(self._spark, f"{self._root}/landed").make_dir()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        StoragePath(self._spark, self._root).remove()

    def waiting(self) -> list[int]:
        """Return the pending batch numbers in ascending order."""
        return sorted(self._waiting)

    def land(self, batch_no: int) -> str:
        """Publish one batch to its own directory and return the path. A batch with no rows gets an empty file."""
        batch_dir = f"{self._root}/landed/{batch_no}"
        if batch_no in self._waiting:
            StoragePath(self._spark, self._waiting.pop(batch_no)).move_to(batch_dir)
        else:
            self._nothing.write.save(batch_dir, self._file_format)
        return batch_dir

    def feed(self, *consumers: RunningQueries) -> None:
        """Publish the pending batches in order, each as a separate micro-batch for every consumer."""
        for batch_no in self.waiting() or [0]:
            self.land(batch_no)
            for consumer in consumers:
                consumer.catch_up()
