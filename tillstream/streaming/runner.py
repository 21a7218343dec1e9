"""Start, await and stop concurrent streaming queries."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import session_settings
from tillstream.storage import StoragePath
from tillstream.streaming.monitor import QueryEventLogger
from tillstream.streaming.sinks import Sink

DRAIN_TRIGGER = "drain"
EVENTS_FOLDER = "events"
CHECKPOINT_ROOT_SETTING = "spark.sql.streaming.checkpointLocation"

_POLL_SECONDS = 0.1

# RocksDB spills large state to disk, and changelog checkpointing uploads only each micro-batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per rename. Both
# managers write the same files, and a manager configured in the session takes precedence.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Query:
    """A named stream and its sink. ``checkpoint`` defaults to a directory under the session's checkpoint root."""

    name: str
    rows: DataFrame
    sink: Sink
    checkpoint: str | None = None


def resolve_checkpoint_dir(
    spark: SparkSession, query_name: str, checkpoint: str | None
) -> str:
    """Return ``checkpoint`` if given, else the ``query_name`` directory under the session's checkpoint root."""
    if checkpoint:
        return checkpoint.rstrip("/")
    checkpoint_root = spark.conf.get(CHECKPOINT_ROOT_SETTING, None)
    if not checkpoint_root:
        raise ValueError(
            f"{query_name} needs a checkpoint folder, or {CHECKPOINT_ROOT_SETTING} in the session"
        )
    return f"{checkpoint_root.rstrip('/')}/{query_name}"


def is_new(spark: SparkSession, checkpoint: str) -> bool:
    """Return True if no micro-batch has been started with this checkpoint."""
    return not StoragePath(spark, f"{checkpoint}/offsets/[0-9]*").matches()


class RunningQueries:
    """A group of streaming queries that were started together. Exiting a ``with`` block stops them."""

    def __init__(self, listener: QueryEventLogger):
        self.queries: list[StreamingQuery] = []
        self._monitor = listener
        listener.attach()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until every query has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its exception."""
        with self:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]

    def stop(self) -> None:
        try:
            for query in self.queries:
                query.stop()
        finally:
            self._monitor.detach()


def start(
    specs: Sequence[Query],
    *,
    trigger: str | None = None,
    state_partitions: int | None = None,
    preview_rows: int = 0,
    event_log: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> RunningQueries:
    """Start the queries, each resuming from its own checkpoint.

    :param trigger: ``None`` for back-to-back micro-batches, an interval such as ``"10 seconds"``, or
        ``"drain"`` to process all available input and stop.
    :param state_partitions: number of state store partitions. An existing checkpoint keeps its original value.
    :param preview_rows: number of result rows to print after each micro-batch.
    :param event_log: directory for the start, progress and termination events. Defaults to
        ``events`` under the first query's checkpoint.
    :param settings: additional SQL settings that apply only to these queries.
    """
    spark = specs[0].rows.sparkSession
    checkpoints = [
        resolve_checkpoint_dir(spark, spec.name, spec.checkpoint) for spec in specs
    ]
    if len(set(checkpoints)) < len(checkpoints):
        raise ValueError(
            "queries that share a checkpoint would resume from each other's offsets"
        )
    overrides = dict(settings or {})
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)

    query_names = [spec.name for spec in specs]
    running = RunningQueries(
        QueryEventLogger(
            spark, query_names, event_log or f"{checkpoints[0]}/{EVENTS_FOLDER}"
        )
    )
    try:
        for spec, checkpoint in zip(specs, checkpoints):
            running.queries.append(
                _start_query(spec, checkpoint, trigger, preview_rows, overrides)
            )
    except BaseException:
        running.stop()
        raise
    return running


def _start_query(
    spec: Query,
    checkpoint: str,
    trigger: str | None,
    preview_rows: int,
    overrides: dict[str, str],
) -> StreamingQuery:
    spark = spec.rows.sparkSession
    if is_new(spark, checkpoint) and spec.sink.has_output():
        # Batch numbers would restart at 0, so new micro-batches would be mistaken for retries of old ones.
        raise ValueError(
            f"the output of {spec.name} was written under another checkpoint than {checkpoint}"
        )

    writer = spec.sink.writer(spec.rows, preview_rows)
    writer = writer.queryName(spec.name).option("checkpointLocation", checkpoint)
    if trigger == DRAIN_TRIGGER:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)

    defaults = _STATE_DEFAULTS | (
        _MOUNTED_FS_DEFAULTS if StoragePath(spark, checkpoint).is_local() else {}
    )
    # Cap file listing parallelism; Spark would otherwise launch one task per file or directory.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        spark.sparkContext.defaultParallelism
    )
    base_settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    with session_settings(spark, base_settings | overrides):
        query = writer.start()
        # Keep the settings active: sources initialize later on the query thread and read the original session.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(_POLL_SECONDS / 10)
    return query
