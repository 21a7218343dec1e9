"""Log the start, progress and termination events of streaming queries."""

import json
import logging
import secrets
import threading
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tillstream.schemas import LISTENER_EVENTS_SCHEMA
from tillstream.storage import StoragePath

log = logging.getLogger(__name__)


class QueryEventLogger(StreamingQueryListener):
    """Listener that logs events for the named queries at INFO level and writes each event to a JSON file.

    The event log directory persists after the process exits. :func:`read_event_log` loads it as a
    DataFrame for analysis with :mod:`tillstream.operators.progress`.
    """

    def __init__(self, spark: SparkSession, names: Collection[str], event_log: str):
        self._spark = spark
        self._names = set(names)
        self._event_log = event_log
        self._open_runs: set[str] = set()
        self._changed = threading.Condition()
        self._attached = False

    def attach(self) -> None:
        self._spark.streams.addListener(self)
        self._attached = True

    def detach(self, timeout: float = 60.0) -> None:
        """Wait up to ``timeout`` seconds for the asynchronous termination events, then remove the listener."""
        if not self._attached:
            return
        with self._changed:
            if not self._changed.wait_for(lambda: not self._open_runs, timeout):
                log.warning(
                    "no termination report for the runs %s", sorted(self._open_runs)
                )
        self._spark.streams.removeListener(self)
        self._attached = False

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name in self._names:
            with self._changed:
                self._open_runs.add(str(event.runId))
            log.info(
                "query %s started: id %s, run %s", event.name, event.id, event.runId
            )
            self._record(
                "started", event.id, event.runId, json.dumps({"name": event.name})
            )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.runId) in self._open_runs:
            log.info(
                "query %s finished batch %d: %d rows in %d ms, %d rows of state",
                progress.name,
                progress.batchId,
                progress.numInputRows,
                progress.batchDuration,
                sum(operator.numRowsTotal for operator in progress.stateOperators),
            )
            self._record("progress", progress.id, progress.runId, progress.json)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) in self._open_runs:
            if event.exception:
                log.error("query %s failed: %s", event.id, event.exception)
            else:
                log.info("query %s terminated", event.id)
            try:
                self._record(
                    "terminated",
                    event.id,
                    event.runId,
                    json.dumps({"exception": event.exception}),
                )
            finally:
                with self._changed:
                    self._open_runs.remove(str(event.runId))
                    self._changed.notify_all()

    def _record(
        self, event_kind: str, query_id: object, run_id: object, payload: str
    ) -> None:
        event = {
            "event_id": secrets.randbits(63),
            "logged_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            "event_kind": event_kind,
            "query_id": str(query_id),
            "run_id": str(run_id),
            "payload": payload,
        }
        StoragePath(
            self._spark, f"{self._event_log}/{event['event_id']}.json"
        ).write_text(json.dumps(event))


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the listener events in a directory, skipping files that were truncated by a crash."""
    return spark.read.schema(LISTENER_EVENTS_SCHEMA).json(path, mode="DROPMALFORMED")
