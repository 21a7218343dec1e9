"""Helpers for measuring how many rows Spark reads and shuffles in a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Work:
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Work]:
    """Collect row metrics for the jobs this thread runs inside the block. The metrics are populated on exit."""
    sc, metrics = spark.sparkContext, Work()
    sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for attempt in map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    ):
        metrics.rows_read += attempt.inputRecords()
        metrics.rows_shuffled += attempt.shuffleWriteRecords()
