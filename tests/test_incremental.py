"""Tests that micro-batch cost scales with the data changed, regardless of how long the job has been running."""

from datetime import datetime, timedelta

import pytest

from tests.made_up import create_df
from tillstream.jobs import customers, event_time, serving
from tillstream.schemas import INVOICE_LINES_SCHEMA

BATCH_COUNT = 22
# Upserted tables are compacted after this batch; the cost is amortized over all preceding batches.
COMPACTION_BATCH = 19


def make_uniform_batch(batch_no: int) -> list[dict]:
    """Build a batch dated ten days after the previous one and sharing half of its customers."""
    times = [
        datetime(2025, 1, 1) + timedelta(days=10 * batch_no, minutes=7 * index)
        for index in range(400)
    ]
    return [
        {
            "customer_id": 100 * batch_no + index // 2,
            "stock_code": 1,
            "quantity": (-1) ** index,
            "country": str(index % 5),
            "invoice_date": time.date(),
            "invoice_timestamp": time,
            "delivery_no": batch_no,
        }
        for index, time in enumerate(times)
    ]


def rows_shuffled(spark, job_group: str) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = map(
        context.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stages)
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


@pytest.mark.parametrize(
    "job_type",
    [
        customers.ReturnsMatchedToSales,
        customers.CustomerVolumeAlerts,
        event_time.HourlyWindowRevisions,
        serving.DeduplicateInvoiceLines,
    ],
)
def test_shuffle_volume_per_micro_batch_does_not_grow(spark, folders, job_type):
    job = job_type(spark, **folders)
    shuffle_counts = []
    table = job.table
    for batch_no in range(BATCH_COUNT):
        job.read_source = lambda: create_df(
            spark, INVOICE_LINES_SCHEMA, make_uniform_batch(batch_no)
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"{job.name} {batch_no}"
        )
        table.write(job.stream(), batch_no)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        shuffle_counts.append(rows_shuffled(spark, job_group))

    del shuffle_counts[COMPACTION_BATCH]
    assert 0 < max(shuffle_counts[4:]) <= 1.1 * max(shuffle_counts[:4]), shuffle_counts


def test_dedup_state_size_is_independent_of_line_length(spark, folders):
    job = serving.DeduplicateInvoiceLines(spark, **folders)
    duplicate_lines = [{"unit_price": 0.0}, {"unit_price": -0.0}]
    distinct_lines = [{"description": text} for text in (None, "", "x" * 4000)] + [
        {"description": ",", "country": ""}
    ]

    job.table.write(
        create_df(spark, INVOICE_LINES_SCHEMA, duplicate_lines + distinct_lines), 0
    )

    state_df = job.table.seen.read([0], before=1)
    assert state_df.columns == ["digest", "day_no"]
    assert [len(row.digest) for row in state_df.collect()] == [32] * 5
