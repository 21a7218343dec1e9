"""Broker health checks: offset gaps and consumer lag.

A single partition can hold much of a topic, so no step sorts an entire partition. Offsets are bucketed
into blocks, and only a few summary rows per block are combined across a partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.aggregates import aggregate, latest_by
from tillstream.operators.messages import value_size
from tillstream.operators.skew import MAX_BROADCAST_ROWS
from tillstream.storage import checkpoint_dataframe

PARTITION_KEYS = ["topic", "partition_no"]
OFFSETS_PER_BLOCK = 100_000


class DataLossError(RuntimeError):
    """Raised when records are missing from the middle of a partition."""


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest committed ``next_offset`` per partition, even if that commit rewinds."""
    latest = latest_by(
        commits,
        ["group_name", *PARTITION_KEYS],
        ["committed_at", "commit_id"],
        ["next_offset"],
    )
    return latest.drop("committed_at", "commit_id")


def group_positions(commits: DataFrame, group_name: str, topic: str) -> DataFrame:
    """Return a consumer group's committed offsets for a topic, as starting offsets for a job that takes over."""
    group_commits = commits.where(
        (F.col("group_name") == group_name) & (F.col("topic") == topic)
    )
    return get_latest_commits(group_commits).select("partition_no", "next_offset")


def _find_gaps(offset_ranges: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Find gaps between consecutive offset ranges, each bounded by a ``low`` and a ``high`` record."""
    previous_high = F.lag("high").over(
        Window.partitionBy(*partition_cols).orderBy("low.msg_offset")
    )
    return (
        offset_ranges.withColumn("below", previous_high)
        .where("low.msg_offset > below.msg_offset + 1")
        .selectExpr(
            *PARTITION_KEYS,
            "below.msg_offset + 1 AS first_missing",
            "low.msg_offset - 1 AS last_missing",
            "low.msg_offset - below.msg_offset - 1 AS missing_count",
            "below.sent_at AS sent_before",
            "low.sent_at AS sent_after",
        )
    )


def offset_gaps(
    records: DataFrame, fail_on_gaps: bool = False, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find the ranges of missing offsets between records in each partition.

    If ``fail_on_gaps`` is set, raise :class:`DataLossError` when a gap is found.
    """
    bucketed_records = records.withColumn(
        "block", F.expr(f"msg_offset div {block_size}")
    )
    record = F.struct("msg_offset", "sent_at")
    block_ranges = aggregate(
        bucketed_records,
        [*PARTITION_KEYS, "block"],
        low=F.struct(
            F.min("msg_offset").alias("msg_offset"),
            F.min_by("sent_at", "msg_offset").alias("sent_at"),
        ),
        high=F.struct(
            F.max("msg_offset").alias("msg_offset"),
            F.max_by("sent_at", "msg_offset").alias("sent_at"),
        ),
    )
    gaps_within_blocks = _find_gaps(
        bucketed_records.withColumns({"low": record, "high": record}),
        [*PARTITION_KEYS, "block"],
    )
    gaps = gaps_within_blocks.unionByName(_find_gaps(block_ranges, PARTITION_KEYS))
    if fail_on_gaps and (gap := gaps.first()):
        raise DataLossError(
            f"partition {gap.partition_no} of {gap.topic} lacks offsets {gap.first_missing} to {gap.last_missing}"
        )
    return gaps


def _aggregate_segments(
    records: DataFrame, committed_offsets: DataFrame, block_size: int
) -> DataFrame:
    """Aggregate records into segments delimited by block starts and committed offsets."""

    def get_block_start(offset_col: str) -> Column:
        return (F.col(offset_col) - F.pmod(offset_col, F.lit(block_size))).alias(
            "block_start"
        )

    boundaries = aggregate(
        committed_offsets,
        [*PARTITION_KEYS, get_block_start("next_offset")],
        cuts=F.collect_set("next_offset"),
    )
    if committed_offsets.count() <= MAX_BROADCAST_ROWS:
        boundaries = F.broadcast(boundaries)
    last_boundary = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    return aggregate(
        records.select(
            *PARTITION_KEYS,
            "msg_offset",
            "sent_at",
            value_size().alias("size"),
            get_block_start("msg_offset"),
        )
        .join(boundaries, [*PARTITION_KEYS, "block_start"], "left")
        .withColumn("next_offset", F.coalesce(last_boundary, "block_start")),
        [*PARTITION_KEYS, "next_offset"],
        messages=F.count("*"),
        size=F.sum("size"),
        oldest=F.min("sent_at"),
    )


def consumer_lag(
    records: DataFrame, commits: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Compute the count, total size and oldest timestamp of unread records per consumer group and partition.

    Records are scanned once regardless of the number of groups: they are pre-aggregated into segments, and
    a group's lag is the total of the segments from its committed offset onward.
    """
    committed_offsets = checkpoint_dataframe(get_latest_commits(commits))
    unread_window = Window.partitionBy(*PARTITION_KEYS).orderBy(F.desc("next_offset"))
    return (
        committed_offsets.withColumn("is_position", F.lit(True))
        .unionByName(
            _aggregate_segments(records, committed_offsets, block_size),
            allowMissingColumns=True,
        )
        .select(
            *committed_offsets.columns,
            F.zeroifnull(F.sum("messages").over(unread_window)).alias(
                "unread_messages"
            ),
            F.zeroifnull(F.sum("size").over(unread_window)).alias("unread_bytes"),
            F.min("oldest").over(unread_window).alias("oldest_unread"),
            "is_position",
        )
        .where("is_position")
        .drop("is_position")
    )
