"""Time window aggregations. Windows are epoch-aligned, with an inclusive start and an exclusive end."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.operators.aggregates import aggregate
from tillstream.operators.rows import stamp_processing_time

# Spark's initial watermark is the Unix epoch. This offset shifts even timestamps from year 1 past it.
_EVENT_TIME_OFFSET = 2000 * 365 * clock.DAY


def window_agg(
    rows: DataFrame,
    time_col: str,
    size: str,
    keys: Sequence[str],
    *,
    slide: str | None = None,
    watermark: str | None = None,
    **aggs: Column,
) -> DataFrame:
    """Compute ``aggs`` per ``window_start``, ``window_end`` and key. Rows with a null timestamp are dropped.

    :param time_col: name of a timezone-naive UTC timestamp column.
    :param slide: interval between window starts; defaults to tumbling windows.
    :param watermark: allowed lateness for streaming rows. In append mode, each window is then emitted
        once and its state is evicted. Without it, late rows always update their window. When it is set,
        timestamps in state and progress reports are about 2,000 years ahead, so no row is initially late.
    """
    start, end = F.col("window.start"), F.col("window.end")
    if watermark is not None:
        shift = _EVENT_TIME_OFFSET - _EVENT_TIME_OFFSET % F.expr(
            f"INTERVAL {slide or size} div INTERVAL 1 MICROSECOND"
        )
        rows = rows.withColumn(
            time_col, clock.to_instant(F.col(time_col), shift)
        ).withWatermark(time_col, watermark)
        start, end = (
            clock.from_micros(F.unix_micros(bound) - shift) for bound in (start, end)
        )
    windows = aggregate(rows, [F.window(time_col, size, slide), *keys], **aggs)
    return windows.select(
        start.alias("window_start"), end.alias("window_end"), *keys, *aggs
    )


def processing_time_agg(
    stream: DataFrame, size: str, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Apply :func:`window_agg` on processing time, closing windows even while the stream is idle.

    The watermark only advances when rows arrive, so each micro-batch gets a heartbeat row of nulls.
    Aggregations must therefore ignore nulls: count a column, not ``*``. Use an interval or drain trigger.
    """
    heartbeats = stream.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    rows = stream.withColumn("is_input", F.lit(True)).unionByName(
        heartbeats.select(F.lit(False).alias("is_input")), allowMissingColumns=True
    )
    timestamped = stamp_processing_time(rows)
    windows = window_agg(
        timestamped,
        "processing_time",
        size,
        keys,
        watermark="0 seconds",
        has_input=F.some("is_input"),
        **aggs,
    )
    return windows.where("has_input").drop("has_input")
