"""Arrival delay metrics and watermark analysis for late-arriving invoice lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.operators.aggregates import aggregate, alias_columns
from tillstream.storage import checkpoint_dataframe

CANDIDATE_DELAY_HOURS = (0, 1, 24, 72, 168, 336)
DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}


def filter_late_lines(lines: DataFrame, watermark_micros: int) -> DataFrame:
    """Return lines whose hourly window ended at or before the watermark, adding ``window_end`` and ``watermark_at``."""
    annotated_lines = lines.withColumns(
        {
            "window_end": clock.period_end(F.col("invoice_timestamp"), clock.HOUR),
            "watermark_at": clock.from_micros(F.lit(watermark_micros)),
        }
    )
    return annotated_lines.where("window_end <= watermark_at")


def delay_tradeoff(
    lines: DataFrame, delay_hours: Sequence[int] = CANDIDATE_DELAY_HOURS
) -> DataFrame:
    """Count the lines that hourly windows would drop, write and leave pending under each watermark delay.

    Each delivery is evaluated against the watermark set by earlier deliveries. A single scan aggregates
    the lines to one row per delivery and hour, and the result is reused for every delay.
    """
    event_time = F.col("invoice_timestamp")
    hourly_counts = checkpoint_dataframe(
        aggregate(
            lines.where(event_time.isNotNull()),
            ["delivery_no", clock.period_no(event_time, clock.HOUR).alias("hour_no")],
            line_count=F.count("*"),
        )
    )
    # These windows are unpartitioned, but process only one row per delivery.
    delivery_window = Window.orderBy("delivery_no")
    deliveries = aggregate(
        hourly_counts, ["delivery_no"], newest=F.max("hour_no")
    ).select(
        "delivery_no",
        F.max("newest")
        .over(delivery_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("newest_before"),
        F.max("newest").over(Window.partitionBy()).alias("newest_overall"),
    )

    def count_outcomes(delay: int) -> Column:
        # An hourly window is closed if and only if the watermark falls in a later hour.
        is_dropped = F.coalesce(
            F.col("hour_no") < F.col("newest_before") - delay, F.lit(False)
        )
        is_closed = F.col("hour_no") < F.col("newest_overall") - delay
        conditions = {
            "dropped_lines": is_dropped,
            "written_lines": is_closed & ~is_dropped,
            "pending_lines": ~is_closed,
        }
        counts = {
            name: F.zeroifnull(F.sum(F.when(condition, F.col("line_count"))))
            for name, condition in conditions.items()
        }
        return F.struct(F.lit(delay).alias("delay_hours"), *alias_columns(counts))

    outcomes = hourly_counts.join(deliveries, "delivery_no").agg(
        F.array(*map(count_outcomes, delay_hours)).alias("outcomes")
    )
    return outcomes.select(F.inline("outcomes"))


def arrival_delay_quantiles(lines: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate sale-to-arrival delay quantiles per country in whole seconds, with relative rank error ``1 / accuracy``."""
    sale_seconds, arrival_seconds = (
        clock.period_no(F.col(name), clock.SECOND)
        for name in ("invoice_timestamp", "arrived_at")
    )
    delays = lines.where("invoice_timestamp IS NOT NULL").select(
        "country", (arrival_seconds - sale_seconds).alias("delay")
    )
    quantiles = F.percentile_approx("delay", list(DELAY_QUANTILES.values()), accuracy)
    return aggregate(
        delays,
        ["country"],
        line_count=F.count("*"),
        **{name: quantiles[index] for index, name in enumerate(DELAY_QUANTILES)},
        max_delay=F.max("delay"),
    )
