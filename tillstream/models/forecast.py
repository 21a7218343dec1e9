"""Forecast one week of hourly invoice volumes per country.

Sales have hour-of-week seasonality. A country's forecast is its exponentially weighted average weekly
volume, distributed over the 168 hours by its seasonal profile. Low-volume countries have too few invoices
for a reliable profile, so each country's profile is shrunk towards the global one.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.operators.aggregates import aggregate, sum_by
from tillstream.storage import checkpoint_dataframe

WEEK_HOURS = 168

# Weight of each week relative to the following week.
_DECAY = 0.85
# Invoice count at which a country's profile and the global profile have equal weight.
_BLEND_INVOICES = 2000.0


def hourly_volumes(lines: DataFrame) -> DataFrame:
    """Count distinct ``invoices`` per country and ``hour_no`` (hours since the epoch)."""
    return aggregate(
        lines.where(
            "country IS NOT NULL AND invoice_no IS NOT NULL AND invoice_timestamp IS NOT NULL"
        ),
        [
            "country",
            clock.period_no(F.col("invoice_timestamp"), clock.HOUR).alias("hour_no"),
        ],
        invoices=F.count_distinct("invoice_no"),
    )


def forecast_week(
    lines: DataFrame, start: datetime, baseline_weeks: int = 7
) -> DataFrame:
    """Forecast the 168 hours from ``start``, which must be on the hour, using all earlier weeks with invoices.

    For evaluation, each row also includes the actual volume and a baseline: the country's mean
    hourly volume over the last ``baseline_weeks`` weeks.
    """
    first_hour = (start - datetime(1970, 1, 1)) // timedelta(hours=1)
    volumes = checkpoint_dataframe(hourly_volumes(lines)).select(
        "country",
        F.floor((F.col("hour_no") - first_hour) / WEEK_HOURS).alias("week"),
        F.pmod(F.col("hour_no") - first_hour, F.lit(WEEK_HOURS)).alias("slot"),
        "invoices",
    )
    recent = F.when(F.col("week") >= -baseline_weeks, F.col("invoices")).otherwise(0)
    past_df = volumes.where("week < 0")
    weight = F.pow(_DECAY, -1 - F.col("week"))
    history = aggregate(
        past_df,
        ["country", "slot"],
        plain=F.sum(recent),
        weighted=F.sum(F.col("invoices") * weight),
    )
    country_totals = aggregate(
        history,
        ["country"],
        plain_total=F.sum("plain"),
        weighted_total=F.sum("weighted"),
    )
    global_profile = sum_by(history, ["slot"], "weighted", "slot_total").select(
        "slot",
        F.try_divide("slot_total", history.select(F.sum("weighted")).scalar()).alias(
            "common_share"
        ),
    )

    total = F.col("weighted_total")
    share = (
        F.zeroifnull("weighted") + _BLEND_INVOICES * F.zeroifnull("common_share")
    ) / (total + _BLEND_INVOICES)
    weekly_volume = F.zeroifnull(
        F.try_divide(
            total, past_df.select("week").distinct().select(F.sum(weight)).scalar()
        )
    )
    return (
        country_totals.withColumn(
            "slot", F.explode(F.expr(f"sequence(0L, {WEEK_HOURS - 1}L)"))
        )
        .join(history, ["country", "slot"], "left")
        .join(volumes.where("week = 0"), ["country", "slot"], "left")
        .join(global_profile, "slot", "left")
        .select(
            "country",
            clock.from_micros((F.col("slot") + first_hour) * clock.HOUR).alias(
                "window_start"
            ),
            F.zeroifnull("invoices").alias("actual_invoices"),
            (F.col("plain_total") / (baseline_weeks * WEEK_HOURS)).alias(
                "baseline_invoices"
            ),
            (weekly_volume * share).alias("forecast_invoices"),
        )
    )
