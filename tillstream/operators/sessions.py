"""Sessionization: group each key's rows into sessions separated by an inactivity gap.

Rows are first pre-aggregated into time slots as wide as the gap. A slot never spans two sessions, so
sessions are built by merging adjacent slots. The first step is a plain aggregation: it supports
streaming, accepts arbitrarily late rows, and reduces even hot keys to one row per slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import clock
from tillstream.operators.aggregates import aggregate


def aggregate_session_slots(
    rows: DataFrame, keys: Sequence[str], time_col: str, gap: int, **aggs: Column
) -> DataFrame:
    """Compute ``aggs``, ``first_event`` and ``last_event`` per key and ``slot_no``. ``gap`` is in microseconds."""
    slot_no = clock.period_no(F.col(time_col), gap).alias("slot_no")
    return aggregate(
        rows,
        [*keys, slot_no],
        first_event=F.min(time_col),
        last_event=F.max(time_col),
        **aggs
    )


def merge_session_slots(
    slots: DataFrame, keys: Sequence[str], gap: int, **aggs: Column
) -> DataFrame:
    """Aggregate slots into one row per session. Inactivity of exactly ``gap`` does not end a session."""
    slot_window = Window.partitionBy(*keys).orderBy("slot_no")
    idle_time = clock.to_micros(F.col("first_event")) - clock.to_micros(
        F.lag("last_event").over(slot_window)
    )
    sessionized = slots.withColumn("pause", idle_time).withColumn(
        "session_no", F.count_if(F.col("pause") > gap).over(slot_window)
    )
    sessions = aggregate(
        sessionized,
        [*keys, "session_no"],
        first_event=F.min("first_event"),
        last_event=F.max("last_event"),
        **aggs
    )
    return sessions.drop("session_no")
