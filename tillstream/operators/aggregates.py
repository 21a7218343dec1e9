"""Grouped aggregations. All use map-side partial aggregation, so a hot key adds little to the shuffle.

Null keys form their own group. Sums and averages ignore nulls and return null if every value is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], **aggregations: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregations. On a stream, these are running aggregates."""
    return df.groupBy(*keys).agg(*alias_columns(aggregations))


def count_by(
    df: DataFrame, keys: Sequence[Column | str], output_col: str = "count"
) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def sum_by(
    df: DataFrame, keys: Sequence[Column | str], value_col: str, output_col: str = "sum"
) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))


def avg_by(
    df: DataFrame, keys: Sequence[Column | str], value_col: str, output_col: str = "avg"
) -> DataFrame:
    return df.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Return the ``order_by`` and ``value_cols`` columns of the latest row per key, as ranked by ``order_by``."""
    latest_df = aggregate(
        df, keys, latest=F.max(F.struct(*order_by, *value_cols)), **aggregations
    )
    return latest_df.select(*keys, "latest.*", *aggregations)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group of a batch DataFrame, with a 1-based ``rank_no``.

    Spark also applies the limit within each task, so at most ``limit`` rows per group and task are
    shuffled.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).where(F.col("rank_no") <= limit)
