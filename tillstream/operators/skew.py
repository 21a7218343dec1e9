"""Skew-resistant joins and running aggregates that distribute hot keys across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.aggregates import aggregate, count_by
from tillstream.storage import checkpoint_dataframe

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 2_000_000


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small; larger tables use a shuffle join."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, *, stored: bool = False, exact: bool = True
) -> DataFrame:
    """Filter a materialized table with a null-safe semi join on all columns of ``keys``.

    The first key column must be a number, date or timestamp. Its range is pushed down to the scan, skipping
    most files if the table is sorted by it. Small key sets are broadcast to avoid shuffling the table.

    Set ``stored`` if the keys are already distinct and materialized. Use ``exact=False`` to prefilter for a join:
    all rows in the range are returned if a shuffle is needed but is not guaranteed to remove half of them.
    """
    keys, key_field = (
        keys if stored else checkpoint_dataframe(keys.distinct())
    ), keys.schema[0]
    key_col = F.col(key_field.name)
    key_count, *bounds = keys.select(
        F.count("*"), F.min(key_col).cast("string"), F.max(key_col).cast("string")
    ).first()
    candidates = rows.where(
        key_col.isNull()
        | key_col.between(*(F.lit(b).cast(key_field.dataType) for b in bounds))
    )
    if (
        not exact
        and key_count > MAX_BROADCAST_ROWS
        and candidates.count() < 2 * key_count
    ):
        return candidates
    lookup = keys.toDF(*(f"_{name}" for name in keys.columns))
    conditions = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys.columns]
    return candidates.join(
        F.broadcast(lookup) if key_count <= MAX_BROADCAST_ROWS else lookup,
        conditions,
        "left_semi",
    )


def find_hot_keys(
    counts: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return keys whose ``count`` exceeds ``rows_per_task``, with the number of salt buckets as the last column."""
    bucket_counts = counts.select(
        *keys, F.ceil(F.col("count") / rows_per_task).alias("_parts")
    )
    return broadcast_if_small(checkpoint_dataframe(bucket_counts.where("_parts > 1")))


def salted_join(
    rows: DataFrame, lookup: DataFrame, hot_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the key columns from :func:`find_hot_keys`, salting hot keys and replicating their lookup rows."""
    keys = hot_keys.columns[:-1]
    buckets = F.coalesce("_parts", F.lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), buckets)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt", "_parts")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
    counted_in: str | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a narrow lookup table with one row per key, avoiding skewed partitions.

    A small lookup is broadcast. Otherwise, each hot key is salted according to its row count, and only
    the lookup rows for those keys are replicated. Identical rows get the same salt, so collapse heavily
    duplicated rows first. ``how`` must be ``inner`` or any left join. To avoid counting rows per key,
    pass either ``counted_in``, the name of a lookup column holding those counts, or ``counts``, a
    DataFrame of the input keys with their ``count``.
    """
    keys = list(keys)
    lookup = checkpoint_dataframe(lookup)
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), keys, how)

    if counts is None:
        counts = (
            lookup.withColumn("count", F.col(counted_in))
            if counted_in
            else count_by(rows, keys)
        )
    return salted_join(rows, lookup, find_hot_keys(counts, keys, rows_per_task), how)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, sorted by ``order`` and excluding the current row.

    A plain window would sort all of a key's rows in one task. Instead, rows are partitioned by key and
    ``block``, and earlier blocks contribute through per-block aggregates. ``block`` must be
    non-decreasing in ``order``, and neither it nor the keys may be null. With no preceding rows, sums
    are 0 and maxima are null.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    values = sums | maxima
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    with_block = rows.withColumn("_block", block)
    totals = aggregate(
        with_block,
        [*keys, "_block"],
        **{name: func(values[name]) for name, func in agg_funcs.items()},
    )
    prefix_totals = totals.withColumns(
        {name: func(name).over(preceding_blocks) for name, func in agg_funcs.items()}
    )
    running_aggs = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    } | {
        name: F.greatest(name, F.max(value).over(preceding_rows))
        for name, value in maxima.items()
    }
    return (
        with_block.join(prefix_totals, [*keys, "_block"])
        .withColumns(running_aggs)
        .drop("_block")
    )
