"""Fixed-size sketches for streams whose cardinality is too high to track exactly."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.aggregates import aggregate, count_by, sum_by
from tillstream.operators.skew import MAX_BROADCAST_ROWS

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14


def daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact line count and a HyperLogLog sketch of customer IDs per invoice date and country."""
    return aggregate(
        lines.where("customer_id IS NOT NULL AND invoice_date IS NOT NULL"),
        ["invoice_date", "country"],
        line_count=F.count("*"),
        sketch=F.hll_sketch_agg("customer_id", _REGISTER_BITS),
    )


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union discards the running estimate, which depends on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def rolling_customers(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct customers per day and over the trailing ``days`` from :func:`daily_customer_sketches`."""
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    is_current_day = F.col("age") == 0
    windows = aggregate(
        exploded,
        [F.date_add("invoice_date", F.col("age")).alias("invoice_date"), "country"],
        line_count=F.max(F.when(is_current_day, F.col("line_count"))),
        day_customers=F.max(
            F.when(is_current_day, _distinct_estimate(F.col("sketch")))
        ),
        week_customers=_distinct_estimate(F.hll_union_agg("sketch")),
    )
    return windows.where("line_count IS NOT NULL")


@dataclass(frozen=True)
class FrequentTokens:
    """A Misra-Gries summary of at most ``capacity`` weighted tokens, plus a null-token row for the total.

    Regardless of input order, ``weight`` never exceeds a token's true count and underestimates it by
    at most ``total / (capacity + 1)``.
    """

    SCHEMA = "token string, weight bigint"

    capacity: int = 2000

    def _task_summaries(self, tokens: DataFrame) -> DataFrame:
        """Summarize each partition to keep shuffle size independent of cardinality. Merging keeps the error bound."""
        capacity = self.capacity

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summary = pa.schema(
                {"token": pa.string(), "weight": pa.int64()}
            ).empty_table()
            total = 0
            for batch in batches:
                incoming = pa.table(
                    [batch["token"], np.ones(len(batch), np.int64)],
                    schema=summary.schema,
                )
                by_token = pa.concat_tables([summary, incoming]).group_by(
                    "token", use_threads=False
                )
                sums = by_token.aggregate([("weight", "sum")])
                weights = sums["weight_sum"].to_numpy()
                cutoff = (
                    np.sort(weights)[-capacity - 1] if len(weights) > capacity else 0
                )
                summary = pa.table(
                    [sums["token"], weights - cutoff], schema=summary.schema
                ).filter(weights > cutoff)
                total += len(batch)
            yield from summary.to_batches()
            yield pa.record_batch([[None], [total]], schema=summary.schema)

        return tokens.select(F.make_valid_utf8("token").alias("token")).mapInArrow(
            summarize_partition, self.SCHEMA
        )

    def add(self, summary: DataFrame, tokens: DataFrame) -> DataFrame:
        """Return the summary updated with a batch of non-null tokens."""
        weights = sum_by(
            self._task_summaries(tokens).unionByName(summary),
            ["token"],
            "weight",
            "weight",
        )
        # The total ranks first, then the tokens to keep, then the token whose weight is subtracted from all tokens.
        row_limit = self.capacity + 2
        order = [F.desc("weight"), F.asc_nulls_first("token")]
        top_window = Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            weights.orderBy(*order)
            .limit(row_limit)
            .withColumn(
                "toll", F.zeroifnull(F.nth_value("weight", row_limit).over(top_window))
            )
            .selectExpr("token", "IF(token IS NULL, weight, weight - toll) AS weight")
            .where("weight > 0")
        )

    def heavy_hitters(self, summary: DataFrame, share: float) -> DataFrame:
        """Return every token that may account for at least ``share`` of all occurrences."""
        error_bound = 1 / (self.capacity + 1)
        if share <= error_bound:
            raise ValueError(
                f"a summary of {self.capacity} tokens can miss tokens with a share of {share}"
            )
        total = summary.where("token IS NULL").select("weight").scalar()
        estimates = summary.where("token IS NOT NULL").select(
            "token",
            F.col("weight").alias("estimated_count"),
            total.alias("total_tokens"),
        )
        return estimates.where(
            F.col("estimated_count") >= (share - error_bound) * F.col("total_tokens")
        )


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch stored as a table of at most ``depth * width`` counters.

    Estimates never undercount. The probability of overcounting by more than ``e / width`` of the
    total is at most ``e ** -depth``.
    """

    depth: int = 5
    width: int = 8192

    def _cells(self, key: Column) -> Column:
        buckets = [
            F.pmod(F.xxhash64(F.lit(row), key), F.lit(self.width))
            for row in range(self.depth)
        ]
        return F.posexplode(F.array(*buckets)).alias("row_no", "slot_no")

    def counters(self, rows: DataFrame, key: Column) -> DataFrame:
        """Build the sketch of non-null keys. This is a plain aggregation, so streaming queries keep it as state."""
        return count_by(
            rows.where(key.isNotNull()).select(self._cells(key)),
            ["row_no", "slot_no"],
            "hits",
        )

    def estimate(self, counters: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
        """Add ``estimated_count`` and the sketch's ``total_count`` to each distinct row of ``keys``."""
        total = (
            counters.where("row_no = 0").select(F.zeroifnull(F.sum("hits"))).scalar()
        )
        if self.depth * self.width <= MAX_BROADCAST_ROWS:
            counters = F.broadcast(counters)
        key_counters = (
            keys.distinct()
            .select("*", self._cells(key))
            .join(counters, ["row_no", "slot_no"], "left")
        )
        estimates = aggregate(
            key_counters, keys.columns, estimated_count=F.min(F.zeroifnull("hits"))
        )
        return estimates.withColumn("total_count", total)
