"""Test that approximate results stay within their error bounds relative to exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.made_up import create_df
from tillstream.operators.sketches import (
    CountMinSketch,
    FrequentTokens,
    daily_customer_sketches,
    rolling_customers,
)
from tillstream.plans import customers, event_time, topics, words


def test_heavy_hitters_include_frequent_words_and_exclude_rare_words(spark, archive):
    heavy_hitters = words.heavy_hitter_words(spark, archive).collect()

    lines = fetch_sql_rows(archive, "SELECT raw_line FROM text_lines")
    exact_counts = Counter(
        word for (line,) in lines for word in line.split(" ") if word
    )
    total = exact_counts.total()
    assert {word for word, count in exact_counts.items() if count >= 0.005 * total} <= {
        row.token for row in heavy_hitters
    }
    for token, estimate, total_tokens in heavy_hitters:
        assert total_tokens == total
        assert exact_counts[token] >= 0.003 * total
        assert abs(estimate - exact_counts[token]) <= 0.001 * total


@pytest.mark.parametrize(
    "order", [sorted, lambda tokens: sorted(tokens, reverse=True), list]
)
def test_frequent_token_summary_stays_within_capacity_and_error_bound(spark, order):
    rng = random.Random(1)
    tokens = order([f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)])
    sketch = FrequentTokens(capacity=9)

    summary = []
    for start in range(0, len(tokens), 600):
        batch_df = create_df(
            spark, "token string", [(token,) for token in tokens[start : start + 600]]
        )
        summary = sketch.add(
            create_df(spark, sketch.SCHEMA, summary), batch_df
        ).collect()
        assert len(summary) <= sketch.capacity + 1

    weights = dict(summary)
    assert weights[None] == len(tokens)
    for token, count in Counter(tokens).items():
        assert 0 <= count - weights.get(token, 0) <= len(tokens) / (sketch.capacity + 1)


def test_heavy_hitters_raises_when_capacity_is_too_small_for_threshold(spark):
    with pytest.raises(ValueError, match="can miss"):
        FrequentTokens(capacity=9).heavy_hitters(
            create_df(spark, FrequentTokens.SCHEMA, []), share=0.05
        )


def test_key_count_estimates_never_undercount_and_rarely_exceed_error_bound(
    spark, archive
):
    estimates = topics.approx_message_key_counts(spark, archive).collect()

    keys = fetch_sql_rows(
        archive,
        "SELECT msg_key FROM topic_messages WHERE topic = 'input' AND msg_key IS NOT NULL",
    )
    exact_counts = Counter(key for (key,) in keys)
    queried_keys = {
        line.split(":")[0]
        for (line,) in fetch_sql_rows(archive, "SELECT raw_line FROM keyed_lines")
        if ":" in line
    }
    assert sorted(row.key_text for row in estimates) == sorted(queried_keys)
    assert {row.total_messages for row in estimates} == {len(keys)}
    errors = [
        row.estimated_count - exact_counts[row.key_text.encode()] for row in estimates
    ]
    assert min(errors) >= 0
    assert sum(error <= 0.0005 * len(keys) for error in errors) >= 0.99 * len(errors)


def test_count_min_stays_within_size_and_error_bounds_at_high_cardinality(spark):
    sketch = CountMinSketch()
    keys_df = spark.range(200_000)
    counters_df = sketch.counters(keys_df, F.col("id"))

    assert counters_df.count() <= sketch.depth * sketch.width
    estimates_df = sketch.estimate(counters_df, keys_df, F.col("id"))
    min_estimate, max_estimate = estimates_df.select(
        F.min("estimated_count"), F.max("estimated_count")
    ).first()
    assert 1 <= min_estimate <= max_estimate <= 1 + 0.0005 * 200_000


def test_rolling_customer_estimates_match_exact_counts_within_tolerance(spark, archive):
    estimates = {
        tuple(row[:3]): row[3:]
        for row in customers.approx_rolling_customers(spark, archive).collect()
    }

    exact_counts = fetch_sql_rows(
        archive,
        """SELECT invoice_date, country, count(*), count(DISTINCT customer_id),
                  (SELECT count(DISTINCT customer_id) FROM invoice_lines
                   WHERE country IS NOT DISTINCT FROM d.country
                     AND invoice_date BETWEEN d.invoice_date - 6 AND d.invoice_date)
           FROM invoice_lines d WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
           GROUP BY invoice_date, country""",
    )
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_high_cardinality_customer_estimates_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(0, 300_000, numPartitions=1).select(
        F.date_add(F.lit(date(2025, 3, 1)), (F.col("id") % 2).cast("int")).alias(
            "invoice_date"
        ),
        F.lit("Spain").alias("country"),
        F.col("id").alias("customer_id"),
    )
    baseline = (
        rolling_customers(daily_customer_sketches(lines_df))
        .drop("line_count")
        .sort("invoice_date")
        .collect()
    )

    assert baseline[1][2:] == pytest.approx((150_000, 300_000), rel=0.05)
    assert_rows_equal(
        rolling_customers(
            daily_customer_sketches(lines_df.union(lines_df).repartition(5))
        ).drop("line_count"),
        baseline,
    )


def test_delay_quantiles_are_observed_values_within_rank_error_bound(spark, archive):
    estimates = event_time.approx_arrival_delay_quantiles(spark, archive).collect()

    delays_by_country = dict(
        fetch_sql_rows(
            archive,
            """SELECT country, list_sort(list(date_diff('second', invoice_timestamp, arrived_at)))
               FROM invoice_lines WHERE invoice_timestamp IS NOT NULL GROUP BY country""",
        )
    )
    assert len(estimates) == len(delays_by_country)
    for country, count, *quantiles, max_delay in estimates:
        delays = delays_by_country[country]
        assert (count, max_delay) == (len(delays), delays[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (probability + 0.002) * count
            assert bisect_right(delays, estimate) >= (probability - 0.002) * count
