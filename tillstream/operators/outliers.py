"""Average prices that are robust to data entry errors, using sigma clipping.

Prices more than a few standard deviations from a product's mean are removed iteratively until no
outliers remain. Lines are first pre-aggregated to a count per distinct price. Products with few
distinct prices are then clipped in a single row using array functions. Lines of the remaining
products stay distributed across the cluster and are scanned once per iteration.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import is_positive
from tillstream.operators.aggregates import aggregate, count_by
from tillstream.operators.skew import broadcast_if_small
from tillstream.storage import checkpoint_dataframe, materialize_to_parquet

MAX_DEVIATIONS = 3
# A half-cent tolerance prevents rounding errors from creating outliers when the variance is near zero.
PRICE_TOLERANCE = 0.005


def _is_inlier(price: Column, mean: Column, variance: Column) -> Column:
    return F.abs(price - mean) <= MAX_DEVIATIONS * F.sqrt(variance) + PRICE_TOLERANCE


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of for each element ``func`` iterates over."""
    return F.transform(F.array(value), func)[0]


def _line_count(prices: Column) -> Column:
    return F.aggregate(
        prices, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry.lines
    )


def _weighted_mean(
    prices: Column, transform: Callable[[Column], Column] = lambda price: price
) -> Column:
    total = F.aggregate(
        prices,
        F.lit(0.0),
        lambda acc, entry: acc + transform(entry.unit_price) * entry.lines,
    )
    return total / _line_count(prices)


def _remove_outliers(prices: Column) -> Column:
    def filter_inliers(mean: Column) -> Column:
        return _let(
            _weighted_mean(prices, lambda price: (price - mean) ** 2),
            lambda variance: F.filter(
                prices, lambda entry: _is_inlier(entry.unit_price, mean, variance)
            ),
        )

    return _let(_weighted_mean(prices), filter_inliers)


def _sigma_clip_arrays(price_counts: DataFrame) -> DataFrame:
    def make_state(inliers: Column, rounds: Column, converged: Column) -> Column:
        return F.struct(
            inliers.alias("kept"), rounds.alias("rounds"), converged.alias("settled")
        )

    def clip_once(state: Column, _: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            removed_any = F.size(inliers) < F.size(state.kept)
            return make_state(
                inliers, state.rounds + removed_any.cast("int"), ~removed_any
            )

        return F.when(state.settled, state).otherwise(
            _let(_remove_outliers(state.kept), update_state)
        )

    arrays = aggregate(
        price_counts,
        ["stock_code"],
        prices=F.sort_array(F.collect_list(F.struct("unit_price", "lines"))),
    )
    # Every iteration except the last removes a price, so one iteration per price guarantees convergence.
    final_state = F.aggregate(
        "prices", make_state(F.col("prices"), F.lit(0), F.lit(False)), clip_once
    )
    inliers = F.col("final.kept")
    return arrays.withColumn("final", final_state).select(
        "stock_code",
        _line_count(inliers).alias("kept_lines"),
        (_line_count(F.col("prices")) - _line_count(inliers)).alias("removed_lines"),
        "final.rounds",
        _weighted_mean(inliers).alias("avg_unit_price"),
    )


def _sigma_clip_distributed(lines: DataFrame) -> DataFrame:
    """Sigma-clip by rescanning the distributed lines. Each pass only narrows each product's inlier price range."""
    price = F.col("unit_price")
    aggs = {
        "kept_lines": F.count("*"),
        "avg_unit_price": F.avg(price),
        "variance": F.var_pop(price),
        "lowest": F.min(price),
        "highest": F.max(price),
    }
    in_range = price.between(F.col("lowest"), F.col("highest"))
    is_retained = in_range & _is_inlier(
        price, F.col("avg_unit_price"), F.col("variance")
    )

    converged = []
    pending = checkpoint_dataframe(
        aggregate(lines, ["stock_code"], all_lines=F.count("*"), **aggs)
    )
    while not pending.isEmpty():
        inliers = lines.join(broadcast_if_small(pending), "stock_code").where(
            is_retained
        )
        group_cols = ["stock_code", "all_lines", F.col("kept_lines").alias("before")]
        stats = checkpoint_dataframe(aggregate(inliers, group_cols, **aggs))
        converged.append(
            stats.where("kept_lines = before").withColumn(
                "rounds", F.lit(len(converged))
            )
        )
        pending = stats.where("kept_lines < before").drop("before")
    return reduce(DataFrame.unionByName, converged).selectExpr(
        "stock_code",
        "kept_lines",
        "all_lines - kept_lines AS removed_lines",
        "rounds",
        "avg_unit_price",
    )


def clipped_prices(lines: DataFrame, max_list_length: int = 20_000) -> DataFrame:
    """Return the sigma-clipped mean of each product's positive prices, with clipping statistics.

    ``rounds`` counts the iterations that removed outliers. Products with more than ``max_list_length``
    distinct prices use the distributed implementation; the threshold does not affect the result.
    """
    is_valid = F.col("stock_code").isNotNull() & is_positive(F.col("unit_price"))
    valid_lines = lines.where(is_valid).select("stock_code", "unit_price")
    price_counts = materialize_to_parquet(
        count_by(valid_lines, ["stock_code", "unit_price"], "lines")
    )
    hot_keys = checkpoint_dataframe(
        count_by(price_counts, ["stock_code"]).where(F.col("count") > max_list_length)
    )
    if hot_keys.isEmpty():
        return _sigma_clip_arrays(price_counts)
    hot_keys = broadcast_if_small(hot_keys)
    return _sigma_clip_arrays(
        price_counts.join(hot_keys, "stock_code", "left_anti")
    ).unionByName(
        _sigma_clip_distributed(
            materialize_to_parquet(
                valid_lines.join(hot_keys, "stock_code", "left_semi")
            )
        )
    )
