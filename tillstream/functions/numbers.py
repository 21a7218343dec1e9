"""NaN-safe predicates for floating-point columns. Spark orders NaN above every number, so ``NaN > 0`` is true."""

import math

from pyspark.sql import Column


def is_positive(number: Column) -> Column:
    """Check whether the number is finite and greater than 0."""
    return (number > 0) & (number < math.inf)


def is_non_negative(number: Column) -> Column:
    """Check whether the number is finite and at least 0."""
    return (number >= 0) & (number < math.inf)
