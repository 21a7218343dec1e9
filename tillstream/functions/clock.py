"""Arithmetic on ``timestamp_ntz`` values in UTC.

Casts and ``date_trunc`` use the session time zone and shift timestamps that fall in a daylight
saving time (DST) gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 0001-01-01 00:00:00, in microseconds since the epoch.
MIN_TIMESTAMP_MICROS = -719_162 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL 1 MICROSECOND")
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def to_instant(timestamp: Column, offset_micros: Column | int = 0) -> Column:
    """Convert a ``timestamp_ntz`` to the ``timestamp`` type that watermarks require, adding ``offset_micros``."""
    return F.timestamp_micros(to_micros(timestamp) + offset_micros)


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_micros(F.unix_micros(instant))


def period_no(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    micros = to_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def period_end(timestamp: Column, period_micros: int) -> Column:
    """Return the first period boundary strictly after the timestamp."""
    return from_micros((period_no(timestamp, period_micros) + 1) * period_micros)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string to UTC, returning null if invalid. Strings without an offset are assumed to be UTC."""
    has_offset = text.rlike(r":\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)$")
    return F.when(has_offset, from_instant(text.try_cast("timestamp"))).otherwise(
        text.try_cast("timestamp_ntz")
    )
