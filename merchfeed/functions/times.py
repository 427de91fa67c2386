"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp}'" if timestamp else "CAST(null AS TIMESTAMP_NTZ)"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (end - start).cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double that `/` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


def get_time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains `timestamp`."""
    return integer_divide(
        seconds_between(timestamp_literal(datetime.min), timestamp), bucket_seconds
    )
