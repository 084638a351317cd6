"""Date expressions whose results do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index for month arithmetic and window range frames."""
    return F.year(date) * 12 + F.month(date)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("bigint")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(timestamp), _MICROS_PER_DAY))


def day_from_nanos(nanos: Column) -> Column:
    """Convert nanoseconds since the Unix epoch to a date."""
    return F.date_from_unix_date(floor_div(nanos, 1000 * _MICROS_PER_DAY))
