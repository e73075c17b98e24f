"""Wall-clock time arithmetic. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_add,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    month,
    quarter,
    substring,
    substring_index,
    trunc,
    upper,
    weekday,
    when,
    year,
)

SECONDS_PER_UNIT = {"quarter_hour": 900, "hour": 3_600, "day": 86_400, "week": 604_800}
MICROS_PER_SECOND = 1_000_000

# The bucket origin is a Monday in year 1, so weeks run Monday to Sunday and bucket indices are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_TIMESTAMP = (
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"
)
_TIME_12_HOUR = r"^(0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"
_DATE_PARTS = {
    "year": year,
    "quarter": quarter,
    "month": month,
    "day": dayofmonth,
    "weekday": weekday,
    "hour": F.hour,
}


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, lit(divisor))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def add_seconds(ts: Column, seconds: Column) -> Column:
    """Add a number of seconds to a timestamp."""
    return ts + seconds * expr("INTERVAL '1' SECOND")


def days_since(start: Column, ts: Column) -> Column:
    """Return the number of full 24-hour periods (not calendar days) since ``start``."""
    return floor(seconds_between(start, ts) / SECONDS_PER_UNIT["day"]).cast("int")


def time_bucket_index(ts: Column, bucket_seconds: Column | int) -> Column:
    """Return the index of the clock-aligned bucket of length ``bucket_seconds`` that contains ``ts``."""
    return integer_divide(seconds_between(expr(_ORIGIN), ts), bucket_seconds)


def bucket_start(bucket_index: Column, bucket_seconds: Column | int) -> Column:
    """Return the start timestamp of a bucket. Inverse of :func:`time_bucket_index`."""
    return add_seconds(expr(_ORIGIN), bucket_index * bucket_seconds)


def period_start(ts: Column, period: str) -> Column:
    """Truncate ``ts`` to the start of its ``hour``, ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if period in SECONDS_PER_UNIT:
        return bucket_start(
            time_bucket_index(ts, SECONDS_PER_UNIT[period]), SECONDS_PER_UNIT[period]
        )
    if period in ("month", "quarter", "year"):
        return trunc(ts.cast("date"), period).cast("timestamp_ntz")
    raise ValueError(f"Unknown calendar period {period!r}.")


def date_parts(ts: Column, parts: Sequence[str], prefix: str = "") -> dict[str, Column]:
    """Extract the given date parts, keyed by name. ``weekday`` starts at Monday = 0."""
    return {prefix + part: _DATE_PARTS[part](ts) for part in parts}


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_clock(text: Column) -> Column:
    """Parse a 12-hour time such as ``9:45:00 PM`` into seconds since midnight, returning null if it is invalid."""
    hour = substring_index(text, ":", 1).try_cast("int") % 12
    is_pm = (upper(substring(text, -2, 1)) == "P").cast("int")
    minute, second = (substring(text, start, 2).try_cast("int") for start in (-8, -5))
    return when(
        text.rlike(_TIME_12_HOUR), (hour + 12 * is_pm) * 3600 + minute * 60 + second
    )


def parse_us_timestamp(text: Column) -> Column:
    """Parse a ``MM/dd/yyyy hh:mm:ss AM`` or ``PM`` timestamp, returning null if it is invalid."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    )
    midnight = iso_date.try_cast("date").cast("timestamp_ntz")
    return when(
        text.rlike(_US_TIMESTAMP),
        add_seconds(midnight, parse_clock(substring(text, 12, 11))),
    )


def day_in_month(month_start: Column, day: Column) -> Column:
    """Return the date for a day of the month, or null if the day is out of range."""
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )
