"""Date and timestamp expressions. Timestamps use ``timestamp_ntz``, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_clock_time(instant: Column) -> Column:
    """Convert ``instant`` to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def to_day(value: Column) -> Column:
    """Cast a timestamp or string to a date, returning null for unparseable strings."""
    return value.try_cast("date")


def to_time(text: Column, allow_day: bool = False) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, also accepting ``yyyy-MM-dd`` if ``allow_day`` is set.

    Other formats and invalid dates return null.
    """
    pattern = rf"\A{_DATE_PATTERN}({_TIME_PATTERN}){'?' if allow_day else ''}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def minute_start(time: Column) -> Column:
    """Truncate ``time`` to the minute. Avoids ``date_trunc``, which converts through the session time zone."""
    micros = (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("int")
    return F.timestamp_add("MICROSECOND", -micros, time)


def elapsed_days(since: Column, as_of: datetime) -> Column:
    """Count 24-hour periods from ``since`` to ``as_of``, rounding down. Negative if ``since`` is later."""
    seconds = (timestamp_ntz_literal(as_of) - since).cast("decimal(20,6)")
    return F.floor(seconds / _SECONDS_PER_DAY).cast("bigint")


def parse_month_name(name: Column) -> Column:
    """Parse a case-insensitive three-letter English month name as 1 to 12, or null if invalid."""
    return F.nullif(
        F.array_position(F.lit(list(MONTH_NAMES)), F.lower(name)), F.lit(0)
    ).cast("int")


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if ``year`` or ``month`` is out of range."""
    return F.when(
        month.between(1, 12) & year.between(1, 9999), F.make_date(year, month, F.lit(1))
    )


def month_ends(start: Column, end: Column) -> Column:
    """Return an array of the month-end dates between ``start`` and ``end``, inclusive."""
    first_month = F.trunc(start, "month")
    last_month = F.add_months(F.trunc(F.date_add(end, 1), "month"), -1)
    month_diff = F.round(F.months_between(last_month, first_month)).cast("int")
    end_dates = F.transform(
        F.sequence(F.lit(0), month_diff),
        lambda i: F.last_day(F.add_months(first_month, i)),
    )
    return F.when(month_diff >= 0, end_dates).otherwise(F.array().cast("array<date>"))


def year_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")
