"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS
WEEK_MICROS = 7 * DAY_MICROS


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive ``dt`` is interpreted as UTC."""
    return F.lit(dt.replace(tzinfo=dt.tzinfo or UTC).isoformat()).cast("timestamp")


def period_index(timestamp: Column | str, length_micros: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    length = F.lit(length_micros)
    return F.call_function("div", micros - F.pmod(micros, length), length)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_index(timestamp, DAY_MICROS).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC year."""
    return F.year(utc_day(timestamp))


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def decade_of(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return (year - F.pmod(year, F.lit(10))).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)
