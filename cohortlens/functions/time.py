"""Zone-free calendar helpers for UTC wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc`` returns a zoned timestamp evaluated in the session
zone; these helpers build the result from calendar fields instead, so they
give the same answer whatever the session zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value) -> Column:
    """A literal column for a date, datetime or string, or the column itself."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        # From text: a datetime literal would pass through the driver's local zone.
        utc = value.astimezone(dt.timezone.utc).replace(tzinfo=None) if value.tzinfo else value
        return F.lit(utc.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(value)


def month_start(c: Column) -> Column:
    """First day of the calendar month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(c), "month")


def week_start(c: Column) -> Column:
    """Monday of the week of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(c), "week")


def hour_start(c: Column) -> Column:
    """The timestamp truncated to its hour, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def epoch_seconds(c: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock timestamp (floor)."""
    days = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c))


def local_wall_time(c: Column, tz: str) -> Column:
    """UTC wall time converted to the wall time of ``tz`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), c)


def to_date_value(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_datetime_value(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def first_of_month(value) -> dt.date:
    d = to_date_value(value)
    return d.replace(day=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps the day to the target month's length."""
    y, m = divmod(d.month - 1 + months, 12)
    y += d.year
    m += 1
    import calendar
    day = min(d.day, calendar.monthrange(y, m)[1])
    return dt.date(y, m, day)
