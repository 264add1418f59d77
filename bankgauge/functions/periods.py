"""Calendar arithmetic on quarters, months and weekdays, independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    last_day,
    least,
    lit,
    make_date,
    month,
    pmod,
    unix_seconds,
    weekday,
)

EPOCH_MONDAY = dt.date(1970, 1, 5)
SECONDS_PER_DAY = 86_400


def quarter_number(year: Column | None = None, quarter: Column | None = None) -> Column:
    """Return a sequential quarter index, by default from the ``year`` and ``quarter`` columns."""
    year = col("year") if year is None else year
    quarter = col("quarter") if quarter is None else quarter
    return year * 4 + quarter - 1


def quarter_number_of(date: Column) -> Column:
    """Return the ``quarter_number`` of a date."""
    return quarter_number(F.year(date), F.quarter(date))


def year_of(number: Column) -> Column:
    """Return the year of a ``quarter_number``."""
    return floor(number / 4).cast("int")


def quarter_of(number: Column) -> Column:
    """Return the calendar quarter (1 to 4) of a ``quarter_number``."""
    return (pmod(number, lit(4)) + 1).cast("int")


def period_label(number: Column | None = None, separator: str = "-") -> Column:
    """Format a ``quarter_number``, e.g. ``2021-Q3``. Defaults to the current row's quarter."""
    number = quarter_number() if number is None else number
    return concat(year_of(number), lit(f"{separator}Q"), quarter_of(number))


def quarter_end(number: Column) -> Column:
    """Return the last day of a ``quarter_number``."""
    return last_day(make_date(year_of(number), quarter_of(number) * 3, lit(1)))


def month_number(date: Column) -> Column:
    """Return a sequential month index that continues across years."""
    return F.year(date) * 12 + month(date) - 1


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def is_weekday(date: Column) -> Column:
    """Return true for Monday to Friday."""
    return weekday(date) < 5


def weekday_number(date: Column) -> Column:
    """Return a sequential weekday index. Weekend dates map to the following Monday."""
    weeks = floor(datediff(date, lit(EPOCH_MONDAY)) / 7)
    return weeks * 5 + least(weekday(date), lit(5))


def weekday_date(number: Column) -> Column:
    """Convert a ``weekday_number`` to a date."""
    days = floor(number / 5) * 7 + pmod(number, lit(5))
    return date_add(lit(EPOCH_MONDAY), days.cast("int"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
