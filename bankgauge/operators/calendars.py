"""Detect gaps in prices and statements by comparing them with the calendar."""

import datetime as dt
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from bankgauge.functions import periods
from bankgauge.functions.windows import bank_quarterly_window

LAST_TRADING_DAY = dt.date(2024, 12, 31)
REPORTING_QUARTER = (2024, 4)


def calendar_spine(
    ranges: DataFrame,
    start_date: Column,
    end_date: Column,
    frequency: Literal["weekday", "quarter_end"],
    output_col: str,
) -> DataFrame:
    """Explode each row into one per weekday or quarter end, with the date in ``output_col``.

    Both bounds are inclusive. A range that is reversed or has a null bound produces no rows.
    """
    end_exclusive = date_add(end_date, 1)
    if frequency == "weekday":
        start = periods.weekday_number(start_date)
        stop = periods.weekday_number(end_exclusive)
        to_date = periods.weekday_date
    elif frequency == "quarter_end":
        start = periods.quarter_number_of(start_date)
        stop = periods.quarter_number_of(end_exclusive)
        to_date = periods.quarter_end
    else:
        raise ValueError(f"Unknown calendar frequency: {frequency!r}")
    exploded = ranges.withColumn(
        output_col, explode(when(start < stop, sequence(start, stop - 1)))
    )
    return exploded.withColumn(output_col, to_date(col(output_col)))


def trading_gaps(
    prices: DataFrame, banks: DataFrame, last_day: dt.date = LAST_TRADING_DAY
) -> DataFrame:
    """Find runs of consecutive weekdays with no usable price within each listing period.

    Holidays count as trading days. Open-ended listings run to ``last_day``.
    """
    day, next_day = col("day"), col("next_day")
    return (
        _listed_days(prices, banks, last_day)
        .filter(next_day - day > 1)
        .select(
            "bank",
            periods.weekday_date(day + 1).alias("gap_start"),
            periods.weekday_date(next_day - 1).alias("gap_end"),
            (next_day - day - 1).alias("missing_days"),
        )
    )


def price_calendar(
    prices: DataFrame, banks: DataFrame, last_day: dt.date = LAST_TRADING_DAY
) -> DataFrame:
    """Forward-fill weekday closing prices to every weekday of each listing, with their staleness.

    Price and staleness are null before the listing's first price.
    """
    day, close = col("day"), col("close_price")
    start_date = periods.weekday_date(when(close.isNull(), day + 1).otherwise(day))
    end_date = periods.weekday_date(col("next_day") - 1)
    days = calendar_spine(
        _listed_days(prices, banks, last_day),
        start_date,
        end_date,
        "weekday",
        "trade_date",
    )
    staleness = when(close.isNotNull(), periods.weekday_number(col("trade_date")) - day)
    return days.select(
        "bank", "trade_date", close, staleness.cast("int").alias("weekdays_stale")
    )


def _listed_days(prices: DataFrame, banks: DataFrame, last_day: dt.date) -> DataFrame:
    """Return each listing's priced weekday numbers and two sentinel rows, each with ``next_day``.

    The sentinels have a null price and sit just outside the listing period, so leading and
    trailing gaps need no special handling and the full calendar never has to be generated.
    """
    end_exclusive = date_add(coalesce("listed_to", lit(last_day)), 1)
    lower_bound = col("before")
    upper_bound = col("after")
    day = col("day")
    listings = banks.filter(col("listed_from").isNotNull()).select(
        "bank",
        (periods.weekday_number(col("listed_from")) - 1).alias("before"),
        periods.weekday_number(end_exclusive).alias("after"),
    )
    sentinels = listings.filter(upper_bound > lower_bound).withColumn(
        "day", explode(array(lower_bound, upper_bound))
    )
    weekday_prices = prices.filter(periods.is_weekday(col("trade_date"))).select(
        "bank", periods.weekday_number(col("trade_date")).alias("day"), "close_price"
    )
    bank_window = Window.partitionBy("bank")
    is_listed = (day > F.max(lower_bound).over(bank_window)) & (
        day < F.max(upper_bound).over(bank_window)
    )
    timeline = sentinels.unionByName(weekday_prices, allowMissingColumns=True)
    filtered = timeline.withColumn(
        "is_kept", lower_bound.isNotNull() | is_listed
    ).filter("is_kept")
    next_day = lead(day).over(bank_window.orderBy(day))
    return filtered.select("bank", day, "close_price", next_day.alias("next_day"))


def filing_calendar(
    financials: DataFrame, reporting_quarter: tuple[int, int] = REPORTING_QUARTER
) -> DataFrame:
    """Return every quarter from each bank's first statement to the reporting (year, quarter).

    Each row shows whether the quarter was filed and the number of quarters since the last filing.
    """
    end_quarter = periods.quarter_number(*map(lit, reporting_quarter))
    filed_quarter = col("filed")
    filings = financials.withColumn("filed", periods.quarter_number()).filter(
        filed_quarter <= end_quarter
    )
    valid_to = coalesce(
        lead(filed_quarter).over(bank_quarterly_window()) - 1, end_quarter
    )
    quarters = calendar_spine(
        filings.select("bank", filed_quarter, valid_to.alias("until")),
        periods.quarter_end(filed_quarter),
        periods.quarter_end(col("until")),
        "quarter_end",
        "quarter_end",
    )
    quarter_number = periods.quarter_number_of(col("quarter_end"))
    return quarters.select(
        "bank",
        "quarter_end",
        periods.period_label(quarter_number).alias("period"),
        (quarter_number == filed_quarter).alias("is_filed"),
        periods.period_label(filed_quarter).alias("last_filed_period"),
        (quarter_number - filed_quarter).alias("quarters_behind"),
    )
