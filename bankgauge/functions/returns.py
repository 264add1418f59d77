"""Return and risk metrics for share prices."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    lit,
    product,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from bankgauge.functions.numeric import percent_change, has_variation
from bankgauge.functions.windows import cumulative_frame

TRADING_DAYS_PER_YEAR = 252
RISK_FREE_RATE = 0.02


def annualised(daily_value: Column) -> Column:
    """Annualise a daily standard deviation, or a ratio with one as its denominator."""
    return daily_value * math.sqrt(TRADING_DAYS_PER_YEAR)


def sharpe_ratio(
    daily_return: Column, risk_free_rate: float = RISK_FREE_RATE
) -> Column:
    """Aggregate daily returns into an annualised Sharpe ratio, or 0 if they are constant."""
    excess_return = avg(daily_return) - risk_free_rate / TRADING_DAYS_PER_YEAR
    daily_sharpe = try_divide(excess_return, stddev_samp(daily_return))
    return coalesce(
        when(has_variation(daily_return), annualised(daily_sharpe)), lit(0.0)
    )


def compound_return_pct(daily_return: Column) -> Column:
    """Aggregate non-null returns into a compound percentage return, or 0 if there are none."""
    return (coalesce(product(1.0 + daily_return), lit(1.0)) - 1.0) * 100.0


def running_peak(price: Column, window: WindowSpec) -> Column:
    """Return the running maximum price over an ordered window, including the current row."""
    return F.max(price).over(cumulative_frame(window))


def drawdown_pct(price: Column, peak: Column) -> Column:
    """Return the drawdown from ``peak`` as a negative percentage, or null unless ``peak > 0``."""
    return when(peak > 0, percent_change(price, peak))


def price_path(start_price: Column, daily_return: Column, window: WindowSpec) -> Column:
    """Return ``start_price`` on the window's first row, then compound it by each later return."""
    growth_factor = 1.0 + coalesce(daily_return, lit(0.0))
    is_first = row_number().over(window) == 1
    return product(when(is_first, start_price).otherwise(growth_factor)).over(
        cumulative_frame(window)
    )
