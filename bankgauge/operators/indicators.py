"""Rolling volatility, moving averages and the signals derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    trunc,
    when,
)

from bankgauge.functions import scales
from bankgauge.functions.numeric import round_half_even
from bankgauge.functions.returns import annualised
from bankgauge.functions.windows import (
    bank_daily_window,
    preceding_frame,
    cumulative_frame,
)
from bankgauge.operators.cleaning import QUOTE_ORDER, latest_quotes
from bankgauge.operators.rolling import with_rolling_stddev, with_rolling_means

# Window lengths, in rows of a bank's history rather than calendar days.
VOLATILITY_ROWS = 30
MOVING_AVERAGE_ROWS = {"ma_50": 50, "ma_200": 200}
MAX_WINDOW_ROWS = max(VOLATILITY_ROWS, *MOVING_AVERAGE_ROWS.values())


def with_volatility(quotes: DataFrame) -> DataFrame:
    """Add annualised ``volatility_30d`` and ``risk_flag``. Expects one quote per bank and day."""
    volatility = col("volatility_30d")
    daily = with_rolling_stddev(
        quotes, bank_daily_window(), "daily_return", VOLATILITY_ROWS, "volatility_30d"
    )
    annual = daily.withColumn("volatility_30d", annualised(volatility))
    return annual.withColumn("risk_flag", scales.RISK_FLAG(volatility))


def with_indicators(quotes: DataFrame) -> DataFrame:
    """Add volatility, moving averages and the risk flag using a single sort per bank."""
    indicators = with_rolling_means(
        with_volatility(quotes), bank_daily_window(), "close_price", MOVING_AVERAGE_ROWS
    )
    averages = [
        round_half_even(col(name), 2).alias(name) for name in MOVING_AVERAGE_ROWS
    ]
    return indicators.select(*quotes.columns, "volatility_30d", *averages, "risk_flag")


def price_history(raw_prices: DataFrame) -> DataFrame:
    """Return one row per bank and day with indicators. Windows include invalid close prices."""
    return with_indicators(latest_quotes(raw_prices).drop(*QUOTE_ORDER))


def find_lookback_starts(
    history: DataFrame, changes: DataFrame, window_rows: int
) -> DataFrame:
    """Return each changed bank's ``first_changed`` month and lookback start, ``lead_in_start``.

    No row before the lookback start shares a window with a changed row. The start is derived from
    monthly row counts to avoid shuffling the daily history.
    """
    month = trunc("trade_date", "month")
    dated_changes = changes.filter(month.isNotNull())
    first_changes = dated_changes.groupBy("bank").agg(
        F.min(month).alias("first_changed")
    )
    monthly_counts = first_changes.join(
        history.groupBy("bank", month.alias("month")).count(), "bank", "left"
    )
    pre_change_count = when(col("month") < col("first_changed"), col("count"))
    later_months_window = preceding_frame(
        Window.partitionBy("bank").orderBy(desc("month"))
    )
    rows_between = coalesce(F.sum(pre_change_count).over(later_months_window), lit(0))
    months_in_range = monthly_counts.withColumn("between", rows_between).filter(
        col("between") < window_rows
    )
    return months_in_range.groupBy("bank", "first_changed").agg(
        F.min(least("month", "first_changed")).alias("lead_in_start")
    )


def around_changes(merged: DataFrame, window_rows: int) -> DataFrame:
    """Filter each bank's merged history to the rows needed to recompute its rolling windows.

    A row is flagged ``is_stale`` if its window contains an ``is_changed`` row. The result contains
    the stale rows and the lookback rows preceding each run of them.
    """
    return filter_near_changes(merged, before=window_rows - 1, after=window_rows - 1)


def filter_near_changes(days: DataFrame, before: int, after: int) -> DataFrame:
    """Return each ``is_changed`` row with up to ``before`` preceding and ``after`` following rows.

    Changed and following rows are flagged ``is_stale``; rows kept only as lookback are not.
    """
    position = col("_position")
    change_position = when(col("is_changed"), position)
    flagged = days.withColumn(
        "_position", row_number().over(bank_daily_window())
    ).withColumns(
        {
            "is_stale": position
            - F.max(change_position).over(cumulative_frame(bank_daily_window()))
            <= after,
            "_changed_at": change_position,
        }
    )
    next_change_position = expr("lead(_changed_at) IGNORE NULLS").over(
        bank_daily_window()
    )
    return (
        flagged.withColumn("_leads_in", next_change_position - position <= before)
        .filter(col("is_stale") | col("_leads_in"))
        .select(*days.columns, coalesce("is_stale", lit(False)).alias("is_stale"))
    )


def find_crossovers(history: DataFrame) -> DataFrame:
    """Return the days when the 50-day moving average crosses above or below the 200-day average.

    Days with equal or null averages are skipped, so equality alone is not a crossover.
    """
    is_above = col("ma_50") > col("ma_200")
    unequal_averages = history.filter(col("ma_50") != col("ma_200"))
    lagged = unequal_averages.withColumn(
        "was_above", lag(is_above).over(bank_daily_window())
    )
    return lagged.filter(is_above != col("was_above")).select(
        "bank",
        "trade_date",
        when(is_above, "up").otherwise("down").alias("direction"),
        "ma_50",
        "ma_200",
    )


def find_streaks(days: DataFrame, condition: Column) -> DataFrame:
    """Return the rows matching ``condition``, with a grouping key per streak (gaps and islands).

    The key, ``day_before_spell``, is the bank's last non-matching trade date before the streak.
    ``next_day`` is the bank's next trade date, whether or not it matches.
    """
    gap_date = when(condition, None).otherwise(col("trade_date"))
    keyed = days.withColumns(
        {
            "day_before_spell": F.max(gap_date).over(
                cumulative_frame(bank_daily_window())
            ),
            "next_day": lead("trade_date").over(bank_daily_window()),
        }
    )
    return keyed.filter(condition)


def risk_alerts(history: DataFrame) -> DataFrame:
    """Return one alert per high-volatility streak. ``cleared_on`` is null while it is ongoing."""
    high_risk_days = find_streaks(history, col("risk_flag") == "High")
    alerts = high_risk_days.groupBy("bank", "day_before_spell").agg(
        F.min("trade_date").alias("alert_start"),
        F.max("trade_date").alias("alert_end"),
        count("*").alias("alert_days"),
        F.max("volatility_30d").alias("peak_volatility"),
        max_by("next_day", "trade_date").alias("cleared_on"),
    )
    return alerts.drop("day_before_spell")
