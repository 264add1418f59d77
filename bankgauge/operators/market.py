"""Stock performance and market risk metrics computed from cleaned daily prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_samp,
    date_add,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from bankgauge.functions import returns
from bankgauge.functions.numeric import percent_change, round_half_even, has_variation
from bankgauge.functions.periods import period_label, quarter_number, utc_date
from bankgauge.functions.windows import bank_daily_window, cumulative_frame
from bankgauge.operators.cleaning import STATEMENT_ORDER, clamp_metrics, is_positive
from bankgauge.operators.credit import exposure_mn, aggregate_loans
from bankgauge.operators.indicators import find_streaks
from bankgauge.operators.quantiles import grouped_quantiles

TAIL_QUANTILES = {"p01_return": 0.01, "p05_return": 0.05, "p50_return": 0.5}

# Differences in sector returns below this are floating-point noise from summation order.
SUMMATION_TOLERANCE = 1e-15


def stock_performance(
    prices: DataFrame, risk_free_rate: float = returns.RISK_FREE_RATE
) -> DataFrame:
    """Compute Sharpe ratio, compounded return, max drawdown and mean volatility per bank and year.

    Uses quoted returns rather than deriving them from closes. The running peak resets each year.
    """
    close = col("close_price")
    daily_return = col("daily_return")
    with_peak = prices.withColumn(
        "peak", returns.running_peak(close, bank_daily_window("year"))
    )
    sharpe = returns.sharpe_ratio(daily_return, risk_free_rate)
    max_drawdown = F.min(returns.drawdown_pct(close, col("peak")))
    return with_peak.groupBy("bank", "year").agg(
        round_half_even(sharpe, 3).alias("sharpe_ratio"),
        round_half_even(returns.compound_return_pct(daily_return), 2).alias(
            "annual_return_pct"
        ),
        round_half_even(max_drawdown, 2).alias("max_drawdown_pct"),
        round_half_even(avg("volatility_30d") * 100.0, 2).alias("avg_volatility_pct"),
    )


def price_index(prices: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the quoted close and an index compounded from each bank's start price and returns."""
    start_prices = banks.filter(is_positive(col("start_price"))).select(
        "bank", "start_price"
    )
    path = returns.price_path(
        col("start_price"), col("daily_return"), bank_daily_window()
    )
    return prices.join(start_prices, "bank").select(
        "bank", "trade_date", "close_price", path.alias("index_price")
    )


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return the peak, trough and recovery of each drawdown from a stock's all-time high."""
    close = col("close_price")
    with_peak = prices.withColumn(
        "peak_close", returns.running_peak(close, bank_daily_window())
    )
    drawdown_days = find_streaks(with_peak, close < col("peak_close"))
    episodes = drawdown_days.groupBy("bank", "day_before_spell", "peak_close").agg(
        F.min(struct("close_price", "trade_date")).alias("trough"),
        count("*").alias("days_under_water"),
        max_by("next_day", "trade_date").alias("recovery_date"),
    )
    return episodes.select(
        "bank",
        col("day_before_spell").alias("peak_date"),
        "peak_close",
        col("trough.trade_date").alias("trough_date"),
        col("trough.close_price").alias("trough_close"),
        percent_change(col("trough.close_price"), col("peak_close")).alias("depth_pct"),
        "days_under_water",
        "recovery_date",
    )


def sector_beta(prices: DataFrame) -> DataFrame:
    """Compute beta and correlation against the equal-weighted sector return per bank and year.

    Both are null if the sector return is constant. A stock with constant returns has beta 0.
    """
    stock = col("daily_return")
    sector = col("sector_return")
    quotes = prices.filter(stock.isNotNull()).select(
        "bank", "year", "trade_date", "daily_return"
    )
    mean = when(has_variation(stock), avg(stock)).otherwise(F.min(stock))
    # Safe to broadcast: one row per date, regardless of the number of banks.
    sector_returns = broadcast(
        quotes.groupBy("trade_date").agg(mean.alias("sector_return"))
    )
    sector_varies = F.max(sector) - F.min(sector) > SUMMATION_TOLERANCE
    covariance = covar_samp(stock, sector)
    beta = when(
        has_variation(stock), try_divide(covariance, var_samp(sector))
    ).otherwise(0.0)
    correlation = try_divide(covariance, sqrt(var_samp(stock) * var_samp(sector)))
    return (
        quotes.join(sector_returns, "trade_date")
        .groupBy("bank", "year")
        .agg(
            count("*").alias("return_days"),
            when(sector_varies, beta).alias("beta"),
            when(sector_varies & has_variation(stock), correlation).alias(
                "correlation"
            ),
        )
    )


def return_tail_risk(prices: DataFrame) -> DataFrame:
    """Compute quarterly historical value at risk as lower quantiles of all banks' daily returns."""
    return grouped_quantiles(
        prices.filter(col("daily_return").isNotNull()),
        ["year", "quarter"],
        "daily_return",
        TAIL_QUANTILES,
        beside=[
            count("*").alias("return_count"),
            F.min("daily_return").alias("worst_return"),
        ],
    )


def join_financials_as_of(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Join each trading day to the latest statement received before the start of that day (UTC).

    The as-of join is a running maximum over the union of prices and statements, which avoids a
    per-bank cross join. Statements are first deduplicated to one per bank and day received.
    """
    metrics = ("roe_pct", "npa_ratio_pct", "capital_ratio_pct")
    sortable = struct(
        quarter_number().alias("quarter_number"), *STATEMENT_ORDER, *metrics
    )
    effective_date = date_add(utc_date(col("received_at")), 1)
    daily_statements = (
        clamp_metrics(statements)
        .groupBy("bank", effective_date.alias("trade_date"))
        .agg(F.max(sortable).alias("arrived"))
    )
    timeline = prices.select("bank", "trade_date", "close_price").unionByName(
        daily_statements, allowMissingColumns=True
    )
    is_price = col("arrived").isNull()
    as_of_window = Window.partitionBy("bank").orderBy("trade_date", is_price)
    filled = timeline.withColumn(
        "known", F.max("arrived").over(cumulative_frame(as_of_window))
    )
    return filled.filter(is_price).select(
        "bank",
        "trade_date",
        "close_price",
        "known.filing_id",
        period_label(col("known.quarter_number")).alias("period"),
        *[f"known.{name}" for name in metrics],
    )


def join_fundamentals(
    performance: DataFrame, financials: DataFrame, loans: DataFrame
) -> DataFrame:
    """Join stock performance to reported financials and loan originations by bank and year."""
    annual_financials = financials.groupBy("bank", "year").agg(
        count("*").alias("filed_quarters"),
        round_half_even(F.sum("revenue_bn"), 3).alias("revenue_bn"),
        round_half_even(F.sum("net_income_bn"), 3).alias("net_income_bn"),
        avg("npa_ratio_pct").alias("avg_npa_pct"),
    )
    originations = aggregate_loans(loans, "bank", "issue_year").select(
        "bank",
        col("issue_year").alias("year"),
        col("loan_count").alias("loans_issued"),
        exposure_mn().alias("issued_mn"),
    )
    return (
        performance.drop("avg_volatility_pct")
        .join(annual_financials, ["bank", "year"], "left")
        .join(originations, ["bank", "year"], "left")
        .fillna(0, ["filed_quarters", "loans_issued", "issued_mn"])
    )
