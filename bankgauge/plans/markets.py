"""Stock performance and market risk jobs."""

from pyspark.sql import DataFrame, SparkSession

from bankgauge.operators import indicators, market
from bankgauge.plans.lineage import Lineage


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual Sharpe ratio, return, maximum drawdown and mean volatility per listed bank."""
    return market.stock_performance(Lineage(spark, data_dir).prices)


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each bank's prices from its start price and returns, alongside the quoted close."""
    lineage = Lineage(spark, data_dir)
    return market.price_index(lineage.trading_days, lineage.input("banks"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's drawdown episodes with their depth, duration and recovery."""
    return market.drawdown_episodes(Lineage(spark, data_dir).trading_days)


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a bank's 50-day and 200-day moving averages cross."""
    return indicators.find_crossovers(Lineage(spark, data_dir).price_history)


def sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annual beta relative to the sector."""
    return market.sector_beta(Lineage(spark, data_dir).trading_days)


def return_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical value at risk of daily returns across the sector, per quarter."""
    return market.return_tail_risk(Lineage(spark, data_dir).trading_days)


def prices_with_known_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trading day to the statement known at the time, avoiding look-ahead bias."""
    lineage = Lineage(spark, data_dir)
    return market.join_financials_as_of(
        lineage.trading_days, lineage.statement_versions
    )


def market_vs_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed bank's annual stock performance to its reported results and new lending."""
    lineage = Lineage(spark, data_dir)
    performance = market.stock_performance(lineage.prices)
    return market.join_fundamentals(performance, lineage.financials, lineage.loans)
