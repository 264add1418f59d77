"""Control totals for the base tables, used for manual review and row count reconciliation.

Unlike the KPIs, these round half away from zero and include rows with a null bank or product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, max_by, struct

from bankgauge.functions.numeric import round_half_away, stable_mean
from bankgauge.functions.periods import quarter_number
from bankgauge.operators.credit import (
    exposure_mn,
    aggregate_loans,
    mean_interest_rate,
    npa_rate_pct,
)
from bankgauge.operators.financials import HEADLINE_COLUMNS
from bankgauge.operators.ordering import with_row_number


def stock_summary(prices: DataFrame) -> DataFrame:
    """Summarise trading days, price range and mean volatility per ticker, ordered by bank."""
    close = col("close_price")
    summary = prices.groupBy("bank", "ticker").agg(
        count("*").alias("trading_days"),
        round_half_away(F.min(close), 2).alias("min_close"),
        round_half_away(F.max(close), 2).alias("max_close"),
        round_half_away(stable_mean(close), 2).alias("avg_close"),
        round_half_away(avg("volatility_30d") * 100.0, 2).alias("avg_vol_pct"),
    )
    # orderBy samples its input first; this shuffle avoids recomputing the upstream price windows.
    return summary.repartition("bank", "ticker").orderBy("bank", "ticker")


def latest_quarter_summary(
    financials: DataFrame, independent_max: bool = True
) -> DataFrame:
    """Return each bank's headline metrics for its max year and max quarter, ordered by bank.

    The two maxima are computed independently, which excludes a bank whose history ends part-way
    through a year. Pass ``independent_max=False`` to get every bank's latest quarter.
    """
    columns = (*HEADLINE_COLUMNS, "npa_health")
    latest = financials.groupBy("bank").agg(
        max_by(struct(*columns), quarter_number()).alias("row"),
        F.max("quarter").alias("highest_quarter"),
    )
    if independent_max:
        latest = latest.filter(col("row.quarter") == col("highest_quarter"))
    return latest.select("row.*").orderBy("bank")


def loan_summary(loans: DataFrame) -> DataFrame:
    """Summarise loan count, exposure, mean rate and NPAs per bank, ordered by bank."""
    summary = aggregate_loans(loans, "bank").select(
        "bank",
        col("loan_count").alias("total_loans"),
        round_half_away(exposure_mn(), 2).alias("total_exposure_mn"),
        round_half_away(mean_interest_rate(), 2).alias("avg_rate"),
        round_half_away(npa_rate_pct(), 2).alias("npa_pct"),
        "npa_count",
    )
    return summary.orderBy("bank")


def loan_type_summary(loans: DataFrame) -> DataFrame:
    """Summarise loans by product across all banks, ranked by exposure."""
    summary = aggregate_loans(loans, "loan_type").select(
        "loan_type",
        "loan_count",
        round_half_away(exposure_mn(), 2).alias("exposure_mn"),
        round_half_away(npa_rate_pct(), 2).alias("npa_rate_pct"),
    )
    exposure_order = [desc("exposure_mn"), asc_nulls_last("loan_type")]
    return with_row_number(summary, exposure_order, "exposure_position")
