"""Cleaning rules that turn raw quotes, statements and loans into the three base tables.

Strings are never trimmed or case-normalised: a misspelt bank name is treated as a separate bank
until it is corrected at the source.

Deduplication leaves at most one quote per bank and day, and one statement per bank and quarter.
A bank's row count is then bounded by the calendar regardless of raw volume, so windows partitioned
by bank are safe. Loans have no such bound and are always aggregated first.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, month, quarter, when, year

from bankgauge.functions import scales
from bankgauge.functions.numeric import (
    all_of,
    clamp,
    finite_or_null,
    percent,
    round_half_even,
)
from bankgauge.functions.periods import period_label
from bankgauge.operators.versions import repartition_by_key, latest_version

QUOTE_KEY = ("bank", "trade_date")
QUOTE_ORDER = ("received_at", "quote_id")
STATEMENT_KEY = ("bank", "year", "quarter")
STATEMENT_ORDER = ("received_at", "filing_id")

STATEMENT_FIGURES = (
    "revenue_bn",
    "operating_cost_bn",
    "net_income_bn",
    "cost_to_income",
    "npa_ratio_pct",
    "roe_pct",
    "capital_ratio_pct",
)

# Plausible ranges, inclusive. Statement metrics are clamped to their range; loans with an
# out-of-range interest rate are dropped.
FIGURE_RANGES = {
    "revenue_bn": (0.0, math.inf),
    "npa_ratio_pct": (0.0, 15.0),
    "capital_ratio_pct": (8.0, 25.0),
}
INTEREST_RATE_RANGE = (1.0, 25.0)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite_or_null(col(name)) for name in double_cols})


def is_complete(df: DataFrame) -> Column:
    """Check that every column in a row is non-null and every double is finite."""
    return all_of(
        (finite_or_null(col(name)) if dtype == "double" else col(name)).isNotNull()
        for name, dtype in df.dtypes
    )


def has_quote_key() -> Column:
    return all_of(col(name).isNotNull() for name in QUOTE_KEY)


def is_positive(value: Column) -> Column:
    """Check that a value is positive and finite, in a form that allows Parquet predicate pushdown.

    Spark orders NaN above all other values, so the upper bound excludes it too.
    """
    return (value > 0) & (value < math.inf)


def is_usable_quote() -> Column:
    return is_positive(col("close_price")) & col("volume").isNotNull()


def has_plausible_rate() -> Column:
    return col("interest_rate").between(*INTEREST_RATE_RANGE)


def latest_quotes(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate to the last quote received per bank and day, even if its price is unusable."""
    keyed_quotes = nullify_non_finite(raw_prices.filter(has_quote_key()))
    return latest_version(keyed_quotes, QUOTE_KEY, QUOTE_ORDER)


def partition_quotes_by_bank(raw_prices: DataFrame) -> DataFrame:
    """Repartition raw quotes so ``latest_quotes`` and all per-bank windows share one shuffle."""
    return repartition_by_key(raw_prices.filter(has_quote_key()), "bank", latest_quotes)


def trading_days(quotes: DataFrame) -> DataFrame:
    """Filter deduplicated quotes to usable ones and add year, quarter and month columns."""
    trade_date = col("trade_date")
    return quotes.filter(is_usable_quote()).withColumns(
        {
            "year": year(trade_date),
            "quarter": quarter(trade_date),
            "month": month(trade_date),
        }
    )


def clean_prices(history: DataFrame) -> DataFrame:
    """Return the ``trading_days`` of an indicator history, with a quarter label such as 2021Q3.

    Nulls in an indicator's warm-up period are filled: volatility with 0, averages with the close.
    """
    return trading_days(history).withColumns(
        {
            "volatility_30d": coalesce("volatility_30d", lit(0.0)),
            "ma_50": coalesce("ma_50", "close_price"),
            "ma_200": coalesce("ma_200", "close_price"),
            "yearq": period_label(separator=""),
        }
    )


def filter_complete_statements(raw_financials: DataFrame) -> DataFrame:
    """Keep all complete statement versions and derive year and quarter from ``report_date``.

    The source's ``quarter_label`` is unreliable, so it is dropped.
    """
    report_date = col("report_date")
    complete = raw_financials.filter(is_complete(raw_financials)).drop("quarter_label")
    return complete.withColumns(
        {"year": year(report_date), "quarter": quarter(report_date)}
    )


def partition_statements_by_bank(raw_financials: DataFrame) -> DataFrame:
    """Repartition complete raw statements so each bank's rows stay co-located after cleaning."""
    deduplicate = partial(
        latest_version, keys=["bank", "report_date"], order=STATEMENT_ORDER
    )
    return repartition_by_key(
        raw_financials.filter(is_complete(raw_financials)), "bank", deduplicate
    )


def get_current_statements(statements: DataFrame) -> DataFrame:
    """Return the latest version per bank and quarter, clamped, with KPIs and filing metadata."""
    latest = latest_version(statements, STATEMENT_KEY, STATEMENT_ORDER)
    return add_statement_kpis(clamp_metrics(latest))


def newest_statements(statements: DataFrame) -> DataFrame:
    """Return each bank's latest ``get_current_statements`` row, using one small shuffle."""
    latest = latest_version(statements, ["bank"], ["year", "quarter", *STATEMENT_ORDER])
    return add_statement_kpis(clamp_metrics(latest))


def clamp_metrics(statements: DataFrame) -> DataFrame:
    """Clamp statement metrics to their ``FIGURE_RANGES``."""
    return statements.withColumns(
        {name: clamp(col(name), *bounds) for name, bounds in FIGURE_RANGES.items()}
    )


def add_statement_kpis(statements: DataFrame) -> DataFrame:
    """Add the profit margin (null when revenue is zero) and the NPA health grade."""
    margin = percent(col("net_income_bn"), col("revenue_bn"))
    return statements.withColumns(
        {
            "profit_margin_pct": round_half_even(margin, 2),
            "npa_health": scales.NPA_HEALTH(col("npa_ratio_pct")),
        }
    )


def clean_financials(raw_financials: DataFrame) -> DataFrame:
    """Return one cleaned statement per bank and quarter. Incomplete restatements are ignored."""
    return get_current_statements(filter_complete_statements(raw_financials)).select(
        "quarter",
        "report_date",
        "bank",
        *STATEMENT_FIGURES,
        "year",
        "profit_margin_pct",
        "npa_health",
    )


def loan_rejection_reason() -> Column:
    """Return the reason a loan fails validation, or null if it is valid."""
    return when(
        is_positive(col("amount")),
        when(has_plausible_rate(), None).otherwise("bad_rate"),
    ).otherwise("bad_amount")


def enrich_loans(loans: DataFrame) -> DataFrame:
    """Add the non-performing flag, amount band, and issue year and month."""
    return loans.withColumns(
        {
            "is_npa": scales.npa_flag(col("loan_status")),
            "amount_band": scales.amount_band(col("amount")),
            "issue_year": year("issue_date"),
            "issue_month": month("issue_date"),
        }
    )


def clean_loans(raw_loans: DataFrame) -> DataFrame:
    """Return enriched loans with a positive amount and a plausible rate, without deduplicating."""
    return enrich_loans(
        raw_loans.filter(is_positive(col("amount")) & has_plausible_rate())
    )
