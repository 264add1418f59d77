"""Data quality checks for dropped, repaired and unmatched rows, and per-bank data coverage."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from bankgauge.functions.numeric import finite_or_null
from bankgauge.functions.scales import LOAN_STATUSES
from bankgauge.operators import cleaning
from bankgauge.operators.joins import union_by_name


def quality_audit(
    raw_prices: DataFrame,
    raw_financials: DataFrame,
    raw_loans: DataFrame,
    banks: DataFrame,
) -> DataFrame:
    """Count failing rows per raw table and rule. A row can fail multiple rules.

    Each table is scanned once and aggregated by bank before it is joined to the bank register.
    """
    per_bank = {
        "raw_prices": _count_price_failures(raw_prices),
        "raw_financials": _count_statement_failures(raw_financials),
        "raw_loans": _count_loan_failures(raw_loans),
    }
    return union_by_name(
        _summarize_by_rule(name, counts, banks) for name, counts in per_bank.items()
    )


def _count_price_failures(raw_prices: DataFrame) -> DataFrame:
    rules = {
        "missing_key": cleaning.has_quote_key(),
        "bad_close": cleaning.is_positive(col("close_price")),
        "missing_volume": col("volume").isNotNull(),
    }
    daily_counts = _count_failures(raw_prices, cleaning.QUOTE_KEY, rules)
    duplicate_count = when(cleaning.has_quote_key(), col("checked_rows") - 1)
    return daily_counts.groupBy("bank").agg(
        *[F.sum(name).alias(name) for name in ("checked_rows", *rules)],
        F.sum(duplicate_count).alias("repeated_key"),
    )


def _count_statement_failures(raw_financials: DataFrame) -> DataFrame:
    def is_in_range_or_missing(name: str) -> Column:
        value = finite_or_null(col(name))
        return value.isNull() | value.between(*cleaning.FIGURE_RANGES[name])

    rules = {
        "incomplete": cleaning.is_complete(raw_financials),
        "negative_revenue": is_in_range_or_missing("revenue_bn"),
        "npa_out_of_range": is_in_range_or_missing("npa_ratio_pct"),
        "capital_out_of_range": is_in_range_or_missing("capital_ratio_pct"),
    }
    return _count_failures(raw_financials, ["bank"], rules)


def _count_loan_failures(raw_loans: DataFrame) -> DataFrame:
    rules = {
        "bad_amount": cleaning.is_positive(col("amount")),
        "bad_rate": cleaning.has_plausible_rate(),
        "unknown_status": col("loan_status").isin(*LOAN_STATUSES),
    }
    return _count_failures(raw_loans, ["bank"], rules)


def _count_failures(
    df: DataFrame, keys: Iterable[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Count total and failing rows per group. ``rules`` maps failure names to pass conditions."""
    return df.groupBy(*keys).agg(
        count("*").alias("checked_rows"),
        *[
            (count("*") - count_if(is_valid)).alias(name)
            for name, is_valid in rules.items()
        ],
    )


def _summarize_by_rule(
    table_name: str, bank_counts: DataFrame, banks: DataFrame
) -> DataFrame:
    registered_banks = banks.select("bank", lit(True).alias("is_registered"))
    is_unknown = col("bank").isNotNull() & col("is_registered").isNull()
    counts = (
        bank_counts.join(registered_banks, "bank", "left")
        .withColumn("unknown_bank", when(is_unknown, col("checked_rows")))
        .drop("bank", "is_registered")
    )
    totals = counts.agg(*[F.sum(name).alias(name) for name in counts.columns]).fillna(0)
    return totals.unpivot("checked_rows", None, "rule_name", "failed_rows").select(
        lit(table_name).alias("table_name"), "rule_name", "checked_rows", "failed_rows"
    )


def compute_coverage(
    prices: DataFrame, financials: DataFrame, loans: DataFrame, banks: DataFrame
) -> DataFrame:
    """Return clean record counts and scorecard eligibility for every bank found in any input."""

    def count_per_year(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("bank", "year").agg(count("*").alias(output_col)).drop("year")

    source_counts = union_by_name(
        [
            banks.select("bank", lit(True).alias("registered")),
            count_per_year(prices, "days"),
            count_per_year(financials, "quarters"),
            loans.groupBy("bank").agg(count("*").alias("loans")),
        ]
    )
    counts = (
        source_counts.filter(col("bank").isNotNull())
        .groupBy("bank")
        .agg(
            (count("registered") > 0).alias("is_registered"),
            F.sum("days").alias("price_days"),
            count("days").alias("price_years"),
            F.sum("quarters").alias("financial_quarters"),
            count("quarters").alias("financial_years"),
            F.sum("loans").alias("loan_count"),
        )
        .fillna(0)
    )
    is_scored = (col("financial_quarters") > 0) & (col("loan_count") > 0)
    return counts.withColumn("in_scorecard", is_scored)


def compute_control_totals(df: DataFrame, control_col: str | None = None) -> DataFrame:
    """Return one row with ``row_count``, ``bank_count`` and an optional sum of ``control_col``."""
    totals = [count("*").alias("row_count"), count_distinct("bank").alias("bank_count")]
    if control_col:
        totals.append(F.sum(control_col).alias("control_total"))
    return df.agg(*totals)
