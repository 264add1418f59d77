"""Growth, efficiency and capital metrics from the quarterly statements."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by, struct

from bankgauge.functions import scales
from bankgauge.functions.numeric import sum_columns, percent_change, round_half_even
from bankgauge.functions.periods import period_label, quarter_number_of
from bankgauge.functions.windows import bank_quarterly_window
from bankgauge.operators.cleaning import (
    STATEMENT_FIGURES,
    STATEMENT_KEY,
    STATEMENT_ORDER,
    nullify_non_finite,
)
from bankgauge.operators.ordering import with_running_totals
from bankgauge.operators.versions import last_non_null, latest_version

HEADLINE_COLUMNS = (
    *STATEMENT_KEY,
    "revenue_bn",
    "net_income_bn",
    "cost_to_income",
    "npa_ratio_pct",
    "roe_pct",
)


def financial_kpis(
    financials: DataFrame, capital_floor_pct: float = scales.CAPITAL_FLOOR_PCT
) -> DataFrame:
    """Add growth, efficiency, profitability, NPA trend and capital status to every statement.

    Comparisons use the previous available statement, skipping any missing quarter or year.
    """

    def compute_growth(name: str, window: WindowSpec) -> Column:
        return percent_change(col(name), lag(name).over(window))

    capital_ratio = col("capital_ratio_pct")
    kpis = financials.withColumns(
        {
            "revenue_growth_pct": compute_growth("revenue_bn", bank_quarterly_window()),
            "income_growth_pct": compute_growth(
                "net_income_bn", bank_quarterly_window()
            ),
            "efficiency_score": round_half_even(100.0 - col("cost_to_income"), 2),
            "revenue_yoy_pct": compute_growth(
                "revenue_bn", bank_quarterly_window("quarter")
            ),
            "profitability_rating": scales.PROFITABILITY(col("profit_margin_pct")),
            "npa_qoq_change": col("npa_ratio_pct")
            - lag("npa_ratio_pct").over(bank_quarterly_window()),
        }
    )
    npa_change = col("npa_qoq_change")
    return kpis.withColumn(
        "npa_qoq_change", round_half_even(npa_change, 3)
    ).withColumns(
        {
            "npa_trend": scales.npa_trend(npa_change),
            "capital_buffer_pct": round_half_even(capital_ratio - capital_floor_pct, 2),
            "basel_status": scales.BASEL_STATUS(capital_ratio),
        }
    )


def get_latest_quarter(financials: DataFrame) -> DataFrame:
    """Return the latest quarter's row for each bank."""
    return latest_version(financials, ["bank"], ["year", "quarter"])


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Return the rows for the latest year across all banks."""
    return df.filter(col("year") == df.select(F.max("year")).scalar())


def latest_known_values(raw_financials: DataFrame) -> DataFrame:
    """Return the last non-null value of each figure per bank, including incomplete statements.

    ``is_mixed`` flags rows where at least one figure is carried forward from an older statement.
    """
    report_date = col("report_date")
    statements = nullify_non_finite(raw_financials).filter(
        col("bank").isNotNull() & report_date.isNotNull()
    )
    quarter = quarter_number_of(report_date)
    sort_key = struct(quarter, *STATEMENT_ORDER)
    non_null_count = sum_columns(
        col(name).isNotNull().cast("int") for name in STATEMENT_FIGURES
    )
    latest_values = statements.groupBy("bank").agg(
        period_label(F.max(quarter)).alias("latest_period"),
        *[last_non_null(col(name), sort_key).alias(name) for name in STATEMENT_FIGURES],
        max_by(non_null_count, sort_key).alias("present_in_last"),
    )
    flagged = latest_values.withColumn(
        "is_mixed", non_null_count > col("present_in_last")
    )
    return flagged.drop("present_in_last")


def restatement_history(statements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of filed statements, with version numbers and validity ranges.

    A quarter can be restated any number of times, so its versions are numbered in chunks.
    """
    figure_columns = ("revenue_bn", "net_income_bn", "npa_ratio_pct")
    filings = statements.select(
        "filing_id", *STATEMENT_KEY, "received_at", *figure_columns
    ).distinct()
    numbered = with_running_totals(
        filings.withColumn("versions", lit(1)),
        STATEMENT_KEY,
        STATEMENT_ORDER,
        totals=["versions"],
        ahead=["received_at"],
    )
    return numbered.select(
        "filing_id",
        *STATEMENT_KEY,
        col("running_versions").cast("int").alias("version_no"),
        col("received_at").alias("valid_from"),
        col("next_received_at").alias("valid_to"),
        col("next_received_at").isNull().alias("is_current"),
        *figure_columns,
    )
