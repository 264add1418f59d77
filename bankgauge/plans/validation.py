"""Data quality checks: control summaries, rule audits, coverage and calendar gaps."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from bankgauge.operators import calendars, quality, summaries
from bankgauge.operators.credit import loan_subtotals
from bankgauge.operators.joins import union_by_name
from bankgauge.plans.lineage import Lineage
from bankgauge.plans.loading import store_base_tables
from bankgauge.session import run_concurrently
from bankgauge.sources.csv_files import read_csv, write_csv
from bankgauge.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ControlSummary:
    """Definition of a control summary for a base table.

    ``count_column`` must sum to the table's row count. If it is None, one row per bank is expected.
    Summaries with the same table and ``first_pass`` are built from one shared pre-aggregation.
    """

    name: str
    table: str
    build: Callable[[DataFrame], DataFrame]
    count_column: str | None
    first_pass: Callable[[DataFrame], DataFrame] | None = None


SUMMARIES = (
    ControlSummary(
        "stock_summary", "stock_prices", summaries.stock_summary, "trading_days"
    ),
    ControlSummary(
        "latest_quarter_summary",
        "quarterly_financials",
        summaries.latest_quarter_summary,
        None,
    ),
    ControlSummary(
        "loan_summary",
        "loan_portfolio",
        summaries.loan_summary,
        "total_loans",
        loan_subtotals,
    ),
    ControlSummary(
        "loan_type_summary",
        "loan_portfolio",
        summaries.loan_type_summary,
        "loan_count",
        loan_subtotals,
    ),
)


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base tables, summarise them and reconcile each summary against its table."""
    warehouse = Warehouse(spark, output_dir)
    store_base_tables(Lineage(spark, data_dir), warehouse, csv_copies=False)
    return validate(warehouse)


def validate(warehouse: Warehouse) -> DataFrame:
    """Write the ``SUMMARIES`` of the stored tables as CSV and return one check per summary."""

    def get_source(summary: ControlSummary) -> DataFrame:
        table = warehouse.table(summary.table)
        return (
            warehouse.derived(table, summary.first_pass)
            if summary.first_pass
            else table
        )

    tasks = [
        partial(_publish_and_check_summary, summary, get_source(summary), warehouse)
        for summary in SUMMARIES
    ]
    return union_by_name(run_concurrently(warehouse.spark, *tasks))


def _publish_and_check_summary(
    summary: ControlSummary, source: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Export a summary as CSV and reconcile it against the base table, regardless of its source."""
    table = warehouse.table(summary.table)
    summary_df = summary.build(source)
    export_dir = warehouse.replaceable("validation", summary.name)
    write_csv(summary_df, export_dir)
    exported = read_csv(warehouse.spark, export_dir, summary_df.schema)
    if summary.count_column:
        actual = coalesce(F.sum(summary.count_column), lit(0))
        expected = count("*")
    else:
        actual = count("*")
        expected = count_distinct("bank")
    check = exported.agg(
        count("*").alias("summary_rows"), actual.alias("covered")
    ).select(
        lit(summary.name).alias("section"),
        "*",
        table.agg(expected).scalar().alias("expected"),
    )
    return check.withColumn("is_complete", col("covered") == col("expected"))


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading day count, price range and mean volatility for each listing."""
    return summaries.stock_summary(Lineage(spark, data_dir).prices)


def latest_quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics for banks whose latest statement has their highest quarter number."""
    return summaries.latest_quarter_summary(Lineage(spark, data_dir).financials)


def newest_quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metrics from each bank's latest statement, even if it is mid-year."""
    financials = Lineage(spark, data_dir).financials
    return summaries.latest_quarter_summary(financials, independent_max=False)


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals of cleaned loans per bank, including a row for loans with no bank."""
    return summaries.loan_summary(Lineage(spark, data_dir).loans)


def loan_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan products by exposure across all banks."""
    return summaries.loan_type_summary(Lineage(spark, data_dir).loans)


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each cleaning rule or reference an unregistered bank."""
    input_names = ("raw_prices", "raw_financials", "raw_loans", "banks")
    return quality.quality_audit(*map(Lineage(spark, data_dir).input, input_names))


def data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clean data coverage per bank and flag banks that the scorecard will exclude."""
    lineage = Lineage(spark, data_dir)
    return quality.compute_coverage(
        lineage.trading_days, lineage.financials, lineage.loans, lineage.input("banks")
    )


def trading_calendar_gaps(
    spark: SparkSession, data_dir: str, last_day: dt.date = calendars.LAST_TRADING_DAY
) -> DataFrame:
    """Find ranges of consecutive weekdays on which a listed bank has no valid price."""
    lineage = Lineage(spark, data_dir)
    return calendars.trading_gaps(
        lineage.trading_days, lineage.input("banks"), last_day
    )


def daily_price_calendar(
    spark: SparkSession, data_dir: str, last_day: dt.date = calendars.LAST_TRADING_DAY
) -> DataFrame:
    """Return a forward-filled close price and its age for each listing and weekday."""
    lineage = Lineage(spark, data_dir)
    return calendars.price_calendar(
        lineage.trading_days, lineage.input("banks"), last_day
    )


def filing_calendar(
    spark: SparkSession,
    data_dir: str,
    reporting_quarter: tuple[int, int] = calendars.REPORTING_QUARTER,
) -> DataFrame:
    """Return filing status per bank and quarter, showing gaps that growth and forecasts span."""
    return calendars.filing_calendar(
        Lineage(spark, data_dir).financials, reporting_quarter
    )
