"""Jobs for trend forecasts, trend coefficients, forecast accuracy and business plans."""

import logging
from collections.abc import Sequence
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bankgauge.models import robust_trend
from bankgauge.operators import forecast, planning
from bankgauge.operators.cleaning import clean_financials
from bankgauge.plans.lineage import Lineage
from bankgauge.session import checkpointed
from bankgauge.sources.csv_lines import parse_statement_lines
from bankgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_BANK_COUNT = 5


def quarterly_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each bank's revenue and NPA ratio four quarters ahead, and write the forecasts."""
    return store_forecasts(
        Lineage(spark, data_dir).financials, Warehouse(spark, output_dir)
    )


def store_forecasts(financials: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the forecasts table and its CSV export."""
    return warehouse.replace("forecasts", forecast.forecast(financials), csv_copy=True)


def forecast_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    banks: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot forecasts to one column per bank in ``banks``, by default the top five by revenue.

    The columns are named ``bank_1``, ``bank_2`` and so on. Each has its bank's name as its column
    comment, and the mapping is written to the ``forecast_matrix_columns`` table.
    """
    lineage = Lineage(spark, data_dir)
    bank_count = len(banks) if banks else DEFAULT_BANK_COUNT
    bank_names = banks or forecast.get_top_banks_by_revenue(
        lineage.newest_statements, bank_count
    )
    column_to_bank = dict(
        zip_longest([f"bank_{i}" for i in range(1, bank_count + 1)], bank_names)
    )
    mapping_data = {
        "column_name": list(column_to_bank),
        "bank": pa.array(column_to_bank.values(), pa.string()),
    }
    log.info("The forecast columns stand for %s", column_to_bank)
    Warehouse(spark, output_dir).replace(
        "forecast_matrix_columns", spark.createDataFrame(pa.table(mapping_data))
    )
    return forecast.pivot_forecasts_by_bank(lineage.forecasts, column_to_bank)


def forecast_by_bank(
    spark: SparkSession, data_dir: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Pivot forecasts to one row per bank and metric, with one column per calendar period."""
    return forecast.forecast_by_bank(
        checkpointed(Lineage(spark, data_dir).forecasts), periods
    )


def trend_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fitted trend for each bank and metric, with its error and next predicted value."""
    trends = forecast.trend_coefficients(Lineage(spark, data_dir).financials)
    return Warehouse(spark, output_dir).replace("trend_coefficients", trends)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast from every past quarter and return the error at each horizon."""
    return forecast.backtest(Lineage(spark, data_dir).financials)


def forecast_outturn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the stored forecasts against actuals from statements later delivered as CSV.

    Forecasts are computed and written only if the output location has none, so statements added
    to the raw table in the meantime don't change the forecasts being evaluated.
    """
    lineage = Lineage(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.has_table("forecasts"):
        store_forecasts(lineage.financials, warehouse)
    # Checkpoint so that Spark doesn't inline the parsing expressions into every cleaning filter.
    actuals = checkpointed(parse_statement_lines(lineage.input("csv_lines")))
    return forecast.evaluate_forecasts(
        warehouse.table("forecasts"), clean_financials(actuals)
    )


def robust_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a revenue trend per bank that is robust to outlier quarters."""
    return robust_trend.robust_revenue_trend(Lineage(spark, data_dir).financials)


def growth_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project revenue, cost, income and NPA ratio over 24 quarters for each business plan."""
    return planning.project_growth_plans(
        Lineage(spark, data_dir).input("plan_assumptions")
    )


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's annual revenue and income with the bank's reported actuals."""
    lineage = Lineage(spark, data_dir)
    return planning.plan_vs_actual(
        lineage.input("plan_assumptions"), lineage.financials
    )
