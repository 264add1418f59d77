"""Stress test jobs that apply the scenarios in the stress_shocks table to every bank."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankgauge.operators import scenarios
from bankgauge.plans.lineage import Lineage
from bankgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_TABLE = "rejected_scenarios"


def scenario_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shock's validation finding, if any, and whether its scenario is accepted."""
    validated = scenarios.validate_scenarios(
        Lineage(spark, data_dir).input("stress_shocks")
    )
    return validated.select("shock_id", "scenario", "finding", "scenario_accepted")


def stressed_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprice each listed bank's full price history under each market scenario."""
    return _build_stressed_prices(Lineage(spark, data_dir), output_dir).select(
        "scenario",
        "bank",
        "trade_date",
        "stressed_return",
        "base_price",
        "stressed_price",
    )


def stressed_stock_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each bank's annual return and drawdown per market scenario with the baseline."""
    return scenarios.stressed_performance(
        _build_stressed_prices(Lineage(spark, data_dir), output_dir)
    )


def stressed_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each scenario's income and NPA shocks to every statement."""
    lineage = Lineage(spark, data_dir)
    return scenarios.stressed_financials(
        lineage.financials, _validate_and_filter_shocks(lineage, output_dir)
    )


def stressed_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which banks are downgraded under each scenario, and their loan exposure."""
    lineage = Lineage(spark, data_dir)
    shocks = _validate_and_filter_shocks(lineage, output_dir)
    return scenarios.stressed_scorecard(
        lineage.newest_statements, lineage.loan_kpis, shocks
    )


def _build_stressed_prices(lineage: Lineage, output_dir: str | None) -> DataFrame:
    """Reprice trading days, using the raw quote count as a cheap upper bound on their row count."""
    shocks = _validate_and_filter_shocks(lineage, output_dir)
    return scenarios.reprice(
        lineage.trading_days, shocks, lineage.input("raw_prices").count()
    )


def _validate_and_filter_shocks(lineage: Lineage, output_dir: str | None) -> DataFrame:
    """Return the shocks of valid scenarios and store rejected scenarios with their findings."""
    validated = scenarios.validate_scenarios(lineage.input("stress_shocks"))
    is_accepted = col("scenario_accepted")
    warehouse = Warehouse(lineage.spark, output_dir)
    rejected = warehouse.replace(
        REJECTED_TABLE, validated.filter(~is_accepted).drop(is_accepted)
    )
    if not rejected.isEmpty():
        rejected_dir = warehouse.current_folder(
            warehouse.path("tables", REJECTED_TABLE)
        )
        log.warning(
            "Some scenarios were left out; their findings are in %s", rejected_dir
        )
    return validated.filter(is_accepted)
