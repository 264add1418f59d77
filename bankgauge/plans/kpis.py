"""Jobs for statement KPIs, the scorecard and its history, and writing the KPI tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bankgauge.operators import cleaning, credit, financials, market, scorecard
from bankgauge.plans.lineage import Lineage
from bankgauge.plans.loading import store_base_tables
from bankgauge.session import run_concurrently
from bankgauge.sources.warehouse import Warehouse


def kpi_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the base tables, build the five KPI tables from them, and return the bank ranking."""
    warehouse = Warehouse(spark, output_dir)
    store_base_tables(Lineage(spark, data_dir), warehouse, csv_copies=False)
    store_kpi_tables(warehouse)
    return scorecard.executive_digest(warehouse.table("bank_scorecard"))


def store_kpi_tables(warehouse: Warehouse) -> None:
    """Rebuild the KPI tables from the stored base tables.

    The tables are written concurrently, except that the scorecard waits for its input tables.
    """
    spark = warehouse.spark
    prices = warehouse.table("stock_prices")
    statements = warehouse.table("quarterly_financials")
    loans = warehouse.table("loan_portfolio")
    publish = partial(warehouse.replace, csv_copy=True)

    def store_loan_kpis() -> DataFrame:
        subtotals = warehouse.derived(loans, credit.loan_subtotals)
        return run_concurrently(
            spark,
            lambda: publish("kpi_loan_summary", credit.loan_kpis(subtotals)),
            lambda: warehouse.replace(
                "kpi_loan_by_type", credit.loan_type_kpis(subtotals)
            ),
        )[0]

    def store_scorecard() -> None:
        scorecard_inputs = run_concurrently(
            spark,
            lambda: publish("kpi_financials", financials.financial_kpis(statements)),
            store_loan_kpis,
        )
        scores = scorecard.bank_scorecard(*scorecard_inputs)
        publish("bank_scorecard", scores, csv_order=scorecard.ranking_order())

    run_concurrently(
        spark,
        store_scorecard,
        lambda: publish("kpi_stock_performance", market.stock_performance(prices)),
    )


def financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's quarterly growth, efficiency, profitability, NPA and capital KPIs."""
    return Lineage(spark, data_dir).financial_kpis


def latest_year_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all banks' quarterly metrics and statuses for the latest year any bank reported."""
    # These columns don't depend on earlier quarters, so drop other years before the first shuffle.
    versions = financials.filter_latest_year(
        Lineage(spark, data_dir).statement_versions
    )
    kpis = financials.financial_kpis(cleaning.get_current_statements(versions))
    columns = (
        *financials.HEADLINE_COLUMNS,
        "capital_ratio_pct",
        "basel_status",
        "npa_health",
    )
    return kpis.select(*columns).orderBy("bank", "quarter")


def latest_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's latest reported value of every metric, including provisional values."""
    return financials.latest_known_values(
        Lineage(spark, data_dir).input("raw_financials")
    )


def restatement_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit trail of all statement versions with their validity periods."""
    history = financials.restatement_history(
        Lineage(spark, data_dir).statement_versions
    )
    return Warehouse(spark, output_dir).replace("restatement_history", history)


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's health score and rating from its latest statement, with its loan KPIs."""
    return Lineage(spark, data_dir).scorecard


def scorecard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's component points, score and rank for every reported quarter."""
    return scorecard.scorecard_history(Lineage(spark, data_dir).financials)


def sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector averages and counts of strong and stressed banks by quarter."""
    return scorecard.sector_trend(Lineage(spark, data_dir).financials)


def rating_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-to-quarter rating transitions per year."""
    return scorecard.rating_migration(Lineage(spark, data_dir).financials)


def early_warning_watchlist(
    spark: SparkSession, data_dir: str, worsening_quarters: int = 2
) -> DataFrame:
    """Return the banks that need supervisory attention, with a flag for each reason."""
    lineage = Lineage(spark, data_dir)
    return scorecard.build_watchlist(
        lineage.financial_kpis, lineage.forecasts, worsening_quarters
    )
