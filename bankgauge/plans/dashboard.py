"""Jobs for the management dashboard, one per dataset."""

from collections.abc import Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankgauge.functions.scales import STRESSED_RATINGS
from bankgauge.operators import dashboards
from bankgauge.operators.scorecard import with_score
from bankgauge.plans.lineage import Lineage

DEFAULT_SELECTIONS = MappingProxyType(
    {"loan_type": ("Mortgage", "Business Loan"), "loan_region": ("UK", "Europe")}
)


def rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many banks hold each overall rating."""
    return dashboards.rating_mix(Lineage(spark, data_dir).scorecard)


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's revenue, margin and cost ratio history, extended with its forecast."""
    lineage = Lineage(spark, data_dir)
    return dashboards.performance_trend(lineage.financials, lineage.forecasts)


def npa_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's NPA ratio history and its peak."""
    return dashboards.npa_history(Lineage(spark, data_dir).financial_kpis)


def loan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the overall loan portfolio by product, by region and by status."""
    return dashboards.loan_mix(Lineage(spark, data_dir).loans)


def loan_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loans by bank, product and region, with subtotals and a grand total."""
    return dashboards.drill_down(Lineage(spark, data_dir).loans)


def loan_cross_filter(
    spark: SparkSession,
    data_dir: str,
    ratings: Sequence[str] = STRESSED_RATINGS,
    selections: dashboards.Selections = DEFAULT_SELECTIONS,
) -> DataFrame:
    """Return data for three cross-filtered loan charts, limited to banks with the given ratings."""
    lineage = Lineage(spark, data_dir)
    # Ratings depend only on statements, so the rating filter needs no extra scan of the loans.
    scored = with_score(lineage.newest_statements)
    banks = scored.filter(col("overall_rating").isin(*ratings))
    return dashboards.cross_filter(lineage.loans, banks, selections)
