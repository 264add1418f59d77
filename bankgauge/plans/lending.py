"""Jobs for loan portfolio KPIs, concentration, yield, run-off, delinquency and provisions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bankgauge.operators import concentration, credit, delinquency, provisions, yields
from bankgauge.plans.lineage import Lineage
from bankgauge.sources.warehouse import Warehouse


def loan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, exposure, pricing, NPA rate and health of each bank's loan portfolio."""
    return Lineage(spark, data_dir).loan_kpis


def loan_type_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan KPIs by bank and product."""
    return credit.loan_type_kpis(Lineage(spark, data_dir).loans)


def loan_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, pricing and non-performing loans by issue month and size band."""
    return credit.loan_vintages(Lineage(spark, data_dir).loans)


def npa_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bank's reported NPA ratio with the ratio computed from its loans."""
    lineage = Lineage(spark, data_dir)
    return credit.npa_reconciliation(lineage.newest_statements, lineage.loans)


def largest_exposures(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each bank's largest loans and their share of its portfolio."""
    return concentration.largest_exposures(Lineage(spark, data_dir).loans, count)


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each bank's exposure concentration by loan and by region."""
    return concentration.exposure_concentration(Lineage(spark, data_dir).loans)


def loan_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's median and upper loan size quantiles, to show skew that the mean hides."""
    return concentration.loan_size_quantiles(Lineage(spark, data_dir).loans)


def portfolio_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime yield (internal rate of return) of each bank's loan portfolio."""
    return yields.portfolio_yield(Lineage(spark, data_dir).loans)


def loan_runoff(
    spark: SparkSession, data_dir: str, book_year: int = delinquency.BOOK_DATE.year
) -> DataFrame:
    """Project each bank's portfolio to maturity: annual interest, principal and closing balance."""
    return yields.project_runoff(Lineage(spark, data_dir).loans, book_year)


def loan_provisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    book_date: dt.date = delinquency.BOOK_DATE,
    loss_given_default: float = provisions.LOSS_GIVEN_DEFAULT,
) -> DataFrame:
    """Write each loan's impairment stage and expected credit loss; return provisions per bank."""
    lineage = Lineage(spark, data_dir)
    status_updates = lineage.input("loan_status_updates")
    provisioned_loans = provisions.loan_provisions(
        lineage.loans, status_updates, book_date, loss_given_default
    )
    stored = Warehouse(spark, output_dir).replace("loan_provisions", provisioned_loans)
    return provisions.provisions_by_stage(stored)


def status_roll_rates(
    spark: SparkSession, data_dir: str, book_date: dt.date = delinquency.BOOK_DATE
) -> DataFrame:
    """Compute each bank's loan status roll rates over the twelve months after ``book_date``."""
    return delinquency.compute_roll_rates(
        _load_status_transitions(Lineage(spark, data_dir), book_date)
    )


def delinquency_projection(
    spark: SparkSession, data_dir: str, book_date: dt.date = delinquency.BOOK_DATE
) -> DataFrame:
    """Project each bank's current, overdue and non-performing loans for a further twelve months."""
    return delinquency.project_statuses(
        _load_status_transitions(Lineage(spark, data_dir), book_date)
    )


def delinquent_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of delinquent loans, both monthly and cumulative."""
    return delinquency.delinquent_loan_counts(
        Lineage(spark, data_dir).input("loan_status_updates")
    )


def _load_status_transitions(lineage: Lineage, book_date: dt.date) -> DataFrame:
    return delinquency.compute_status_transitions(
        lineage.loans, lineage.input("loan_status_updates"), book_date
    )
