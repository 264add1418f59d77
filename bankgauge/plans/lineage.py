"""Intermediate DataFrames derived from the input tables and shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bankgauge.operators import (
    cleaning,
    credit,
    financials,
    forecast,
    indicators,
    scorecard,
)
from bankgauge.sources.inputs import read_input


@dataclass
class Lineage:
    """Lazily evaluated DataFrames for one input directory.

    Nothing is materialised here. Each job's query plan starts from the raw files, so Spark prunes
    the columns and window functions that the job doesn't need.
    """

    spark: SparkSession
    data_dir: str

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def trading_days(self) -> DataFrame:
        """The same rows as ``prices``, for jobs that don't need the rolling indicators."""
        return cleaning.trading_days(cleaning.latest_quotes(self.input("raw_prices")))

    @cached_property
    def price_history(self) -> DataFrame:
        return indicators.price_history(self.input("raw_prices"))

    @cached_property
    def prices(self) -> DataFrame:
        return cleaning.clean_prices(self.price_history)

    @cached_property
    def statement_versions(self) -> DataFrame:
        return cleaning.filter_complete_statements(self.input("raw_financials"))

    @cached_property
    def newest_statements(self) -> DataFrame:
        return cleaning.newest_statements(self.statement_versions)

    @cached_property
    def financials(self) -> DataFrame:
        return cleaning.clean_financials(self.input("raw_financials"))

    @cached_property
    def loans(self) -> DataFrame:
        return cleaning.clean_loans(self.input("raw_loans"))

    @cached_property
    def financial_kpis(self) -> DataFrame:
        return financials.financial_kpis(self.financials)

    @cached_property
    def loan_kpis(self) -> DataFrame:
        return credit.loan_kpis(self.loans)

    @cached_property
    def scorecard(self) -> DataFrame:
        return scorecard.bank_scorecard(self.financials, self.loan_kpis)

    @cached_property
    def forecasts(self) -> DataFrame:
        return forecast.forecast(self.financials)
