"""Jobs that build the individual regulatory report tables and publish the full report."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bankgauge.functions.formats import day_text, period_text
from bankgauge.functions.periods import quarter_number
from bankgauge.operators import reports
from bankgauge.operators.forecast import forecast
from bankgauge.operators.joins import union_by_name
from bankgauge.operators.scorecard import bank_scorecard, ranking_order
from bankgauge.plans.lineage import Lineage
from bankgauge.session import checkpointed, run_concurrently
from bankgauge.sources.csv_files import read_csv_in_order, write_csv
from bankgauge.sources.warehouse import Warehouse

DEFAULT_REPORT_DAY = dt.date(2025, 3, 31)

PRIMARY_METRICS = {
    "bank_scorecard": "overall_health_score",
    "institution_table": "overall_health_score",
    "capital_adequacy": "capital_ratio_pct",
    "asset_quality": "npa_ratio_pct",
}


def regulatory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_day: dt.date = DEFAULT_REPORT_DAY,
) -> DataFrame:
    """Store the report's source tables, write its six sections and return its cells as text."""
    lineage = Lineage(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    kpis, loan_kpis = run_concurrently(
        spark,
        lambda: warehouse.replace("kpi_financials", lineage.financial_kpis),
        lambda: warehouse.replace("kpi_loan_summary", lineage.loan_kpis),
    )
    run_concurrently(
        spark,
        lambda: warehouse.replace("bank_scorecard", bank_scorecard(kpis, loan_kpis)),
        lambda: warehouse.replace("forecasts", forecast(kpis)),
    )
    return publish_report(warehouse, report_day)


def ranked_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scorecard and three report tables as CSV in rank order and return their records.

    Overwrites the files in ``csv/<name>/``, then reads them back to return each record's position,
    bank and the primary metric for its table.
    """
    lineage = Lineage(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    kpis, loan_kpis = run_concurrently(
        spark,
        partial(checkpointed, lineage.financial_kpis),
        partial(checkpointed, lineage.loan_kpis),
    )
    scorecard = checkpointed(bank_scorecard(kpis, loan_kpis))
    builders = {
        "bank_scorecard": partial(scorecard.orderBy, *ranking_order()),
        **_ranked_section_builders(scorecard, kpis, loan_kpis),
    }

    def export_table(name: str) -> DataFrame:
        df = builders[name]()
        export_dir = warehouse.replaceable("csv", name)
        write_csv(df, export_dir)
        metric = col(PRIMARY_METRICS[name]).cast("double").alias("figure")
        records = read_csv_in_order(spark, export_dir, df.schema)
        return records.select(
            lit(name).alias("export_name"), "record_no", "bank", metric
        )

    return union_by_name(
        run_concurrently(spark, *[partial(export_table, name) for name in builders])
    )


def _ranked_section_builders(
    scorecard: DataFrame, kpis: DataFrame, loan_kpis: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the report sections that are sorted by descending health score."""

    def sort_by_rank(table: DataFrame) -> DataFrame:
        scored = table.join(scorecard.select("bank", "overall_health_score"), "bank")
        return scored.orderBy(*ranking_order()).select(table.columns)

    return {
        "institution_table": partial(reports.institution_table, scorecard),
        "capital_adequacy": partial(sort_by_rank, reports.capital_adequacy(scorecard)),
        "asset_quality": partial(sort_by_rank, reports.asset_quality(kpis, loan_kpis)),
    }


def publish_report(warehouse: Warehouse, report_day: dt.date) -> DataFrame:
    """Overwrite the report for ``report_day`` from stored tables and return its formatted cells.

    The six sections, with their status colours, and ``cells`` are saved in ``reports/<yyyyMMdd>/``.
    """
    scorecard = warehouse.table("bank_scorecard")
    forecasts = warehouse.table("forecasts")
    kpis = warehouse.table("kpi_financials")
    loan_kpis = warehouse.table("kpi_loan_summary")
    builders = {
        "executive_summary": partial(reports.executive_summary, scorecard),
        **_ranked_section_builders(scorecard, kpis, loan_kpis),
        "revenue_outlook": partial(reports.revenue_outlook, forecasts),
        "loan_book_table": partial(reports.loan_book_table, loan_kpis),
    }

    def publish_section(section: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = warehouse.write(build(), report_folder(report_day), section)
        if section == "executive_summary":
            return reports.to_text_cells(section, table, "metric", ["value_text"])
        return reports.to_metric_cells(section, table)

    tasks = [partial(publish_section, *section) for section in builders.items()]
    cells = union_by_name(run_concurrently(warehouse.spark, *tasks)).withColumns(
        {
            "reporting_period": kpis.select(
                period_text(F.max(quarter_number()))
            ).scalar(),
            "report_day": day_text(lit(report_day)),
        }
    )
    return warehouse.write(cells, report_folder(report_day), "cells")


def report_folder(report_day: dt.date) -> str:
    """Return the report path for a date, relative to the output directory."""
    return f"reports/{report_day:%Y%m%d}"


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six sector-wide indicators with their benchmarks."""
    return reports.executive_summary(Lineage(spark, data_dir).scorecard)


def report_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the banks that are strong, under stress, highest risk or at the capital floor."""
    return reports.build_observations(Lineage(spark, data_dir).scorecard)


def institution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored bank's key metrics and status colours, highest score first."""
    return reports.institution_table(Lineage(spark, data_dir).scorecard)


def capital_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bank's capital ratio with the regulatory minimum."""
    return reports.capital_adequacy(Lineage(spark, data_dir).scorecard)


def asset_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored bank's reported NPA ratio and trend with its loan book metrics."""
    lineage = Lineage(spark, data_dir)
    return reports.asset_quality(lineage.financial_kpis, lineage.loan_kpis)


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's four revenue forecasts pivoted into columns, with their confidence."""
    return reports.revenue_outlook(Lineage(spark, data_dir).forecasts)


def loan_book_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lender's loan metrics and status colours."""
    return reports.loan_book_table(Lineage(spark, data_dir).loan_kpis)
