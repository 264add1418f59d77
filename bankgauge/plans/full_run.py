"""The end-to-end pipeline, from raw feeds to the report, run in resumable stages."""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bankgauge.operators.joins import union_by_name
from bankgauge.operators.quality import compute_control_totals
from bankgauge.plans import forecasting, kpis, loading, reporting, validation
from bankgauge.plans.lineage import Lineage
from bankgauge.sources.inputs import check_inputs, fingerprint_inputs
from bankgauge.sources.run_log import RunLog
from bankgauge.sources.schemas import RAW_FEEDS
from bankgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the tables they write.
STAGE_TABLES = {
    "clean": ("stock_prices", "quarterly_financials", "loan_portfolio"),
    "validate": (),
    "kpi": (
        "kpi_financials",
        "kpi_stock_performance",
        "kpi_loan_summary",
        "kpi_loan_by_type",
        "bank_scorecard",
    ),
    "forecast": ("forecasts",),
    "report": (),
}


class ValidationFailed(RuntimeError):
    """Raised when a control summary doesn't reconcile with its source table."""


@dataclass
class PipelineRun:
    """A pipeline run for one input directory, output location and report date.

    Each stage reads the output of earlier stages, and all progress is persisted in the output
    location, so any later process can resume the run.
    """

    data_dir: str
    warehouse: Warehouse
    report_day: dt.date = reporting.DEFAULT_REPORT_DAY

    def run(self, force: bool = False) -> list[str]:
        """Run the first stale stage and all downstream stages, and return their names.

        A failure aborts the remaining stages. ``force`` runs every stage regardless of saved state.
        """
        stages = list(STAGE_TABLES) if force else self.pending_stages()
        self.run_stages(stages)
        return stages

    def run_stages(self, stages: Sequence[str]) -> None:
        """Run only the given stages as one attempt, reusing the other stages' existing output."""
        steps: dict[str, Callable[[], object]] = {
            "clean": self._clean,
            "validate": self._validate,
            "kpi": lambda: kpis.store_kpi_tables(self.warehouse),
            "forecast": self._forecast,
            "report": lambda: reporting.publish_report(self.warehouse, self.report_day),
        }
        if unknown := set(stages) - set(steps):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; choose from {list(steps)}"
            )
        if "clean" in stages:
            check_inputs(self.warehouse.spark, self.data_dir, RAW_FEEDS)
        run_log = RunLog(self.warehouse)
        attempt = run_log.next_attempt()
        for stage, step in steps.items():
            if stage in stages:
                log.info("Attempt %d: running stage %s", attempt, stage)
                with run_log.recording(attempt, stage, self._basis(stage)):
                    step()

    def pending_stages(self) -> list[str]:
        """Return the first stale stage and all downstream stages.

        A stage is up to date if it finished after the preceding stage, its inputs and report date
        are unchanged, and its tables are still intact.
        """
        run_log = RunLog(self.warehouse)
        stages = list(STAGE_TABLES)
        previous_entry_number = 0
        for index, stage in enumerate(stages):
            entry = run_log.last_entry(stage)
            if not (
                entry
                and entry.finished
                and entry.number > previous_entry_number
                and entry.basis == self._basis(stage)
                and all(map(self.warehouse.has_table, STAGE_TABLES[stage]))
                and (stage != "clean" or self._has_base_copies())
            ):
                return stages[index:]
            previous_entry_number = entry.number
        return []

    def inventory(self) -> DataFrame:
        """List each output table's stage, row and bank counts, and the attempt that wrote it."""
        run_log = RunLog(self.warehouse)
        return union_by_name(
            compute_control_totals(self.warehouse.table(table_name)).select(
                lit(table_name).alias("table_name"),
                lit(stage).alias("stage"),
                "*",
                lit(run_log.finishing_attempt(stage))
                .cast("int")
                .alias("written_by_attempt"),
            )
            for stage, table_names in STAGE_TABLES.items()
            for table_name in table_names
        )

    def _basis(self, stage: str) -> str:
        """Return a fingerprint of a stage's dependencies, excluding upstream stages."""
        if stage == "clean":
            return fingerprint_inputs(self.warehouse.spark, self.data_dir, RAW_FEEDS)
        return self.report_day.isoformat() if stage == "report" else ""

    def _has_base_copies(self) -> bool:
        """Return whether every base table has a CSV export or a release.

        This is false if the initial load's refresh was killed before it wrote the CSV exports.
        """
        return all(
            self.warehouse.has_export(table_name)
            or self.warehouse.release_of(table_name)
            for table_name in STAGE_TABLES["clean"]
        )

    def _clean(self) -> None:
        loading.build_clean_layer(
            Lineage(self.warehouse.spark, self.data_dir), self.warehouse
        )

    def _validate(self) -> None:
        blocking_checks = {
            summary.name for summary in validation.SUMMARIES if summary.count_column
        }
        for check in validation.validate(self.warehouse).collect():
            if check.is_complete:
                continue
            message = (
                f"{check.section} accounts for {check.covered} of {check.expected}"
            )
            if check.section in blocking_checks:
                raise ValidationFailed(f"{message} rows")
            log.warning("%s banks", message)

    def _forecast(self) -> None:
        forecasting.store_forecasts(
            self.warehouse.table("kpi_financials"), self.warehouse
        )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_day: dt.date = reporting.DEFAULT_REPORT_DAY,
) -> DataFrame:
    """Clean, validate, build KPIs, forecast and report, then return control totals per table."""
    return resume_run(spark, data_dir, output_dir, report_day).drop(
        "written_by_attempt"
    )


def resume_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_day: dt.date = reporting.DEFAULT_REPORT_DAY,
) -> DataFrame:
    """Resume an interrupted run and report which attempt wrote each table."""
    pipeline = PipelineRun(data_dir, Warehouse(spark, output_dir), report_day)
    pipeline.run()
    return pipeline.inventory()
