from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bankgauge import session
from bankgauge.operators import cleaning, credit
from bankgauge.plans import full_run, loading, reporting, validation
from bankgauge.plans.full_run import STAGE_TABLES, PipelineRun, ValidationFailed
from bankgauge.sources.inputs import InputError
from bankgauge.sources.warehouse import IncompleteTable, Warehouse
from tests.compare import assert_same_rows, run_specification, values
from tests.samples import (
    append_input_files,
    make_arrow_table,
    day,
    make_input_df,
    make_loan,
    quote,
    statement,
)
from tests.spies import get_query_plan, capture_input_rows, capture_writes
from tests.stops import stopped_while_writing

# Maps each stored table to the specification query whose result it must match.
TABLE_STATEMENTS = {
    "stock_prices": "clean_prices",
    "quarterly_financials": "clean_financials",
    "loan_portfolio": "clean_loans",
    "kpi_financials": "financial_kpis",
    "kpi_stock_performance": "stock_performance",
    "kpi_loan_summary": "loan_kpis",
    "kpi_loan_by_type": "loan_type_kpis",
    "bank_scorecard": "bank_scorecard",
    "forecasts": "quarterly_forecasts",
}


@pytest.fixture
def tiny_dir(tmp_path) -> str:
    rows = {
        "raw_prices": [quote()],
        "raw_financials": [statement()],
        "raw_loans": [make_loan()],
    }
    return append_input_files(tmp_path / "input", **rows)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_interrupted_run_resumes_from_storage_without_catalog(
    spark, messy_dir, tmp_path, warehouse
):
    output_dir = tmp_path / "output"
    with stopped_while_writing("forecasts"):
        PipelineRun(
            messy_dir, Warehouse(spark, warehouse.root, database="lost_catalog")
        ).run()
    assert (
        not warehouse.has_table("forecasts") and not (output_dir / "reports").exists()
    )
    scorecard_mtimes = get_file_mtimes(output_dir / "tables" / "bank_scorecard")

    inventory = full_run.resume_run(spark, messy_dir, warehouse.root)
    attempts = dict(values(inventory, "table_name", "written_by_attempt"))
    assert attempts == {**dict.fromkeys(TABLE_STATEMENTS, 1), "forecasts": 2}
    assert get_file_mtimes(output_dir / "tables" / "bank_scorecard") == scorecard_mtimes
    for table, query_name in TABLE_STATEMENTS.items():
        assert_same_rows(
            warehouse.table(table), run_specification(messy_dir, query_name)
        )
    csv_tables = {path.name for path in (output_dir / "csv").iterdir()}
    assert csv_tables >= TABLE_STATEMENTS.keys() - {"kpi_loan_by_type"}
    report_dirs = list((output_dir / "reports" / "20250331").iterdir())
    assert len(report_dirs) == 7
    for report_dir in report_dirs:
        query_name = (
            "regulatory_report" if report_dir.name == "cells" else report_dir.name
        )
        assert_same_rows(
            warehouse.read(str(report_dir)), run_specification(messy_dir, query_name)
        )

    mtimes_before_rerun = get_file_mtimes(output_dir)
    assert PipelineRun(messy_dir, warehouse).run() == []
    assert get_file_mtimes(output_dir) == mtimes_before_rerun


def test_only_stale_stages_are_rerun(tiny_dir, warehouse):
    pipeline = PipelineRun(tiny_dir, warehouse)
    assert pipeline.run() == list(STAGE_TABLES)

    pipeline.report_day = day("2025-06-03")
    assert pipeline.run() == ["report"]
    cells = warehouse.read(
        warehouse.path(reporting.report_folder(pipeline.report_day), "cells")
    )
    assert set(values(cells, "reporting_period", "report_day")) == {
        ("Q4 2024", "03 June 2025")
    }

    pipeline.run_stages(["kpi"])
    assert pipeline.pending_stages() == ["forecast", "report"]

    append_input_files(Path(tiny_dir), raw_loans=[make_loan()])
    assert pipeline.run() == list(STAGE_TABLES)
    assert values(warehouse.table("kpi_loan_summary"), "total_loans") == [2]

    with pytest.raises(InputError, match="nothing at"):
        PipelineRun(f"{tiny_dir}-moved", warehouse).run()


def test_inputs_are_validated_before_any_write(tmp_path, warehouse):
    data_dir = append_input_files(tmp_path / "input", raw_prices=[quote()])
    loans = make_arrow_table("raw_loans", [make_loan()]).drop_columns(
        ["amount", "bank"]
    )
    pq.write_table(
        loans.append_column("amount", [["1e5"]]), f"{data_dir}/raw_loans.parquet"
    )
    with pytest.raises(InputError) as exc_info:
        PipelineRun(data_dir, warehouse).run()
    assert "raw_financials: nothing at" in str(exc_info.value)
    assert "raw_loans.bank: expected string, found no such column" in str(
        exc_info.value
    )
    assert "raw_loans.amount: expected double, found string" in str(exc_info.value)
    assert not (tmp_path / "output").exists()


def test_single_stage_run_requires_upstream_tables(tiny_dir, warehouse):
    with pytest.raises(IncompleteTable, match="stock_prices"):
        PipelineRun(tiny_dir, warehouse).run_stages(["kpi"])


def test_summary_row_count_mismatch_fails_run(tiny_dir, warehouse, monkeypatch):
    def build_lossy_summary(loans):
        return loans.filter("amount < 0").groupBy("bank").count()

    summary = validation.ControlSummary(
        "lossy", "loan_portfolio", build_lossy_summary, "count"
    )
    monkeypatch.setattr(validation, "SUMMARIES", (summary,))
    with pytest.raises(ValidationFailed, match="lossy accounts for 0 of 1 rows"):
        PipelineRun(tiny_dir, warehouse).run()
    assert not warehouse.has_table("kpi_financials")


def test_clean_stage_exports_one_file_per_ticker_without_shuffle(
    tmp_path, warehouse, monkeypatch
):
    for trade_date in ("2024-01-02", "2024-01-03"):
        prices = [quote(trade_date), quote(trade_date, bank="Birch", ticker="BIR")]
        data_dir = append_input_files(
            tmp_path / "input", raw_prices=prices, raw_financials=[], raw_loans=[]
        )
    writes = capture_writes(monkeypatch, "csv")
    PipelineRun(data_dir, warehouse).run_stages(["clean"])
    assert len(writes) == 5 and not any(
        "Exchange" in get_query_plan(df) for _, df in writes
    )
    files = (tmp_path / "output" / "csv" / "ticker_history").rglob("part-*.csv.gz")
    assert sorted(path.parent.name for path in files) == [
        "by_ticker=ALD",
        "by_ticker=BIR",
    ]


def test_skewed_bank_is_deduplicated_before_partitioning_by_bank(monkeypatch):
    monkeypatch.setattr(session, "MOST_TASK_ROWS", 100)
    corrections = [quote(close_price=1.0 + i) for i in range(300)]
    prices = make_input_df(
        "raw_prices", [*corrections, quote(bank="Birch"), quote(bank=None)]
    )
    partitioned_df = cleaning.partition_quotes_by_bank(prices)
    assert values(partitioned_df, "bank", "close_price") == [
        ("Alder", 300.0),
        ("Birch", 10.0),
    ]

    restatements = [statement(revenue_bn=1.0 + i) for i in range(300)]
    filings = make_input_df(
        "raw_financials",
        [*restatements, statement(roe_pct=None), statement(bank="Birch")],
    )
    partitioned_df = cleaning.partition_statements_by_bank(filings)
    assert values(partitioned_df, "bank", "revenue_bn") == [
        ("Alder", 300.0),
        ("Birch", 10.0),
    ]


def test_loan_subtotals_are_computed_once_per_table_version(
    spark, tiny_dir, warehouse, monkeypatch
):
    checkpoint_inputs = capture_input_rows(monkeypatch, credit, "checkpointed")
    pipeline = PipelineRun(tiny_dir, warehouse)
    pipeline.run_stages(["clean", "validate", "kpi"])
    assert [[row.loan_count for row in rows] for rows in checkpoint_inputs] == [[1]]

    loading.clean_loans(
        spark,
        append_input_files(Path(tiny_dir), raw_loans=[make_loan()]),
        warehouse.root,
    )
    pipeline.run_stages(["kpi"])
    assert [[row.loan_count for row in rows] for rows in checkpoint_inputs] == [
        [1],
        [2],
    ]
    assert values(warehouse.table("kpi_loan_summary"), "total_loans") == [2]

    empty_df = warehouse.table("loan_portfolio").filter("amount < 0")
    assert warehouse.derived(empty_df, credit.loan_subtotals).isEmpty()
