"""Tests for exports written across a failed and resumed run, and for the loan table's file layout."""

from pathlib import Path

import pyarrow.parquet as pq

from bankgauge import session
from bankgauge.plans import loading
from bankgauge.plans.full_run import STAGE_TABLES, PipelineRun
from tests.compare import values
from tests.samples import append_input_files, make_loan, quote, statement
from tests.spies import capture_writes
from tests.stops import stopped_while_writing


def test_large_exports_are_compressed_and_written_once_across_attempts(
    tmp_path, warehouse, monkeypatch
):
    tables = {
        "raw_prices": [quote()],
        "raw_financials": [statement()],
        "raw_loans": [make_loan()],
    }
    pipeline = PipelineRun(append_input_files(tmp_path / "input", **tables), warehouse)
    csv_writes = capture_writes(monkeypatch, "csv")
    with stopped_while_writing("forecasts"):
        pipeline.run()
    assert pipeline.run() == ["forecast", "report"]

    export_names = [Path(export_dir).name for export_dir, _ in csv_writes]
    for name in (
        *STAGE_TABLES["clean"],
        "price_history",
        "ticker_history",
        "kpi_financials",
    ):
        part_files = (tmp_path / "output" / "csv" / name).rglob("part-*")
        assert export_names.count(name) == 1 and {
            path.suffix for path in part_files
        } == {".gz"}


def read_loan_file_metadata(output_dir: Path) -> list[pq.FileMetaData]:
    table_dir = output_dir / "tables" / "loan_portfolio"
    return [pq.read_metadata(path) for path in table_dir.rglob("part-*.parquet")]


def test_small_loan_files_are_compacted_to_one_file_per_core(
    spark, tmp_path, warehouse, settings
):
    num_cores = max(spark.sparkContext.defaultParallelism, 2)
    for _ in range(4 * num_cores):
        data_dir = append_input_files(
            tmp_path / "input", raw_loans=[make_loan(), make_loan(bank="Birch")]
        )
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    loans_df = loading.clean_loans(spark, data_dir, warehouse.root)
    assert len(read_loan_file_metadata(tmp_path / "output")) == num_cores
    counts = values(loans_df.groupBy("bank").count(), "bank", "count")
    assert counts == [("Alder", 4 * num_cores), ("Birch", 4 * num_cores)]


def test_loan_file_count_scales_with_row_count(
    spark, tmp_path, warehouse, settings, monkeypatch
):
    num_cores = max(spark.sparkContext.defaultParallelism, 2)
    for _ in range(4 * num_cores):
        data_dir = append_input_files(tmp_path / "input", raw_loans=[make_loan()])
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    monkeypatch.setattr(session, "LONG_TASK_ROWS", 2)
    loading.clean_loans(spark, data_dir, warehouse.root)
    assert [meta.num_rows for meta in read_loan_file_metadata(tmp_path / "output")] == [
        2
    ] * (2 * num_cores)


def test_high_cardinality_bank_column_stays_dictionary_encoded(
    spark, tmp_path, warehouse
):
    banks = [f"Lender {i:0200}" for i in range(8_000)]
    loans = [make_loan(bank=bank) for bank in banks for _ in range(4)]
    loading.clean_loans(
        spark, append_input_files(tmp_path / "input", raw_loans=loans), warehouse.root
    )
    (metadata,) = [
        meta for meta in read_loan_file_metadata(tmp_path / "output") if meta.num_rows
    ]
    bank_column_chunk = metadata.row_group(0).column(
        metadata.schema.names.index("bank")
    )
    assert metadata.num_rows == len(loans)
    assert bank_column_chunk.total_uncompressed_size < 1.1 * sum(map(len, banks))
