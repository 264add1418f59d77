"""Tests for incrementally refreshing warehouse tables from synthetic CSV deliveries."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from bankgauge.operators import indicators
from bankgauge.plans import refresh
from bankgauge.plans.full_run import PipelineRun
from bankgauge.sources.csv_files import read_csv
from bankgauge.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, run_specification, values
from tests.samples import (
    append_input_files,
    make_csv_lines,
    make_input_df,
    build_price_history,
    parse_utc_timestamp,
    make_loan,
    quote,
    make_quotes,
    statement,
)
from tests.spies import capture_input_rows, capture_writes
from tests.stops import stopped_while_writing
from tests.test_full_run import TABLE_STATEMENTS

LOAN_LINE = "Alder,Mortgage,500,5,2025-01-31,5,Written Off,UK"

EXPORTS = sorted(
    {*TABLE_STATEMENTS, "price_history", "ticker_history"} - {"kpi_loan_by_type"}
)


def make_single_bank_input_dir(tmp_path: Path, lines: list[dict]) -> str:
    tables = {
        "raw_prices": [quote()],
        "raw_financials": [statement()],
        "raw_loans": [make_loan()],
    }
    return append_input_files(tmp_path / "input", **tables, csv_lines=lines)


def count_exported_loans(warehouse: Warehouse) -> int:
    schema = warehouse.table("loan_portfolio").schema
    return read_csv(
        warehouse.spark, warehouse.path("csv", "loan_portfolio"), schema
    ).count()


@pytest.fixture
def combined_dir(messy, messy_dir, tmp_path) -> str:
    """Return a directory of the messy raw tables with CSV records appended as the latest arrivals."""
    tables = {}
    for feed, id_column in (
        ("prices", "quote_id"),
        ("financials", "filing_id"),
        ("loans", "unused"),
    ):
        records = run_specification(messy_dir, f"csv_ingest_{feed}").to_pylist()
        overrides = {"received_at": parse_utc_timestamp("2200-01-01")}
        new_rows = [
            {**record, id_column: record["line_id"], **overrides} for record in records
        ]
        tables[f"raw_{feed}"] = messy[f"raw_{feed}"] + new_rows
    return append_input_files(tmp_path / "combined", **tables)


def test_refresh_matches_full_run_over_all_rows(
    spark, messy_dir, combined_dir, warehouse
):
    overview_df = refresh.delivery_refresh(spark, messy_dir, warehouse.root)
    for table_name, spec_name in TABLE_STATEMENTS.items():
        assert_same_rows(
            warehouse.table(table_name), run_specification(combined_dir, spec_name)
        )
    assert_same_rows(
        overview_df.drop("score_before"),
        run_specification(combined_dir, "bank_overview"),
    )
    assert_same_rows(
        overview_df.select(
            "bank", overview_df.score_before.alias("overall_health_score")
        ).dropna(),
        run_specification(messy_dir, "bank_scorecard").select(
            ["bank", "overall_health_score"]
        ),
    )


def test_failures_and_reruns_do_not_lose_or_duplicate_rows(spark, tmp_path, warehouse):
    lines = make_csv_lines("loans", [LOAN_LINE, LOAN_LINE, "unreadable"])
    lines += make_csv_lines("prices", ["2024-01-02,Alder,ALD,1,1,1,0,1,0"])
    data_dir = append_input_files(
        tmp_path / "input",
        raw_prices=[quote("2024-01-02"), quote("2024-01-03")],
        raw_financials=[statement()],
        raw_loans=[make_loan(loan_id=lines[0]["line_id"])],
        csv_lines=lines,
    )

    def read_overview_metrics() -> list[tuple]:
        overview_df = refresh.bank_overview(Warehouse(spark, warehouse.root))
        return values(overview_df, "price_days", "loan_count", "npa_rate_pct")

    with stopped_while_writing("forecasts/v2"):
        refresh.delivery_refresh(spark, data_dir, warehouse.root)
    assert read_overview_metrics() == [(2, 1, 0.0)]
    assert warehouse.database.read("loan_portfolio").count() == 1

    for _ in range(2):
        refresh.delivery_refresh(spark, data_dir, warehouse.root)
        assert read_overview_metrics() == [(1, 3, 66.67)]
        quarantine_df = warehouse.database.read("quarantined_loans")
        assert values(quarantine_df, "reason") == ["wrong_field_count"]

    refresh.merge_lines(
        make_input_df("csv_lines", lines + make_csv_lines("loans", [LOAN_LINE])),
        warehouse,
    )
    assert read_overview_metrics() == [(1, 4, 75.0)]

    PipelineRun(data_dir, warehouse).run_stages(["clean"])
    refresh.delivery_refresh(spark, data_dir, warehouse.root)
    assert read_overview_metrics() == [(1, 3, 66.67)]


@pytest.mark.parametrize("new_loans", [0, 1])
def test_initial_build_and_refresh_write_each_export_once(
    spark, tmp_path, warehouse, monkeypatch, new_loans
):
    data_dir = make_single_bank_input_dir(
        tmp_path, make_csv_lines("loans", [LOAN_LINE] * new_loans)
    )
    csv_writes = capture_writes(monkeypatch, "csv")
    refresh.delivery_refresh(spark, data_dir, warehouse.root)
    assert sorted(Path(export_dir).name for export_dir, _ in csv_writes) == EXPORTS
    assert count_exported_loans(warehouse) == 1 + new_loans


def test_failed_first_refresh_still_exports_initial_build(spark, tmp_path, warehouse):
    data_dir = make_single_bank_input_dir(
        tmp_path, make_csv_lines("loans", [LOAN_LINE])
    )
    with stopped_while_writing("price_history/v2"):
        refresh.delivery_refresh(spark, data_dir, warehouse.root)
    assert warehouse.files.names_in(warehouse.path("csv")) == EXPORTS
    assert count_exported_loans(warehouse) == 1


def test_stage_with_unwritten_exports_stays_pending(tmp_path, warehouse):
    pipeline = PipelineRun(make_single_bank_input_dir(tmp_path, []), warehouse)
    with warehouse.postponing_exports([]):
        pipeline.run_stages(["clean"])
    assert pipeline.pending_stages()[0] == "clean"


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_refresh_sorts_only_affected_date_ranges(
    warehouse, monkeypatch, broadcast_bytes
):
    close_prices = [10.0 + i % 37 for i in range(900)]
    alder, birch, cedar = (
        make_quotes("close_price", close_prices, "2019-01-01", bank=bank)
        for bank in ("Alder", "Birch", "Cedar")
    )
    history = alder + birch + cedar + [quote("2022-06-01", bank="Elm")]
    late_fields = {
        "close_price": 99.0,
        "received_at": parse_utc_timestamp("2030-01-01"),
    }
    changes = [
        quote("2025-01-02", **late_fields),
        quote(birch[650]["trade_date"], bank="Birch", **late_fields),
        quote("2020-01-02", bank="Elm", **late_fields),
        quote("2025-01-02", bank="Fir", **late_fields),
        quote(bank="Cedar", trade_date=None, **late_fields),
        quote(bank=None, **late_fields),
    ]
    warehouse.write(build_price_history(history), "price_history")
    join_with_limit = partial(refresh.broadcast_or_salted_join, limit=broadcast_bytes)
    monkeypatch.setattr(refresh, "broadcast_or_salted_join", join_with_limit)
    sorted_rows = capture_input_rows(monkeypatch, indicators, "around_changes")

    refresh.MERGE_FUNCTIONS["prices"](make_input_df("raw_prices", changes), warehouse)
    assert_same_rows(
        warehouse.read(warehouse.path("price_history")),
        build_price_history(history + changes),
    )
    rows_per_bank = Counter(row.bank for row in sorted_rows[0])
    assert (
        200 <= rows_per_bank["Alder"] < 230
        and rows_per_bank["Birch"] < 500
        and rows_per_bank["Cedar"] == 0
    )
