"""Incremental merges match a full rebuild regardless of ordering, replays and failures."""

import pytest

from bankgauge.operators import indicators
from bankgauge.plans import merges
from tests.compare import assert_same_rows, run_specification, values
from tests.samples import (
    make_input_df,
    build_price_history,
    parse_utc_timestamp,
    make_loan,
    notice,
    quote,
    make_quotes,
    statement,
    statements,
)
from tests.spies import capture_input_rows
from tests.stops import stopped_while_writing


def assert_merge_idempotent_after_failure(store, batches: list, fail_at: str) -> None:
    """Merge two batches, retrying one after a write failure, and assert that a replay is a no-op."""
    first_batch, second_batch = batches
    with stopped_while_writing(fail_at):
        store.merge(first_batch)
    store.merge(second_batch)
    store.merge(first_batch)
    before_replay = store.read().toArrow()
    store.merge(second_batch)
    assert_same_rows(store.read(), before_replay)


def assert_table_matches_specification(store, data_dir: str, spec_name: str) -> None:
    expected = run_specification(data_dir, spec_name)
    assert_same_rows(store.read().select(*expected.column_names), expected)


@pytest.mark.parametrize("stop_at", ["statement_kpis", "statements"])
def test_statement_merge_is_idempotent_after_failure(
    warehouse, messy, messy_dir, stop_at
):
    initial_df, *batches = (
        make_input_df("raw_financials", messy["raw_financials"][offset::3])
        for offset in range(3)
    )
    store = merges.StoredStatements(warehouse)
    store.build(initial_df)
    assert_merge_idempotent_after_failure(store, batches, stop_at)
    assert_table_matches_specification(store, messy_dir, "financial_kpis")


def test_price_history_merge_is_idempotent_after_failure(warehouse, messy, messy_dir):
    initial_df, *batches = (
        make_input_df("raw_prices", messy["raw_prices"][offset::3])
        for offset in range(3)
    )
    store = merges.StoredPriceHistory(warehouse)
    store.build(initial_df)
    assert_merge_idempotent_after_failure(store, batches, "price_history")
    assert_table_matches_specification(store, messy_dir, "price_indicators")


@pytest.mark.parametrize("stop_at", ["loan_book", "quarantined_notices"])
def test_loan_merge_is_idempotent_after_failure(warehouse, messy, messy_dir, stop_at):
    status_updates = messy["loan_status_updates"]
    store = merges.StoredLoanBook(warehouse)
    store.build(make_input_df("raw_loans", messy["raw_loans"]))
    batches = [
        make_input_df("loan_status_updates", status_updates[offset::2])
        for offset in range(2)
    ]
    assert_merge_idempotent_after_failure(store, batches, stop_at)
    assert_table_matches_specification(store, messy_dir, "loan_status_merge")


@pytest.mark.parametrize(
    "cut_off, action", [("1990-01-01", "inserted"), ("2090-01-01", "kept")]
)
@pytest.mark.parametrize(
    "job", [merges.financials_upsert, merges.price_indicators_incremental]
)
def test_merge_handles_empty_initial_load_or_empty_batch(
    spark, messy_dir, job, cut_off, action
):
    merged_df = job(spark, messy_dir, cut_off=parse_utc_timestamp(cut_off))
    expected = run_specification(messy_dir, job.__name__).drop_columns("merge_action")
    assert_same_rows(
        merged_df.filter(merged_df.merge_action == action).drop("merge_action"),
        expected,
    )


def test_quote_correction_rewrites_only_affected_bank_and_window(warehouse):
    history = make_quotes("close_price", [10.0] * 700)
    store = merges.StoredPriceHistory(warehouse)
    store.build(
        make_input_df(
            "raw_prices",
            history + make_quotes("close_price", [10.0] * 700, bank="Birch"),
        )
    )
    store.merge(
        make_input_df(
            "raw_prices", [quote(history[300]["trade_date"], close_price=210.0)]
        )
    )
    revision_df = warehouse.read(f"{store.table.days.path}/revision=2")
    assert values(revision_df, "bank", "ma_200") == [("Alder", 11.0)] * 200
    assert values(revision_df, "merge_action") == ["kept"] * 199 + ["updated"]


def test_merge_reads_and_recomputes_only_affected_date_ranges(warehouse, monkeypatch):
    *history, new_quote, next_quote = make_quotes(
        "close_price", range(1, 1562), first="2019-01-01"
    )
    read_rows = capture_input_rows(monkeypatch, merges, "merge_versions")
    recomputed_rows = capture_input_rows(monkeypatch, indicators, "with_volatility")
    store = merges.StoredPriceHistory(warehouse)
    store.build(make_input_df("raw_prices", history))

    store.merge(make_input_df("raw_prices", [new_quote]))
    assert {row.trade_date.year for row in read_rows[-1]} == {2023, 2024}
    assert len(recomputed_rows[-1]) == 200

    correction = quote(history[9]["trade_date"], close_price=5000.0)
    store.merge(make_input_df("raw_prices", [correction, next_quote]))
    assert {row.trade_date.year for row in read_rows[-1]} == {2019, 2020, 2023, 2024}
    assert len(recomputed_rows[-1]) == (9 + 200) + 200

    rebuilt_df = build_price_history([*history, new_quote, next_quote, correction])
    assert_same_rows(store.read().select(rebuilt_df.columns), rebuilt_df)


def test_rolling_windows_span_sparse_years_and_gaps(warehouse):
    date_ranges = [
        ("2012-01-02", 250),
        ("2015-06-01", 30),
        ("2016-06-01", 30),
        ("2021-01-04", 250),
    ]
    history = [
        row
        for start, days in date_ranges
        for row in make_quotes("close_price", range(days), start)
    ]
    late_quotes = [
        history.pop(240),
        history.pop(315),
        quote("2018-01-02", close_price=999.0),
    ]
    store = merges.StoredPriceHistory(warehouse)
    store.build(make_input_df("raw_prices", history))
    for late_quote in late_quotes:
        store.merge(make_input_df("raw_prices", [late_quote]))
    rebuilt_df = build_price_history(history + late_quotes)
    assert_same_rows(store.read().select(rebuilt_df.columns), rebuilt_df)


def test_restatement_recomputes_next_quarter_and_marks_it_kept(warehouse):
    store = merges.StoredStatements(warehouse)
    store.build(
        make_input_df("raw_financials", statements("revenue_bn", [10.0, 10.0, 10.0]))
    )
    store.merge(
        make_input_df("raw_financials", [statement("2019-Q2", revenue_bn=20.0)])
    )
    revision_df = warehouse.read(f"{store.kpis.path}/revision=2")
    assert values(revision_df, "quarter", "merge_action", "revenue_growth_pct") == [
        (2, "updated", 100.0),
        (3, "kept", -50.0),
    ]


def test_invalid_status_updates_are_quarantined_once_with_reason(warehouse):
    valid_loan = make_loan()
    invalid_loan = make_loan(amount=0.0)
    status_updates = [
        notice(valid_loan["loan_id"], "2025-02-01", "90+ DPD"),
        notice(valid_loan["loan_id"], "2025-03-01", "Current", effective_date=None),
        notice(None, "2025-03-01", "Current"),
        notice(invalid_loan["loan_id"], "2025-03-01", "Current"),
        notice(valid_loan["loan_id"], "2025-03-01", None),
    ]
    store = merges.StoredLoanBook(warehouse)
    store.build(make_input_df("raw_loans", [valid_loan, invalid_loan]))
    for _ in range(2):
        store.merge(make_input_df("loan_status_updates", status_updates * 2))
    assert values(store.read(), "loan_status", "is_npa") == [("90+ DPD", 1)]
    assert values(store.quarantine.read(), "reason") == [
        "missing_effective_date",
        "missing_loan_id",
        "unknown_loan",
        "unknown_status",
    ]
