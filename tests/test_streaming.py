"""Streaming jobs match their batch SQL specifications regardless of micro-batching and failures."""

from pathlib import Path

import pytest

from bankgauge.operators import indicators
from bankgauge.sources.inputs import stream_input
from bankgauge.streaming import (
    loan_files,
    loan_kpis,
    monthly_prices,
    npa_inflow,
    risk_alerts,
    runner,
    scorecard,
)
from tests.compare import assert_same_rows, values
from tests.samples import (
    append_input_files,
    make_csv_lines,
    make_input_df,
    build_price_history,
    make_loan,
    quote,
    make_quotes,
)
from tests.spies import capture_input_rows

# Each entry is (streaming job, source table, output tables where a write failure can be injected).
STREAMS = [
    (loan_files.stream_loan_file_ingest, "csv_lines", []),
    (loan_kpis.stream_loan_kpis, "raw_loans", [loan_kpis.QUERY_NAME]),
    (monthly_prices.stream_monthly_prices, "raw_prices", [monthly_prices.NAME]),
    (
        risk_alerts.stream_risk_alerts,
        "raw_prices",
        [risk_alerts.RETURNS_TABLE, risk_alerts.NAME],
    ),
    (scorecard.stream_scorecard, "raw_financials", [scorecard.NAME]),
    (
        npa_inflow.stream_npa_inflow,
        "loan_status_updates",
        [npa_inflow.UPDATES_TABLE, npa_inflow.NAME],
    ),
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to force a replay, as if the query crashed after the sink write."""
    (commits_dir,) = output_dir.glob("streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink()


def test_corrections_retract_monthly_high_then_entire_month(spark, tmp_path, warehouse):
    def process_batch(*rows):
        monthly_df = monthly_prices.stream_monthly_prices(
            spark, append_input_files(tmp_path, raw_prices=rows), warehouse.root
        )
        return values(monthly_df, "trading_days", "max_close")

    assert process_batch(
        quote("2024-01-02"), quote("2024-01-31", close_price=99.0)
    ) == [(2, 99.0)]
    assert process_batch(quote("2024-01-31", close_price=0.0)) == [(1, 10.0)]
    assert process_batch(quote("2024-01-02", volume=None)) == []


def test_corrections_split_merge_and_retract_alerts(spark, tmp_path, warehouse):
    volatile_quotes = make_quotes("daily_return", [0.03, -0.03] * 50)
    middle_date = volatile_quotes[50]["trade_date"]

    def process_batch(*rows):
        data_dir = append_input_files(tmp_path, raw_prices=rows)
        alerts_df = risk_alerts.stream_risk_alerts(spark, data_dir, warehouse.root)
        return values(alerts_df, "is_open", "alert_days")

    assert process_batch(*volatile_quotes) == [(True, 71)]
    assert process_batch(quote(middle_date, daily_return=None)) == [
        (False, 21),
        (True, 20),
    ]
    assert process_batch(quote(middle_date, daily_return=0.03)) == [(True, 71)]
    assert process_batch(*make_quotes("daily_return", [0.0] * 100)) == []


def test_micro_batch_recomputes_only_affected_windows_and_alerts(
    warehouse, monkeypatch
):
    volatile, flat = [0.03, -0.03] * 50, [0.0] * 400
    *history, new_quote = make_quotes(
        "daily_return", (volatile + flat) * 3 + volatile, first="2019-01-01"
    )
    correction = quote(history[300]["trade_date"], daily_return=0.5)
    volatility_inputs = capture_input_rows(monkeypatch, indicators, "with_volatility")
    alert_inputs = capture_input_rows(monkeypatch, indicators, "risk_alerts")
    store = risk_alerts.AlertStore(warehouse)
    store.merge(make_input_df("raw_prices", history))
    store.merge(make_input_df("raw_prices", [correction, new_quote]))

    assert len(volatility_inputs[-1]) == (29 + 30) + 30
    # Alerts are recomputed over the corrected window plus one day on each side, and the open alert.
    open_alert_days = store.read().filter("is_open").first().alert_days
    assert len(alert_inputs[-1]) == 32 + open_alert_days and open_alert_days < 100
    rebuilt_df = indicators.risk_alerts(
        build_price_history([*history, correction, new_quote])
    )
    assert_same_rows(store.alerts.read(), rebuilt_df)


def test_malformed_lines_and_invalid_loans_are_quarantined(spark, tmp_path, warehouse):
    # Synthetic CSV lines, three of them deliberately invalid.
    loan_terms = ["500,5", "500", "-500,5", "500,725"]
    lines = [
        f"Alder,Mortgage,{fields},2025-01-31,5,Current,UK" for fields in loan_terms
    ]
    data_dir = append_input_files(tmp_path, csv_lines=make_csv_lines("loans", lines))
    assert (
        loan_files.stream_loan_file_ingest(spark, data_dir, warehouse.root).count() == 1
    )
    assert values(
        loan_files.quarantine(warehouse), "line_no", "line_text", "reason"
    ) == [
        (2, lines[1], "wrong_field_count"),
        (3, lines[2], "bad_amount"),
        (4, lines[3], "bad_rate"),
    ]


def test_running_query_picks_up_new_files(spark, tmp_path, warehouse):
    loans_df = stream_input(
        spark, append_input_files(tmp_path, raw_loans=[make_loan()]), "raw_loans"
    )
    query = loan_kpis.start(loans_df, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_input_files(tmp_path, raw_loans=[make_loan(loan_status="Written Off")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(loan_kpis.table(warehouse).read(), "total_loans", "npa_rate_pct") == [
        (2, 50.0)
    ]
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_SETTINGS)
