from bankgauge.operators import financials
from tests.compare import values
from tests.samples import (
    INFINITY,
    NAN,
    build_clean_financials,
    make_input_df,
    build_price_history,
    parse_utc_timestamp,
    make_loan,
    build_clean_loans,
    build_clean_prices,
    quote,
    make_quotes,
    statement,
    statements,
)


def test_deduplicates_quotes_by_latest_received_at_then_highest_id():
    latest_received_at = parse_utc_timestamp("2026-01-01T00:00")
    rows = [
        quote(close_price=1.0, received_at=latest_received_at),
        quote(close_price=2.0, received_at=latest_received_at),
        quote(close_price=3.0),
    ]
    assert values(build_price_history(rows * 2), "close_price") == [2.0]


def test_invalid_correction_drops_trading_day():
    assert build_clean_prices(
        [quote(close_price=10.0), quote(close_price=0.0)]
    ).isEmpty()


def test_drops_days_with_invalid_price_or_null_volume():
    rows = make_quotes("close_price", [0.0, -1.0, None, NAN, INFINITY, 5.0, 6.0])
    rows[-2]["volume"], rows[-1]["volume"] = None, 0
    assert values(build_clean_prices(rows), "close_price") == [6.0]


def test_fills_warm_up_nulls_and_adds_calendar_columns():
    row = build_clean_prices([quote("2021-08-02", close_price=7.5)]).first()
    assert (row.volatility_30d, row.ma_50, row.ma_200, row.risk_flag) == (
        0.0,
        7.5,
        7.5,
        "Low",
    )
    assert (row.year, row.quarter, row.month, row.yearq) == (2021, 3, 8, "2021Q3")


def test_rolling_windows_include_dropped_days():
    prices = build_clean_prices(make_quotes("close_price", [0.0] + [10.0] * 49))
    assert values(prices, "trade_date", "ma_50")[-1][1] == 9.8


def test_ignores_incomplete_restatements():
    rows = [
        statement(revenue_bn=1.0),
        statement(revenue_bn=2.0),
        statement(revenue_bn=3.0, roe_pct=NAN),
        statement(revenue_bn=4.0, quarter_label=None),
    ]
    assert values(build_clean_financials(rows), "revenue_bn") == [2.0]


def test_derives_quarter_from_report_date_not_label():
    cleaned = build_clean_financials([statement("2023-Q2", quarter_label="2021-Q4")])
    assert values(cleaned, "year", "quarter") == [(2023, 2)]


def test_clamps_values_before_deriving_metrics():
    rows = statements(
        "capital_ratio_pct", [7.0, 26.0], revenue_bn=-1.0, npa_ratio_pct=16.0
    )
    columns = ("revenue_bn", "npa_ratio_pct", "capital_ratio_pct", "profit_margin_pct")
    assert values(build_clean_financials(rows), *columns) == [
        (0, 15, 8, None),
        (0, 15, 25, None),
    ]


def test_bank_name_variants_remain_distinct():
    names = [" Alder", "Alder", "alder"]
    assert (
        values(build_clean_financials(statement(bank=name) for name in names), "bank")
        == names
    )


def test_loans_require_positive_amount_and_rate_within_range():
    rows = [
        make_loan(interest_rate=rate)
        for rate in (0.99, 1.0, 25.0, 25.0, 25.01, NAN, None)
    ]
    rows += [make_loan(amount=amount) for amount in (0.0, -1.0, NAN, INFINITY, None)]
    assert values(build_clean_loans(rows), "interest_rate") == [1.0, 25.0, 25.0]


def test_latest_known_values_fall_back_per_column():
    rows = [
        statement(
            "2024-Q1", roe_pct=5.0, received_at=parse_utc_timestamp("2026-01-01T00:00")
        ),
        statement("2024-Q2", roe_pct=NAN, capital_ratio_pct=30.0),
        statement("2024-Q2", bank="Birch", roe_pct=None),
    ]
    latest = financials.latest_known_values(make_input_df("raw_financials", rows))
    assert values(
        latest, "bank", "latest_period", "roe_pct", "capital_ratio_pct", "is_mixed"
    ) == [
        ("Alder", "2024-Q2", 5.0, 30.0, True),
        ("Birch", "2024-Q2", None, 16.0, False),
    ]
