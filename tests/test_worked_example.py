"""End-to-end job tests on a small synthetic banking dataset with hand-calculated expected results.

Alder always scores 100, misses one quarter and restates its latest. Aspen also scores 100. Birch
drops from 58 to 38. Cedar scores 66 and has no filings after 2023. Dogwood appears only in the loan
data, and Elm only in the banks table.
"""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from bankgauge.jobs import get_all_jobs
from tests.compare import assert_same_rows
from tests.samples import (
    append_input_files,
    day,
    make_csv_lines,
    parse_utc_timestamp,
    make_loan,
    make_plan,
    quote,
    make_shock,
    statement,
)

BIRCH = dict(
    bank="Birch", revenue_bn=5.0, net_income_bn=1.0, roe_pct=8.0, cost_to_income=80.0
)
CEDAR = dict(bank="Cedar", revenue_bn=2.0, net_income_bn=0.5, roe_pct=12.0)
STATEMENTS = [
    statement("2024-Q1", filing_id=1),
    statement("2024-Q3", filing_id=2, revenue_bn=11.0, net_income_bn=3.3),
    statement("2024-Q4", filing_id=3, revenue_bn=-9.0, npa_ratio_pct=16.0),
    *[statement("2024-Q4", filing_id=4, revenue_bn=12.0, net_income_bn=3.6)] * 2,
    statement("2024-Q4", filing_id=5, roe_pct=None),
    statement("2024-Q4", filing_id=6, bank="Aspen"),
    statement(
        "2024-Q2", filing_id=7, npa_ratio_pct=3.0, capital_ratio_pct=10.0, **BIRCH
    ),
    statement(
        "2024-Q3", filing_id=8, npa_ratio_pct=3.5, capital_ratio_pct=10.0, **BIRCH
    ),
    statement(
        "2024-Q4", filing_id=9, npa_ratio_pct=4.0, capital_ratio_pct=7.0, **BIRCH
    ),
    statement(
        "2023-Q4", filing_id=10, npa_ratio_pct=4.0, capital_ratio_pct=15.0, **CEDAR
    ),
]

MAY = day("2023-05-17")
JANUARY = day("2024-01-31")
LOAN_COLUMNS = (
    "loan_id bank loan_type amount interest_rate issue_date loan_status loan_region"
)
LOANS = [
    (1, "Alder", "Mortgage", 2e6, 4.0, MAY, "Current", "UK"),
    (2, "Alder", "Mortgage", 2e6, 4.0, MAY, "Current", "UK"),
    (3, "Alder", "Auto Loan", 125e3, 8.0, JANUARY, "Written Off", "US"),
    (4, "Aspen", None, 1e6, 5.0, None, "Current", "UK"),
    (5, "Birch", "Mortgage", 1e6, 9.0, MAY, "90+ DPD", "UK"),
    (6, "Birch", "Auto Loan", 875e3, 6.0, JANUARY, "Current", "UK"),
    (7, "Birch", "Mortgage", 125e3, 5.0, JANUARY, "Current", None),
    (8, "Cedar", "Mortgage", 500e3, 5.0, MAY, "current", "US"),
    (9, "Dogwood", "Mortgage", 1375e3, 25.0, None, "Current", "UK"),
    (10, None, "Mortgage", 1e6, 1.0, None, "Current", "UK"),
    (11, "Alder", "Mortgage", 0.0, 725.0, MAY, "Current", "UK"),
]

QUOTES = [
    *[quote("2024-01-02", daily_return=0.1)] * 2,
    quote("2024-01-03", close_price=11.0, daily_return=0.1),
    quote("2024-01-04", close_price=0.0),
    quote("2024-01-05", close_price=8.25, daily_return=-0.25, ticker="ALN"),
    quote("2022-03-01", bank="Birch", close_price=2.125, ticker=None),
    quote("2022-03-01", bank=None, volume=None),
]

# Some of these lines are intentionally malformed.
PRICE_LINES = [
    "Date,Bank,Ticker,Open,High,Low,Close,Volume,Daily_Return",
    *['2025-01-02,"Alder, ""the"" Bank", ALD,1e1,NaN,,0,7,-.5'] * 2,
    "2025-02-30,Alder,ALD,1,1,1,1,1,0",
    "2025-02-28,Alder,ALD,1,1,1,1,1.5,0",
    "",
]
STATEMENT_LINES = [
    "2025-Q1,2025-03-31,Alder,1,6,3,60,99,13,16",
    "2025-Q1,2025-03-31,Alder,17.5,6,3,60,2,13,16",
    "2025-Q1,2025-03-31,Birch,5,4,1,80,4,8,9",
    "2025-Q1,2025-03-31,Birch,,4,1,80,NaN,8,9",
    "2025-Q1,2025-03-31,Aspen,10,6,3,60,7.5%,13,16",
]

# Maps each job name to the columns to compare, followed by all expected rows.
EXPECTED = {
    "loan_type_kpis": (
        "bank loan_type loan_count exposure_mn npa_rate_pct avg_rate",
        ("Alder", "Mortgage", 2, 4, 0, 4),
        ("Alder", "Auto Loan", 1, 0.12, 100, 8),
        ("Birch", "Mortgage", 2, 1.12, 50, 7),
        ("Birch", "Auto Loan", 1, 0.88, 0, 6),
        ("Cedar", "Mortgage", 1, 0.5, 0, 5),
        ("Dogwood", "Mortgage", 1, 1.38, 0, 25),
    ),
    "loan_type_summary": (
        "exposure_position loan_type loan_count exposure_mn npa_rate_pct",
        (1, "Mortgage", 7, 8, 14.29),
        (2, "Auto Loan", 2, 1, 50),
        (3, None, 1, 1, 0),
    ),
    "stock_summary": (
        "bank ticker trading_days min_close max_close avg_close avg_vol_pct",
        ("Alder", "ALD", 2, 10, 11, 10.5, 0),
        ("Alder", "ALN", 1, 8.25, 8.25, 8.25, 0),
        ("Birch", None, 1, 2.13, 2.13, 2.13, 0),
    ),
    "csv_file_audit": (
        "feed total_lines skipped_lines accepted_lines rejected_lines first_rejected_line",
        ("prices", 6, 2, 2, 2, 4),
        ("financials", 5, 0, 4, 1, 5),
        ("loans", 1, 1, 0, 0, None),
        ("weather", 1, 0, 0, 1, 1),
    ),
    "csv_ingest_prices": (
        "trade_date bank ticker open_price high_price low_price close_price volume daily_return",
        *[(day("2025-01-02"), 'Alder, "the" Bank', " ALD", 10, None, None, 0, 7, -0.5)]
        * 2,
    ),
    "csv_ingest_financials": (
        "bank revenue_bn npa_ratio_pct capital_ratio_pct",
        ("Alder", 1, 99, 16),
        ("Alder", 17.5, 2, 16),
        ("Birch", 5, 4, 9),
        ("Birch", None, None, 9),
    ),
    "data_quality_audit": (
        "table_name rule_name checked_rows failed_rows",
        ("raw_prices", "missing_key", 7, 1),
        ("raw_prices", "bad_close", 7, 1),
        ("raw_prices", "missing_volume", 7, 1),
        ("raw_prices", "repeated_key", 7, 1),
        ("raw_prices", "unknown_bank", 7, 0),
        ("raw_financials", "incomplete", 11, 1),
        ("raw_financials", "negative_revenue", 11, 1),
        ("raw_financials", "npa_out_of_range", 11, 1),
        ("raw_financials", "capital_out_of_range", 11, 1),
        ("raw_financials", "unknown_bank", 11, 0),
        ("raw_loans", "bad_amount", 11, 1),
        ("raw_loans", "bad_rate", 11, 1),
        ("raw_loans", "unknown_status", 11, 1),
        ("raw_loans", "unknown_bank", 11, 1),
    ),
    "data_coverage": (
        "bank is_registered price_days price_years financial_quarters loan_count in_scorecard",
        ("Alder", True, 3, 1, 3, 3, True),
        ("Aspen", True, 0, 0, 1, 1, True),
        ("Birch", True, 1, 1, 3, 3, True),
        ("Cedar", True, 0, 0, 1, 1, True),
        ("Dogwood", False, 0, 0, 0, 1, False),
        ("Elm", True, 0, 0, 0, 0, False),
    ),
    "filing_calendar": (
        "bank period is_filed last_filed_period quarters_behind",
        *[
            ("Alder", period, True, period, 0)
            for period in ("2024-Q1", "2024-Q3", "2024-Q4")
        ],
        ("Alder", "2024-Q2", False, "2024-Q1", 1),
        ("Aspen", "2024-Q4", True, "2024-Q4", 0),
        *[
            ("Birch", period, True, period, 0)
            for period in ("2024-Q2", "2024-Q3", "2024-Q4")
        ],
        ("Cedar", "2023-Q4", True, "2023-Q4", 0),
        *[("Cedar", f"2024-Q{qtr}", False, "2023-Q4", qtr) for qtr in (1, 2, 3, 4)],
    ),
    "daily_price_calendar": (
        "trade_date close_price weekdays_stale",
        (day("2024-01-01"), None, None),
        (day("2024-01-02"), 10, 0),
        (day("2024-01-03"), 11, 0),
        (day("2024-01-04"), 11, 1),
        (day("2024-01-05"), 8.25, 0),
        (day("2024-01-08"), 8.25, 1),
    ),
    "latest_year_financials": (
        "bank quarter revenue_bn capital_ratio_pct basel_status npa_health",
        ("Alder", 1, 10, 16, "Well Capitalised", "Healthy"),
        ("Alder", 3, 11, 16, "Well Capitalised", "Healthy"),
        ("Alder", 4, 12, 16, "Well Capitalised", "Healthy"),
        ("Aspen", 4, 10, 16, "Well Capitalised", "Healthy"),
        ("Birch", 2, 5, 10, "Adequately Capitalised", "Watch"),
        ("Birch", 3, 5, 10, "Adequately Capitalised", "Watch"),
        ("Birch", 4, 5, 8, "Under Pressure", "Stressed"),
    ),
    "restatement_history": (
        "filing_id version_no valid_to is_current revenue_bn",
        (3, 1, parse_utc_timestamp("2025-01-30T09:00"), False, -9),
        (4, 2, None, True, 12),
        *[
            (id_, 1, None, True, revenue)
            for id_, revenue in {1: 10, 2: 11, 6: 10, 10: 2}.items()
        ],
        *[(id_, 1, None, True, 5) for id_ in (7, 8, 9)],
    ),
    "sector_trend": (
        "year quarter bank_count total_revenue_bn avg_capital_pct avg_health_score stressed_banks",
        (2023, 4, 1, 2, 15, 66, 0),
        (2024, 1, 1, 10, 16, 100, 0),
        (2024, 2, 1, 5, 10, 58, 1),
        (2024, 3, 2, 16, 13, 79, 1),
        (2024, 4, 3, 27, 40 / 3, 238 / 3, 1),
    ),
    "rating_migration": (
        "year from_rating to_rating move_count share_pct",
        (2024, "Strong", "Strong", 1, 100),
        (2024, "Weak", "Weak", 1, 50),
        (2024, "Weak", "Critical", 1, 50),
    ),
    "early_warning_watchlist": (
        "bank period worsening_streak forecast_npa_pct npa_rising npa_stressed capital_short",
        ("Birch", "2024-Q4", 2, 6.5, True, True, True),
        ("Cedar", "2023-Q4", 0, 4, False, True, False),
    ),
    "market_vs_fundamentals": (
        "bank year sharpe_ratio annual_return_pct filed_quarters net_income_bn issued_mn",
        ("Alder", 2024, -1.316, -9.25, 3, 9.9, 0.125),
        ("Birch", 2022, 0, 0, 0, None, 0),
    ),
    "loan_vintages": (
        "issue_year amount_band band_position weighted_rate npa_rate_pct cumulative_exposure_mn",
        (2023, "200-500K", 4, 5, 0, 0.5),
        (2023, "500K+", 5, 5, 100 / 3, 5),
        (2024, "50-200K", 3, 6.5, 50, 0.25),
        (2024, "500K+", 5, 6, 0, 5.875),
    ),
    "npa_reconciliation": (
        "bank found_in period reported_npa_pct count_npa_pct amount_npa_pct gap_pct",
        ("Alder", "both", "2024-Q4", 2, 100 / 3, 100 / 33, 1.03),
        ("Aspen", "both", "2024-Q4", 2, 0, 0, -2),
        ("Birch", "both", "2024-Q4", 4, 100 / 3, 50, 46),
        ("Cedar", "both", "2023-Q4", 4, 0, 0, -4),
        ("Dogwood", "loans", None, None, 0, 0, None),
    ),
    "largest_exposures": (
        "bank exposure_rank loan_id book_share_pct",
        *[
            ("Alder", 1, 1, 1600 / 33),
            ("Alder", 2, 2, 1600 / 33),
            ("Alder", 3, 3, 100 / 33),
        ],
        *[("Birch", 1, 5, 50), ("Birch", 2, 6, 43.75), ("Birch", 3, 7, 6.25)],
        *[("Aspen", 1, 4, 100), ("Cedar", 1, 8, 100), ("Dogwood", 1, 9, 100)],
    ),
    "forecast_by_bank": (
        "bank metric forecast_2024_q1 forecast_2024_q4 forecast_2025_q1 forecast_2025_q4",
        ("Alder", "Revenue_Bn", None, None, 14, 17),
        ("Alder", "NPA_Ratio_Pct", None, None, 2, 2),
        ("Aspen", "Revenue_Bn", None, None, 10, 10),
        ("Aspen", "NPA_Ratio_Pct", None, None, 2, 2),
        ("Birch", "Revenue_Bn", None, None, 5, 5),
        ("Birch", "NPA_Ratio_Pct", None, None, 5, 6.5),
        ("Cedar", "Revenue_Bn", 2, 2, None, None),
        ("Cedar", "NPA_Ratio_Pct", 4, 4, None, None),
    ),
    "forecast_outturn": (
        "metric period confidence bank_count mape_pct in_band_pct",
        ("Revenue_Bn", "2025-Q1", "High", 2, 10, 50),
        ("NPA_Ratio_Pct", "2025-Q1", "High", 2, 12.5, 50),
    ),
    "plan_vs_actual": (
        "bank year matched_quarters planned_revenue_bn actual_income_bn revenue_attainment_pct",
        ("Alder", 2024, 3, 30, 9.9, 110),
        ("Alder", 2024, 3, 0.3, 9.9, 11_000),
    ),
    "report_observations": (
        "finding bank figure",
        *[("rated_strong", "Alder", 100), ("rated_strong", "Aspen", 100)],
        *[("highest_npa", "Birch", 4), ("highest_npa", "Cedar", 4)],
        *[("under_stress", "Birch", 80), ("at_capital_floor", "Birch", 8)],
    ),
    "institution_table": (
        "league_position bank overall_health_score npa_colour roe_colour capital_colour",
        (1, "Alder", 100, "amber", "green", "green"),
        (2, "Aspen", 100, "amber", "green", "green"),
        (3, "Cedar", 66, "red", "green", "green"),
        (4, "Birch", 38, "red", "amber", "red"),
    ),
    "revenue_outlook": (
        "bank first_period revenue_1 revenue_2 revenue_3 revenue_4 confidence_colour",
        ("Alder", "2025-Q1", 14, 15, 16, 17, "green"),
        ("Aspen", "2025-Q1", 10, 10, 10, 10, "green"),
        ("Birch", "2025-Q1", 5, 5, 5, 5, "green"),
        ("Cedar", "2024-Q1", 2, 2, 2, 2, "green"),
    ),
    "loan_book_table": (
        "bank total_loans total_exposure_mn avg_loan_size npa_rate_pct npa_colour health_colour",
        ("Alder", 3, 4.12, 1_375_000, 33.33, "red", "red"),
        ("Aspen", 1, 1, 1_000_000, 0, "green", "green"),
        ("Birch", 3, 2, 666_667, 33.33, "red", "red"),
        ("Cedar", 1, 0.5, 500_000, 0, "green", "green"),
        ("Dogwood", 1, 1.38, 1_375_000, 0, "green", "green"),
    ),
    "rating_mix": (
        "overall_rating bank_count share_pct",
        *[("Strong", 2, 50), ("Stable", 1, 25), ("Critical", 1, 25)],
    ),
    "performance_trend": (
        "bank period is_forecast revenue_bn profit_margin_pct lower_bound",
        ("Alder", "2024-Q1", False, 10, 30, None),
        ("Alder", "2024-Q3", False, 11, 30, None),
        ("Alder", "2024-Q4", False, 12, 30, None),
        ("Alder", "2025-Q1", True, 14, None, 13.58),
        ("Alder", "2025-Q2", True, 15, None, 14.1),
        ("Alder", "2025-Q3", True, 16, None, 14.56),
        ("Alder", "2025-Q4", True, 17, None, 14.96),
        ("Aspen", "2024-Q4", False, 10, 30, None),
        *[
            ("Aspen", f"2025-Q{qtr}", True, 10, None, 10 - 0.3 * qtr)
            for qtr in (1, 2, 3, 4)
        ],
        *[("Birch", f"2024-Q{qtr}", False, 5, 20, None) for qtr in (2, 3, 4)],
        *[
            ("Birch", f"2025-Q{qtr}", True, 5, None, 5 - 0.15 * qtr)
            for qtr in (1, 2, 3, 4)
        ],
        ("Cedar", "2023-Q4", False, 2, 25, None),
        *[
            ("Cedar", f"2024-Q{qtr}", True, 2, None, 2 - 0.06 * qtr)
            for qtr in (1, 2, 3, 4)
        ],
    ),
    "npa_history": (
        "bank period npa_trend peak_npa_pct peak_period is_peak",
        ("Alder", "2024-Q1", "Stable", 2, "2024-Q1", True),
        ("Alder", "2024-Q3", "Stable", 2, "2024-Q1", False),
        ("Alder", "2024-Q4", "Stable", 2, "2024-Q1", False),
        ("Aspen", "2024-Q4", "Stable", 2, "2024-Q4", True),
        ("Birch", "2024-Q2", "Stable", 4, "2024-Q4", False),
        ("Birch", "2024-Q3", "Worsening", 4, "2024-Q4", False),
        ("Birch", "2024-Q4", "Worsening", 4, "2024-Q4", True),
        ("Cedar", "2023-Q4", "Stable", 4, "2023-Q4", True),
    ),
    "loan_mix": (
        "breakdown segment loan_count exposure_mn exposure_share_pct npa_rate_pct",
        ("loan_type", "Mortgage", 7, 8, 80, 100 / 7),
        ("loan_type", "Auto Loan", 2, 1, 10, 50),
        ("loan_type", None, 1, 1, 10, 0),
        ("loan_region", "UK", 7, 9.25, 92.5, 100 / 7),
        ("loan_region", "US", 2, 0.625, 6.25, 50),
        ("loan_region", None, 1, 0.125, 1.25, 0),
        ("loan_status", "Current", 7, 8.375, 83.75, 0),
        ("loan_status", "current", 1, 0.5, 5, 0),
        ("loan_status", "90+ DPD", 1, 1, 10, 100),
        ("loan_status", "Written Off", 1, 0.125, 1.25, 100),
    ),
    "loan_cross_filter": (
        "chart segment loan_count exposure_mn npa_rate_pct",
        *[
            ("loan_type", "Mortgage", 1, 1, 100),
            ("loan_type", "Auto Loan", 1, 0.875, 0),
        ],
        *[("loan_region", "UK", 1, 1, 100), ("loan_region", None, 1, 0.125, 0)],
        ("loan_status", "90+ DPD", 1, 1, 100),
    ),
    "stressed_stock_performance": (
        "bank year base_return_pct stressed_return_pct base_drawdown_pct stressed_drawdown_pct",
        ("Alder", 2024, -9.25, -34, -25, -40),
        ("Birch", 2022, 0, 0, 0, 0),
    ),
    "stressed_scorecard": (
        "bank base_score stressed_score stressed_rating rating_move total_exposure_mn",
        ("Alder", 100, 65, "Stable", "down", 4.12),
        ("Aspen", 100, 65, "Stable", "down", 1),
        ("Birch", 38, 30, "Critical", "same", 2),
        ("Cedar", 66, 66, "Stable", "same", 0.5),
    ),
    "delivery_refresh": (
        "bank price_days financial_quarters loan_count score_before score_after forecast_period",
        ("Alder", 3, 4, 3, 100, 93, "2025-Q2"),
        ("Aspen", 0, 1, 1, 100, 100, "2025-Q1"),
        ("Birch", 1, 4, 3, 38, 38, "2025-Q2"),
        ("Cedar", 0, 1, 1, 66, 66, "2024-Q1"),
        ("Dogwood", 0, 0, 1, None, None, None),
    ),
}

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    listing = {
        "bank": "Alder",
        "listed_from": day("2024-01-01"),
        "listed_to": day("2024-01-08"),
    }
    data_dir = append_input_files(
        tmp_path_factory.mktemp("worked"),
        raw_financials=STATEMENTS,
        raw_loans=[make_loan(**dict(zip(LOAN_COLUMNS.split(), row))) for row in LOANS],
        raw_prices=QUOTES,
        banks=[
            listing,
            *[{"bank": name} for name in ("Aspen", "Birch", "Cedar", "Elm")],
        ],
        csv_lines=[
            *make_csv_lines("prices", PRICE_LINES),
            *make_csv_lines("financials", STATEMENT_LINES),
            *make_csv_lines("loans", [None]),
            *make_csv_lines("weather", [""]),
        ],
        plan_assumptions=[
            make_plan(growth_rate=0.0),
            make_plan(base_revenue_bn=0.0),
            make_plan(bank=None),
        ],
        stress_shocks=[
            make_shock("slump", "daily_return", "2024-01-03", "2024-01-03", -0.3),
            make_shock("slump", "npa_ratio_pct", "2024-12-31", "2024-12-31", 2.0),
            make_shock("slump", "net_income_bn", "2024-01-01", "2024-12-31", 0.5),
        ],
    )
    jobs = get_all_jobs()
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), jobs[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    columns, *rows = EXPECTED[name]
    actual = results[name].result().select(columns.split())
    expected_records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    assert_same_rows(actual, pa.Table.from_pylist(expected_records, actual.schema))
