"""Tests for financial statement KPIs, the scorecard and the report tables derived from it."""

import pytest

from bankgauge.operators import credit, financials, reports, scorecard, summaries
from tests.compare import values
from tests.samples import (
    build_clean_financials,
    make_loan,
    build_clean_loans,
    statement,
    statements,
)

# Revenue, income, NPA ratio, ROE and capital ratio, with the expected margin, score and rating.
WORKED_EXAMPLES = [
    ((48.137, 12.672, 1.51, 10.27, 15.7), (26.32, 93, "Strong")),
    ((14.252, 3.883, 1.766, 6.32, 15.13), (27.25, 85, "Strong")),
    ((7.259, 1.585, 3.034, 12.82, 13.82), (21.83, 73, "Stable")),
    ((8.425, 2.369, 4.913, 12.06, 13.52), (28.12, 70, "Stable")),
    ((18.855, 4.266, 2.68, 8.83, 13.26), (22.63, 58, "Weak")),
]


def build_scorecard(rows: list[dict]):
    """Build a scorecard from financial statement rows, generating one loan for each row's bank."""
    loan_kpis_df = credit.loan_kpis(
        build_clean_loans(make_loan(bank=row["bank"]) for row in rows)
    )
    return scorecard.bank_scorecard(build_clean_financials(rows), loan_kpis_df)


@pytest.fixture(scope="module")
def worked_scorecard():
    columns = (
        "revenue_bn",
        "net_income_bn",
        "npa_ratio_pct",
        "roe_pct",
        "capital_ratio_pct",
    )
    return build_scorecard(
        [
            statement(bank=f"Bank {i}", **dict(zip(columns, inputs)))
            for i, (inputs, _) in enumerate(WORKED_EXAMPLES)
        ]
    )


def test_worked_examples_match_expected_scores(worked_scorecard):
    digest_rows = scorecard.executive_digest(worked_scorecard).collect()
    actual = [
        (row.profit_margin_pct, row.overall_health_score, row.overall_rating)
        for row in digest_rows
    ]
    assert actual == [expected for _, expected in WORKED_EXAMPLES]


def test_executive_summary_of_worked_examples(worked_scorecard):
    summary_rows = reports.executive_summary(worked_scorecard).collect()
    assert [(row.value_text, row.benchmark, row.status) for row in summary_rows] == [
        ("2.78%", "< 3.0%", "Healthy"),
        ("14.29%", "≥ 10.5%", "Adequate"),
        ("10.06%", "≥ 10.0%", "Adequate"),
        ("75.8/100", "≥ 70", "Strong"),
        ("2 of 5", "≥ 3 of 5", "Monitor"),
        ("1 of 5", "0 of 5", "Elevated"),
    ]


def test_zero_revenue_reports_previous_margin_but_rates_profitability_poor():
    row = build_scorecard(statements("revenue_bn", [10.0, 0.0])).first()
    assert (row.profit_margin_pct, row.profitability_rating) == (30.0, "Poor")
    assert row.overall_health_score == 78


def test_bank_without_loans_is_not_scored_but_can_be_reported():
    kpis_df = financials.financial_kpis(
        build_clean_financials([statement(), statement(bank="Birch")])
    )
    loan_kpis_df = credit.loan_kpis(build_clean_loans([make_loan()]))
    assert values(scorecard.bank_scorecard(kpis_df, loan_kpis_df), "bank") == ["Alder"]
    all_banks_df = reports.asset_quality(kpis_df, loan_kpis_df, scored_only=False)
    cells_df = reports.to_metric_cells("asset_quality", all_banks_df).filter(
        "subject = 'Birch'"
    )
    assert values(cells_df, "cell_text") == ["2.00%", "—", "—"]


def test_yoy_growth_uses_previous_available_year():
    rows = [
        statement("2021-Q1", revenue_bn=100.0),
        statement("2023-Q1", revenue_bn=121.0),
    ]
    kpis_df = financials.financial_kpis(build_clean_financials(rows))
    assert values(kpis_df, "year", "revenue_yoy_pct") == [
        (2021, None),
        (2023, pytest.approx(21)),
    ]


def test_growth_flips_sign_for_negative_base_and_is_null_for_zero_base():
    kpis_df = financials.financial_kpis(
        build_clean_financials(statements("net_income_bn", [-2, 1, 0, 3]))
    )
    assert values(kpis_df, "quarter", "income_growth_pct") == [
        (1, None),
        (2, -150),
        (3, -100),
        (4, None),
    ]


def test_npa_trend_uses_rounded_change():
    kpis_df = financials.financial_kpis(
        build_clean_financials(statements("npa_ratio_pct", [2.05, 2.1, 2.151]))
    )
    assert values(kpis_df, "quarter", "npa_trend") == [
        (1, "Stable"),
        (2, "Stable"),
        (3, "Worsening"),
    ]


def test_mid_year_latest_quarter_is_found_only_without_independent_max():
    financials_df = build_clean_financials([statement("2023-Q4"), statement("2024-Q1")])
    assert summaries.latest_quarter_summary(financials_df).isEmpty()
    corrected_df = summaries.latest_quarter_summary(
        financials_df, independent_max=False
    )
    assert values(corrected_df, "year", "quarter") == [(2024, 1)]


def test_tied_banks_share_a_rank():
    rows = [
        statement(bank=name, roe_pct=roe) for name, roe in zip("ABCD", [13, 10, 10, 1])
    ]
    assert values(
        scorecard.scorecard_history(build_clean_financials(rows)), "quarter_rank"
    ) == [1, 2, 2, 4]


def test_capital_buffer_flags_shortfall():
    report_df = reports.capital_adequacy(
        build_scorecard([statement(capital_ratio_pct=10.46)])
    )
    assert values(report_df, "buffer_colour", "status_colour") == [("red", "amber")]
    assert values(reports.to_metric_cells("capital", report_df), "cell_text") == [
        "-0.0%",
        "10.5%",
        "10.5%",
    ]
