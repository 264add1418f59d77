"""Property-based tests, and checks that results are independent of the Spark session config."""

import pytest
from hypothesis import given
from hypothesis import settings as search, strategies as st

from bankgauge.jobs import get_all_jobs
from bankgauge.operators import financials, forecast, market, scorecard
from tests.compare import assert_same_rows, run_specification, values
from tests.samples import (
    build_clean_financials,
    build_clean_prices,
    make_quotes,
    statements,
)

with_few_examples = search(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def float_lists(min_value: int, max_value: int, min_size: int = 3):
    """Return a strategy that generates lists of floats with two decimal places."""
    elements = st.integers(min_value * 100, max_value * 100).map(lambda x: x / 100)
    return st.lists(elements, min_size=min_size, max_size=30)


@with_few_examples
@given(float_lists(-5, 50), float_lists(-5, 50), st.randoms())
def test_bank_kpis_ignore_row_order_duplicates_and_other_banks(
    revenues, other_revenues, rng
):
    alder_rows = statements("revenue_bn", revenues)
    all_rows = alder_rows * 2 + statements("revenue_bn", other_revenues, bank="Birch")
    rng.shuffle(all_rows)
    all_kpis = financials.financial_kpis(build_clean_financials(all_rows)).toArrow()
    is_alder = [bank == "Alder" for bank in all_kpis["bank"].to_pylist()]
    assert_same_rows(
        all_kpis.filter(is_alder),
        financials.financial_kpis(build_clean_financials(alder_rows)),
    )


@with_few_examples
@given(float_lists(1, 200))
def test_first_year_max_drawdown_matches_deepest_episode(close_prices):
    prices_df = build_clean_prices(make_quotes("close_price", close_prices))
    expected_drawdown = min(
        values(market.drawdown_episodes(prices_df), "depth_pct"), default=0.0
    )
    (drawdown,) = values(market.stock_performance(prices_df), "max_drawdown_pct")
    assert drawdown <= 0 and drawdown == pytest.approx(expected_drawdown, abs=0.005001)


@with_few_examples
@given(float_lists(-30, 30))
def test_scores_are_bounded_and_non_decreasing_with_income(incomes):
    scored_df = scorecard.with_score(
        build_clean_financials(statements("net_income_bn", sorted(incomes)))
    )
    scores = [
        score
        for *_, score in values(scored_df, "year", "quarter", "overall_health_score")
    ]
    assert scores == sorted(scores) and 16 <= scores[0] and scores[-1] <= 100


@with_few_examples
@given(float_lists(0, 9), st.integers(3, 40))
def test_trend_fit_recovers_exact_quadratic_coefficients(coefficients, num_quarters):
    intercept, slope, curvature = coefficients[:3]
    revenues = [intercept + slope * t + curvature * t * t for t in range(num_quarters)]
    financials_df = build_clean_financials(statements("revenue_bn", revenues))
    fit = forecast.trend_coefficients(financials_df, [forecast.REVENUE]).first()
    assert [fit.intercept, fit.slope, fit.curvature] == pytest.approx(
        coefficients[:3], abs=1e-9
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_ingest_prices",
        "exposure_concentration",
        "institution_table",
        "loan_status_merge",
        "price_indicators_incremental",
        "prices_with_known_financials",
        "restatement_history",
        "stressed_stock_performance",
        "trading_calendar_gaps",
    ],
)
def test_results_do_not_depend_on_session_config(spark, messy_dir, settings, name):
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        }
    )
    assert_same_rows(
        get_all_jobs()[name](spark, messy_dir), run_specification(messy_dir, name)
    )
