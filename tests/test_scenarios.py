"""Tests for stress scenarios and business plan projections."""

import datetime as dt

import pytest
from pyspark.sql.functions import spark_partition_id

from bankgauge import session
from bankgauge.operators import planning, scenarios
from bankgauge.plans import stress_tests
from bankgauge.plans.lineage import Lineage
from tests.compare import values
from tests.samples import (
    day,
    build_clean_financials,
    make_input_df,
    make_plan,
    build_clean_prices,
    make_quotes,
    make_shock,
    statements,
)
from tests.spies import get_query_plan


def test_overlap_check_flags_shared_dates_but_not_adjacent_ranges():
    shocks = [
        make_shock("adjoining", "daily_return", "2024-01-01", "2024-01-31", 0.1),
        make_shock("adjoining", "daily_return", "2024-02-01", "2024-02-29", 0.1),
        make_shock("sharing", "daily_return", "2024-01-01", "2024-01-31", 0.1),
        make_shock("sharing", "daily_return", "2024-01-31", "2024-02-29", 0.1),
        make_shock("sharing", "net_income_bn", "2024-01-01", "2024-02-29", 0.1),
    ]
    validated_df = scenarios.validate_scenarios(make_input_df("stress_shocks", shocks))
    assert values(validated_df, "scenario", "finding", "scenario_accepted") == [
        *[("adjoining", "ok", True)] * 2,
        ("sharing", "ok", False),
        *[("sharing", "overlap", False)] * 2,
    ]


def test_return_shock_carries_forward_to_later_prices():
    prices_df = build_clean_prices(
        make_quotes("daily_return", [0.5, 0.1, None, 0.1], close_price=100.0)
    )
    shocks_df = make_input_df(
        "stress_shocks",
        [make_shock("dip", "daily_return", "2024-01-04", "2024-01-04", -0.5)],
    )
    price_paths = (
        scenarios.reprice(prices_df, shocks_df)
        .orderBy("trade_date")
        .toArrow()
        .to_pydict()
    )
    assert price_paths["base_price"] == pytest.approx([100, 110, 110, 121])
    assert price_paths["stressed_price"] == pytest.approx([100, 110, 55, 60.5])


@pytest.mark.parametrize("count", [2, 8])
def test_partition_size_stays_bounded_as_scenario_count_grows(monkeypatch, count):
    monkeypatch.setattr(session, "MOST_TASK_ROWS", 1_000)
    histories = [
        make_quotes("daily_return", [0.01] * 5, bank=f"Bank {i}") for i in range(300)
    ]
    prices_df = build_clean_prices(row for history in histories for row in history)
    shocks = [
        make_shock(f"dip {i}", "daily_return", "2024-01-04", "2024-01-04", -0.5)
        for i in range(count)
    ]
    repriced_df = scenarios.reprice(prices_df, make_input_df("stress_shocks", shocks))
    partition_sizes = values(repriced_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 1_500 * count and max(partition_sizes) < 1_500

    post_explode_plan = get_query_plan(
        scenarios.stressed_performance(repriced_df)
    ).split("Generate")[0]
    assert (
        post_explode_plan.count("- Sort ") == 1 and "Exchange" not in post_explode_plan
    )


def test_shocked_ratio_is_clamped_and_reclassified():
    financials_df = build_clean_financials(
        statements("npa_ratio_pct", [2.0, 9.0, 2.00049])
    )
    shocks_df = make_input_df(
        "stress_shocks",
        [make_shock("slump", "npa_ratio_pct", "2019-03-31", "2019-06-30", 2)],
    )
    stressed_df = scenarios.stressed_financials(financials_df, shocks_df)
    assert values(
        stressed_df, "quarter", "is_shocked", "npa_ratio_pct", "npa_health"
    ) == [
        (1, True, 4.0, "Stressed"),
        (2, True, 15.0, "Stressed"),
        (3, False, 2.00049, "Healthy"),
    ]


@pytest.mark.parametrize("count", [0, 29, 1_000])
@pytest.mark.parametrize(
    "source, on, metrics",
    [
        ("trading_days", "trade_date", scenarios.MARKET_METRICS),
        ("financials", "report_date", scenarios.STATEMENT_METRICS),
    ],
)
def test_scenario_expansion_attaches_shocks_without_extra_shuffle(
    spark, messy_dir, source, on, metrics, count
):
    source_df = getattr(Lineage(spark, messy_dir), source).select("bank", on)
    shocks, expected_shocks = [], {}
    for i in range(count):
        scenario, metric = f"scenario {i % 3}", metrics[i % len(metrics)]
        dates = [
            day("2024-12-31") - dt.timedelta(2 * i + offset) for offset in range(5)
        ]
        shocks.append(
            make_shock(scenario, metric, str(dates[-1]), str(dates[0]), i / 7)
        )
        expected_shocks |= {
            (scenario, metric, shock_date): i / 7 for shock_date in dates
        }

    expanded_df = scenarios.expand_by_scenario(
        source_df, on, make_input_df("stress_shocks", shocks), metrics
    )
    assert get_query_plan(expanded_df).count("Exchange") == get_query_plan(
        source_df
    ).count("Exchange")
    assert values(expanded_df, *expanded_df.columns) == [
        (
            bank,
            date,
            scenario,
            *[expected_shocks.get((scenario, metric, date)) for metric in metrics],
        )
        for bank, date in values(source_df, "bank", on)
        for scenario in sorted({shock["scenario"] for shock in shocks})
    ]


def test_scenario_expansion_raises_when_shocks_exceed_size_limit():
    shocks_df = make_input_df(
        "stress_shocks",
        [make_shock("dip", "daily_return", "2024-01-04", "2024-01-04", 1)],
    )
    with pytest.raises(ValueError, match="in parts"):
        scenarios.expand_by_scenario(
            shocks_df, "end_date", shocks_df, ["daily_return"], largest_bytes=10
        )


def test_rejected_scenarios_are_excluded_and_reported(
    spark, messy_dir, warehouse, caplog
):
    stressed_df = stress_tests.stressed_prices(spark, messy_dir, warehouse.root)
    rejected_df = warehouse.table(stress_tests.REJECTED_TABLE)
    assert set(values(stressed_df, "scenario")) == {"slump", "Slump"}
    assert set(values(rejected_df, "scenario")) == {None, "broken", "nested"}
    assert stress_tests.REJECTED_TABLE in caplog.text


def test_growth_plan_compounds_annually_and_applies_floors_only_to_outputs():
    plans = [
        make_plan(),
        make_plan(bank="Tiny", base_revenue_bn=0.05, npa_base=0.001),
        make_plan(growth_rate=-1.0),
    ]
    projected_df = planning.project_growth_plans(
        make_input_df("plan_assumptions", plans)
    )
    metric_columns = (
        "revenue_bn",
        "operating_cost_bn",
        "net_income_bn",
        "npa_ratio_pct",
    )
    assert projected_df.count() == 48
    assert values(
        projected_df.filter("year = 2020 AND quarter = 1"), *metric_columns
    ) == [
        (0.1, 0.033, 0.016, 0.5),
        (11.0, 6.6, 3.3, 2.0),
    ]
