import numpy as np
import pytest

from bankgauge.operators import forecast
from bankgauge.plans import forecasting
from tests.compare import values
from tests.samples import (
    append_input_files,
    make_csv_lines,
    build_clean_financials,
    statement,
    statements,
)

# Revenue from 2019-Q1 to 2024-Q4, and the expected forecasts with their lower and upper bounds.
EXAMPLE_REVENUE = [
    *(5.311, 5.07, 5.295, 5.131, 5.562, 5.517, 5.633, 5.06, 5.963, 5.557, 6.318, 6.471),
    *(5.685, 6.359, 5.894, 6.344, 6.145, 6.24, 5.838, 5.895, 6.002, 6.666, 6.87, 7.259),
]
EXPECTED_FORECASTS = [
    ("2025-Q1", 6.874, 6.667, 7.08),
    ("2025-Q2", 6.952, 6.535, 7.369),
    ("2025-Q3", 7.031, 6.398, 7.664),
    ("2025-Q4", 7.111, 6.258, 7.964),
]
QUADRATIC = [1, 3.5, 7, 11.5, 17, 23.5]
FORECAST_INTERVAL_COLUMNS = ("period", "forecast_value", "lower_bound", "upper_bound")


def forecast_revenue(revenues: list[float], start_period: str = "2019-Q1", **options):
    history = build_clean_financials(statements("revenue_bn", revenues, start_period))
    return forecast.forecast(history, [forecast.REVENUE], **options)


def test_forecast_matches_worked_example():
    forecasts = forecast_revenue(EXAMPLE_REVENUE)
    assert values(forecasts, *FORECAST_INTERVAL_COLUMNS) == EXPECTED_FORECASTS
    assert set(values(forecasts, "model_mape_pct", "confidence")) == {(4.48, "High")}


@pytest.mark.parametrize(
    "skip, expected", [(1, [39.5, 49, 59.5, 71]), (0, [31, 39.5, 49, 59.5])]
)
def test_published_method_skips_one_step(skip, expected):
    forecasts = forecast_revenue(QUADRATIC, "2023-Q1", skip=skip)
    periods = ["2024-Q3", "2024-Q4", "2025-Q1", "2025-Q2"]
    assert values(forecasts, "period", "forecast_value") == list(zip(periods, expected))


def test_only_upper_bound_can_be_negative():
    assert values(forecast_revenue([3, 2, 1]), *FORECAST_INTERVAL_COLUMNS)[0] == (
        "2019-Q4",
        0,
        0,
        -0.97,
    )


@pytest.mark.parametrize(
    "revenues, curve",
    [
        ([4.0], (4, 0, 0)),
        ([4.0, 5.5], (4, 1.5, 0)),
        (QUADRATIC, (1, 2, 0.5)),
        ([0.4, 0.1, 0.0, 0.1, 0.4, 0.9], (0.4, -0.4, 0.1)),
    ],
)
def test_trend_fit_recovers_exact_polynomials(revenues, curve):
    history = build_clean_financials(statements("revenue_bn", revenues))
    fit = forecast.trend_coefficients(history, [forecast.REVENUE]).first()
    assert (fit.intercept, fit.slope, fit.curvature) == pytest.approx(curve)
    assert fit.mape_pct == 0


def test_trend_fit_matches_numpy_on_long_series():
    steps = np.arange(2_000)
    revenues = 50 + 0.01 * steps + np.random.default_rng(5).normal(size=len(steps))
    history = build_clean_financials(statements("revenue_bn", revenues.tolist()))
    fit = forecast.trend_coefficients(history, [forecast.REVENUE]).first()
    expected = np.polynomial.polynomial.polyfit(steps, revenues, 2)
    assert [fit.intercept, fit.slope, fit.curvature] == pytest.approx(
        expected, rel=1e-8
    )


def test_backtest_skipped_step_error_affects_only_published_method():
    history = build_clean_financials(
        statements("revenue_bn", [10.0 + step for step in range(9)])
    )
    (result,) = forecast.backtest(history, [forecast.REVENUE]).collect()
    assert (result.horizon, result.case_count, result.aligned_mape_pct) == (1, 1, 0)
    assert [result.published_mape_pct, result.naive_mape_pct] == pytest.approx(
        [100 / 18] * 2
    )


def test_forecast_matrix_records_column_to_bank_mapping(spark, tmp_path, warehouse):
    rows = [
        statement(bank="Alder, Ltd.", revenue_bn=1.0),
        statement(bank="Birch", revenue_bn=2.0),
    ]
    data_dir = append_input_files(tmp_path, raw_financials=rows)
    matrix = forecasting.forecast_by_period(spark, data_dir, warehouse.root)
    bank_by_column = dict(
        values(warehouse.table("forecast_matrix_columns"), "column_name", "bank")
    )
    assert list(bank_by_column.values()) == ["Birch", "Alder, Ltd.", None, None, None]
    assert matrix.schema["bank_2"].metadata["comment"] == "Alder, Ltd."

    filtered_matrix = forecasting.forecast_by_period(
        spark, data_dir, banks=["Alder, Ltd."]
    )
    assert (
        values(filtered_matrix.filter("metric = 'Revenue_Bn'"), "bank_1") == [1.0] * 4
    )


def test_forecast_matrix_includes_all_banks_and_forecast_periods():
    forecasts = forecast.forecast(
        build_clean_financials(
            [statement("2022-Q2", revenue_bn=4.0), statement("2025-Q4", bank="Birch")]
        )
    ).filter("metric = 'Revenue_Bn'")
    matrix = forecast.forecast_by_bank(forecasts).drop("metric", "confidence")
    assert matrix.columns[1::7] == ["forecast_2022_q3", "forecast_2026_q4"]
    assert values(matrix, *matrix.columns) == [
        ("Alder", *[4.0] * 4, *[None] * 4),
        ("Birch", *[None] * 4, *[10.0] * 4),
    ]
    filtered_matrix = forecast.forecast_by_bank(forecasts, ["2026-Q1"])
    assert values(filtered_matrix, "bank", "forecast_2026_q1") == [
        ("Alder", None),
        ("Birch", 10.0),
    ]


def test_outturn_evaluates_stored_forecast_after_actuals_are_filed(spark, tmp_path):
    # Synthetic line from a delivered CSV file.
    lines = make_csv_lines("financials", ["2025-Q1,2025-03-31,Alder,8,6,3,60,2,13,16"])
    data_dir = append_input_files(
        tmp_path, raw_financials=[statement("2024-Q4")], csv_lines=lines
    )
    forecasting.quarterly_forecasts(spark, data_dir, f"{tmp_path}/output")
    append_input_files(tmp_path, raw_financials=[statement("2025-Q1", revenue_bn=8.0)])
    outturn = forecasting.forecast_outturn(spark, data_dir, f"{tmp_path}/output")
    assert values(outturn, "period", "mape_pct") == [
        ("2025-Q1", 0.0),
        ("2025-Q1", 25.0),
    ]
