"""Tests for column expressions, covering boundary values and parity with Python arithmetic."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from bankgauge.functions import formats, numeric, periods, scales
from tests.samples import INFINITY, NAN, day, parse_utc_timestamp


def evaluate(expression, inputs) -> list:
    """Evaluate a column expression on each input and return the results in order."""
    df = SparkSession.active().createDataFrame(pa.table({"value": list(inputs)}))
    return [row[0] for row in df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize(
    "scale, grades",
    [
        (scales.RISK_FLAG, {0.301: "High", 0.30: "Medium", 0.15: "Low", None: "Low"}),
        (
            scales.NPA_HEALTH,
            {2.499: "Healthy", 2.5: "Watch", 4.0: "Stressed", None: "Stressed"},
        ),
        (scales.PORTFOLIO_HEALTH, {1.49: "Healthy", 1.5: "Watch", 3.0: "Stressed"}),
        (
            scales.PROFITABILITY,
            {25.01: "Excellent", 25: "Good", 15: "Fair", 8: "Poor", None: "Poor"},
        ),
        (
            scales.BASEL_STATUS,
            {
                15.0: "Well Capitalised",
                10.0: "Adequately Capitalised",
                9.99: "Under Pressure",
            },
        ),
        (
            scales.OVERALL_RATING,
            {80: "Strong", 60: "Stable", 40: "Weak", 39: "Critical"},
        ),
        (scales.CONFIDENCE, {4.999: "High", 5: "Medium", 10: "Low"}),
        (scales.ROE_POINTS, {12.01: 25, 12: 18, 9: 10, 6: 3}),
        (
            scales.amount_band,
            {
                1e4: "<10K",
                10_000.01: "10-50K",
                5e5: "200-500K",
                5e9: "500K+",
                0: None,
                None: None,
            },
        ),
        (
            scales.npa_trend,
            {
                -0.051: "Improving",
                -0.05: "Stable",
                0.05: "Stable",
                0.051: "Worsening",
                None: "Stable",
            },
        ),
        (scales.npa_flag, {"90+ DPD": 1, "Written Off": 1, "written off": 0, None: 0}),
        (
            scales.STATUS_COLOUR,
            {"Improving": "green", "Stable": "blue", "Below": "grey"},
        ),
        (scales.CONFIDENCE_COLOUR, {"High": "green", "Medium": "amber", None: "red"}),
    ],
)
def test_scales_at_boundary_values(scale, grades):
    assert evaluate(scale, grades) == list(grades.values())


@pytest.mark.parametrize(
    "metric, colours",
    [
        ("npa", {1.99: "green", 2.0: "amber", 4.0: "red"}),
        ("capital", {15.0: "green", 10.0: "amber", 9.99: "red"}),
        ("roe", {12.0: "green", 8.0: "amber", 7.99: "red"}),
        ("buffer", {4.0: "green", 0.0: "amber", -0.01: "red"}),
        ("liquidity", {1.0: "grey"}),
    ],
)
def test_metric_colours_at_boundary_values(metric, colours):
    actual = evaluate(lambda value: scales.metric_colour(value, metric), colours)
    assert actual == list(colours.values())


@pytest.mark.parametrize(
    "rounding, mode",
    [
        (numeric.round_half_even, ROUND_HALF_EVEN),
        (numeric.round_half_away, ROUND_HALF_UP),
    ],
)
def test_rounding_matches_decimal_arithmetic(rounding, mode):
    decimals = [Decimal(thousandths) / 1000 for thousandths in range(-5_000, 20_000)]
    expected = [float(value.quantize(Decimal("0.01"), mode)) for value in decimals]
    assert evaluate(lambda value: rounding(value, 2), map(float, decimals)) == expected


def test_rounding_detects_ties_only_within_tolerance():
    inputs = [2.625 + 9e-10, 2.635 - 9e-10, 2.625 + 2e-9, 2.635 - 2e-9, 1e300, None]
    actual = evaluate(lambda value: numeric.round_half_even(value, 2), inputs)
    assert actual == [2.62, 2.64, 2.63, 2.63, 1e300, None]


def test_rounding_never_returns_negative_zero():
    (zero,) = evaluate(lambda value: numeric.round_half_even(value, 2), [-0.001])
    assert math.copysign(1, zero) == 1


def test_finite_or_null_and_clamp_propagate_nulls():
    inputs = [NAN, INFINITY, -INFINITY, None, 7.0, 26.0, 9.5]
    actual = evaluate(
        lambda value: numeric.clamp(numeric.finite_or_null(value), 8.0, 25.0), inputs
    )
    assert actual == [None, None, None, None, 8.0, 25.0, 9.5]


@pytest.mark.parametrize("partitions", [1, 7])
def test_stable_sum_is_correctly_rounded_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    amounts = [4e12, *(round(rng.uniform(1, 9_999), 2) for _ in range(20_000))]
    df = spark.createDataFrame(pa.table({"amount": amounts})).repartition(partitions)
    assert df.agg(numeric.stable_sum(col("amount"))).first()[0] == math.fsum(amounts)


@pytest.mark.parametrize(
    "shown, pattern",
    [
        (formats.NumberFormat(2), "{:.2f}"),
        (formats.NumberFormat(1, "%", always_signed=True), "{:+.1f}%"),
        (formats.NumberFormat(0, thousands=True), "{:,.0f}"),
    ],
)
def test_number_format_matches_python_float_formatting(shown, pattern):
    inputs = [thousandths / 1000 for thousandths in range(-3_000, 12_000)] + [
        1_234_567.5,
        2.5e12,
    ]
    assert evaluate(shown, inputs) == [pattern.format(value) for value in inputs]


def test_number_format_handles_null_and_negative_zero():
    assert evaluate(formats.NumberFormat(1, "%"), [None, -0.0, -0.04]) == [
        "—",
        "0.0%",
        "-0.0%",
    ]


def test_date_and_period_formatting():
    assert evaluate(formats.day_text, [day("2024-05-03")]) == ["03 May 2024"]
    assert evaluate(formats.period_text, [2024 * 4 + 3]) == ["Q4 2024"]
    assert evaluate(periods.period_label, [2024 * 4 + 3, 2024 * 4 + 4]) == [
        "2024-Q4",
        "2025-Q1",
    ]


def test_weekday_number_round_trip_rolls_weekends_forward_across_epoch():
    days = [day("1969-12-10") + dt.timedelta(offset) for offset in range(60)]
    actual = evaluate(
        lambda value: periods.weekday_date(periods.weekday_number(value)), days
    )
    assert actual == [
        date + dt.timedelta({5: 2, 6: 1}.get(date.weekday(), 0)) for date in days
    ]


def test_utc_date_ignores_session_time_zone(settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        parse_utc_timestamp("2024-06-30T23:59:59.999999"),
        parse_utc_timestamp("2024-07-01T00:00"),
    ]
    assert evaluate(periods.utc_date, timestamps) == [
        day("2024-06-30"),
        day("2024-07-01"),
    ]
