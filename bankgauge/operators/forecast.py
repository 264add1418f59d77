"""Quadratic trend forecasts for all banks and metrics in one query plan, and their evaluation.

Each bank's statements are indexed t = 0 to n-1, ignoring gaps between them. All later steps reuse
the partitioning by bank, so there is a single shuffle.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    lead,
    lit,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from bankgauge.functions import scales
from bankgauge.functions.numeric import percent, round_half_even, zero_if_tiny
from bankgauge.functions.periods import (
    period_label,
    quarter_number,
    quarter_of,
    year_of,
)
from bankgauge.functions.trend import (
    COEFFICIENTS,
    moments,
    evaluate_trend,
    with_coefficients,
)
from bankgauge.functions.windows import bank_quarterly_window, cumulative_frame


@dataclass(frozen=True)
class Metric:
    """A metric to forecast, with its published name, label and source statement column."""

    name: str
    label: str
    column: str


REVENUE = Metric("Revenue_Bn", "Revenue", "revenue_bn")
NPA_RATIO = Metric("NPA_Ratio_Pct", "NPA Ratio", "npa_ratio_pct")
METRICS = (REVENUE, NPA_RATIO)

HORIZON_QUARTERS = 4

# The published method evaluates the trend one step beyond the forecast quarter.
PUBLISHED_STEP_OFFSET = 1

# Bands widen by this fraction of the value per quarter. They are not confidence intervals.
BAND_PER_QUARTER = 0.03

# Coefficients, backtest errors and relative residuals below these values are floating-point noise.
COEFFICIENT_TOLERANCE = 1e-10
BACKTEST_TOLERANCE = 1e-9
RESIDUAL_TOLERANCE = 1e-13


def build_metric_series(
    financials: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Unpivot to one row per bank, metric and quarter, with time index ``t`` and ``actual``."""
    indexed = financials.withColumn("t", row_number().over(bank_quarterly_window()) - 1)
    metric_structs = [
        struct(lit(metric.name).alias("metric"), col(metric.column).alias("actual"))
        for metric in metrics
    ]
    # Unlike unpivot, inline preserves the partitioning by bank.
    return indexed.select(
        "bank",
        "t",
        quarter_number().alias("quarter_number"),
        inline(array(*metric_structs)),
    )


def fit_trends(series: DataFrame) -> DataFrame:
    """Fit each bank and metric; return ``quarters``, last quarter, coefficients, in-sample MAPE."""
    actual = col("actual")
    series_window = Window.partitionBy("bank", "metric")
    sums = moments(col("t"), actual, lambda term: F.sum(term).over(series_window))
    fitted = with_coefficients(
        series.withColumns({**sums, "size": F.max(F.abs(actual)).over(series_window)})
    )
    # Zero out tiny residuals: a zero actual is replaced by machine epsilon, which amplifies noise.
    residual = zero_if_tiny(
        F.abs(actual - evaluate_trend(col("t"))), col("size") * RESIDUAL_TOLERANCE
    )
    mape = avg(residual / greatest(F.abs(actual), lit(sys.float_info.epsilon))) * 100.0
    return fitted.groupBy("bank", "metric").agg(
        count("*").alias("quarters"),
        F.max("quarter_number").alias("last_quarter_number"),
        *[F.max(name).alias(name) for name in COEFFICIENTS],
        when(count("*") > len(COEFFICIENTS), mape).otherwise(0.0).alias("mape_pct"),
    )


def trend_coefficients(
    financials: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return the fitted coefficients for downstream use, with the next quarter's prediction."""
    trends = fit_trends(build_metric_series(financials, metrics)).drop(
        "last_quarter_number"
    )
    projected = trends.withColumn("next_value", evaluate_trend(col("quarters")))
    float_columns = (*COEFFICIENTS, "mape_pct", "next_value")
    return projected.withColumns(
        {name: zero_if_tiny(col(name), COEFFICIENT_TOLERANCE) for name in float_columns}
    )


def forecast(
    financials: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    horizon: int = HORIZON_QUARTERS,
    skip: int = PUBLISHED_STEP_OFFSET,
) -> DataFrame:
    """Forecast ``horizon`` quarters past each bank's last statement, with bands and confidence.

    Pass ``skip=0`` to evaluate the trend at the forecast quarter itself. The value and its lower
    bound are floored at zero; the upper bound is not.
    """
    step = col("step")
    value = col("value")
    mape = col("mape_pct")
    projected = (
        fit_trends(build_metric_series(financials, metrics))
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .withColumn("value", evaluate_trend(col("quarters") - 1 + skip + step))
    )
    target_quarter = col("last_quarter_number") + step
    band = F.abs(value) * BAND_PER_QUARTER * step
    labels = create_map(
        *[lit(text) for metric in metrics for text in (metric.name, metric.label)]
    )
    return projected.select(
        "bank",
        "metric",
        labels[col("metric")].alias("metric_label"),
        year_of(target_quarter).alias("forecast_year"),
        quarter_of(target_quarter).alias("forecast_quarter"),
        period_label(target_quarter).alias("period"),
        round_half_even(_floor_at_zero(value), 3).alias("forecast_value"),
        round_half_even(_floor_at_zero(value - band), 3).alias("lower_bound"),
        round_half_even(value + band, 3).alias("upper_bound"),
        round_half_even(mape, 2).alias("model_mape_pct"),
        scales.CONFIDENCE(mape).alias("confidence"),
    )


def backtest(
    financials: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    horizon: int = HORIZON_QUARTERS,
    min_train_size: int = 8,
) -> DataFrame:
    """Run an expanding-window backtest and return the MAPE per bank, metric and horizon.

    Compares the published method, the same trend without the step offset, and a naive last-value
    baseline. Each origin is fitted from running sums, so the cost is linear in the series length.
    """
    series_window = Window.partitionBy("bank", "metric").orderBy("t")
    sums = moments(
        col("t"),
        col("actual"),
        lambda term: F.sum(term).over(cumulative_frame(series_window)),
    )
    quarter = col("quarter_number")
    outcomes = [
        struct(
            (lead(quarter, offset).over(series_window) - quarter).alias("horizon"),
            lead("actual", offset).over(series_window).alias("outcome"),
        )
        for offset in range(1, horizon + 1)
    ]
    origins = build_metric_series(financials, metrics).withColumns(
        {**sums, "later": array(*outcomes)}
    )
    outcome = col("outcome")
    cases = (
        with_coefficients(origins.filter(col("points") >= min_train_size))
        .select("*", inline("later"))
        .filter((col("horizon") <= horizon) & (outcome != 0))
    )

    def compute_mape(predicted: Column) -> Column:
        mape = avg(F.abs(_floor_at_zero(predicted) - outcome) / F.abs(outcome)) * 100.0
        return zero_if_tiny(mape, BACKTEST_TOLERANCE)

    target_step = col("t") + col("horizon")
    return cases.groupBy("bank", "metric", "horizon").agg(
        count("*").alias("case_count"),
        compute_mape(evaluate_trend(target_step + PUBLISHED_STEP_OFFSET)).alias(
            "published_mape_pct"
        ),
        compute_mape(evaluate_trend(target_step)).alias("aligned_mape_pct"),
        compute_mape(col("actual")).alias("naive_mape_pct"),
    )


def evaluate_forecasts(
    forecasts: DataFrame,
    actual_financials: DataFrame,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Compare forecasts with subsequent actuals, per metric, period and confidence label.

    Reports MAPE, to validate the confidence labels, and band coverage. Zero actuals are excluded
    from the MAPE.
    """
    actual = col("actual")
    actuals = build_metric_series(actual_financials, metrics).select(
        "bank", "metric", period_label(col("quarter_number")).alias("period"), actual
    )
    abs_pct_error = percent(F.abs(col("forecast_value") - actual), F.abs(actual))
    is_in_band = actual.between(col("lower_bound"), col("upper_bound"))
    return (
        forecasts.join(actuals, ["bank", "metric", "period"])
        .groupBy("metric", "period", "confidence")
        .agg(
            count("*").alias("bank_count"),
            avg(abs_pct_error).alias("mape_pct"),
            percent(count_if(is_in_band), count("*")).alias("in_band_pct"),
        )
    )


def filter_by_metric(forecasts: DataFrame, metric: Metric) -> DataFrame:
    """Return the forecasts for ``metric``."""
    return forecasts.filter(col("metric") == metric.name)


def forecast_quarter_number() -> Column:
    return quarter_number(col("forecast_year"), col("forecast_quarter"))


def to_report_precision(value: Column) -> Column:
    """Round a stored forecast to the report's two decimal places using double arithmetic."""
    return rint(value * 100.0) / 100.0


def get_top_banks_by_revenue(latest_statements: DataFrame, n: int) -> list[str]:
    """Return the names of the top ``n`` banks by revenue in ``latest_statements``."""
    top_banks = latest_statements.orderBy(desc("revenue_bn"), "bank").limit(n)
    return [row.bank for row in top_banks.select("bank").collect()]


def pivot_forecasts_by_bank(
    forecasts: DataFrame, banks: dict[str, str | None]
) -> DataFrame:
    """Pivot forecasts to one row per metric and period, with one column per entry in ``banks``.

    ``banks`` maps column names to bank names, which are unsuitable as column names themselves.
    Columns mapped to ``None`` are null.
    """
    bank = col("bank")
    filtered = forecasts.filter(
        bank.isin([name for name in banks.values() if name is not None])
    )

    def build_bank_column(column: str, bank_name: str | None) -> Column:
        value = F.max(when(bank == lit(bank_name), col("forecast_value")))
        return value.alias(column, metadata={"comment": bank_name or ""})

    return filtered.groupBy("metric", "period").agg(
        *[build_bank_column(*entry) for entry in banks.items()]
    )


def forecast_by_bank(
    forecasts: DataFrame, periods: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per bank and metric, with a column such as ``forecast_2025_q1`` per period.

    ``periods`` defaults to all forecast periods; as calendar quarters, they have low cardinality.
    """
    if periods is None:
        (periods,) = forecasts.agg(sort_array(collect_set("period"))).first()
    pivoted = (
        forecasts.groupBy("bank", "metric", "confidence")
        .pivot("period", list(periods))
        .agg(F.max(to_report_precision(col("forecast_value"))))
    )
    period_columns = [
        col(period).alias(f"forecast_{period.lower().replace('-', '_')}")
        for period in periods
    ]
    return pivoted.select("bank", "metric", *period_columns, "confidence")


def _floor_at_zero(value: Column) -> Column:
    return greatest(value, lit(0.0))
