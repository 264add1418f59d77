"""Regulatory report tables, including colour coding and text cell formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from bankgauge.functions import scales
from bankgauge.functions.formats import NumberFormat, format_count_of_total
from bankgauge.functions.numeric import round_half_even
from bankgauge.functions.scales import STATUS_COLOUR, metric_colour
from bankgauge.operators import forecast
from bankgauge.operators.financials import get_latest_quarter
from bankgauge.operators.scorecard import rank_banks, sector_aggregates
from bankgauge.session import checkpointed

# Sector benchmarks used in the executive summary.
NPA_BENCHMARK_PCT = 3.0
ROE_BENCHMARK_PCT = 10.0
SCORE_BENCHMARK = 70
STRONG_BANKS_BENCHMARK = 3

# Allow for floating-point summation error when checking whether a mean reaches a benchmark.
BENCHMARK_TOLERANCE = 1e-12

# Display format for each report metric.
CELL_FORMATS = {
    "revenue_bn": NumberFormat(2),
    "profit_margin_pct": NumberFormat(1, "%"),
    "npa_ratio_pct": NumberFormat(2, "%"),
    "roe_pct": NumberFormat(1, "%"),
    "capital_ratio_pct": NumberFormat(1, "%"),
    "overall_health_score": NumberFormat(0),
    "minimum_pct": NumberFormat(1, "%"),
    "buffer_pct": NumberFormat(1, "%", always_signed=True),
    "total_loans": NumberFormat(0, thousands=True),
    "total_exposure_mn": NumberFormat(1),
    "avg_loan_size": NumberFormat(0, thousands=True),
    "avg_interest_rate": NumberFormat(2, "%"),
    "npa_count": NumberFormat(0),
    "npa_rate_pct": NumberFormat(2, "%"),
    **{
        f"revenue_{step}": NumberFormat(2)
        for step in range(1, forecast.HORIZON_QUARTERS + 1)
    },
}


def executive_summary(scorecard: DataFrame) -> DataFrame:
    """Compare six sector-wide indicators to benchmarks. Returns no rows if no bank is scored."""
    banks = col("bank_count")
    strong = col("strong_banks")
    stressed = col("stressed_banks")
    npa = col("avg_npa_pct")
    capital = col("avg_capital_pct")
    roe = col("avg_roe_pct")
    score = col("avg_health_score")
    indicators = array(
        _indicator_struct(
            "Average NPA Ratio",
            npa,
            _format_mean(npa, 2, "%"),
            lit(f"< {NPA_BENCHMARK_PCT}%"),
            _benchmark_status(npa, NPA_BENCHMARK_PCT, "Watch", "Healthy"),
        ),
        _indicator_struct(
            "Average Capital Ratio",
            capital,
            _format_mean(capital, 2, "%"),
            lit(f"≥ {scales.CAPITAL_MINIMUM_PCT}%"),
            _benchmark_status(capital, scales.CAPITAL_MINIMUM_PCT, "Adequate", "Below"),
        ),
        _indicator_struct(
            "Average ROE",
            roe,
            _format_mean(roe, 2, "%"),
            lit(f"≥ {ROE_BENCHMARK_PCT}%"),
            _benchmark_status(roe, ROE_BENCHMARK_PCT, "Adequate", "Below"),
        ),
        _indicator_struct(
            "Portfolio Health Score",
            score,
            _format_mean(score, 1, "/100"),
            lit(f"≥ {SCORE_BENCHMARK}"),
            _benchmark_status(score, SCORE_BENCHMARK, "Strong", "Watch"),
        ),
        _indicator_struct(
            "Banks Rated Strong",
            strong,
            format_count_of_total(strong, banks),
            format_count_of_total(lit(f"≥ {STRONG_BANKS_BENCHMARK}"), banks),
            _benchmark_status(strong, STRONG_BANKS_BENCHMARK, "Good", "Monitor"),
        ),
        _indicator_struct(
            "Banks Under Stress",
            stressed,
            format_count_of_total(stressed, banks),
            format_count_of_total(lit(0), banks),
            _benchmark_status(stressed, 1, "Elevated", "Clear"),
        ),
    )
    summary = (
        scorecard.agg(*sector_aggregates()).filter(banks > 0).select(inline(indicators))
    )
    return summary.withColumn("status_colour", STATUS_COLOUR(col("status")))


def _indicator_struct(
    metric: str, value: Column, text: Column, benchmark: Column, status: Column
) -> Column:
    return struct(
        lit(metric).alias("metric"),
        value.cast("double").alias("metric_value"),
        text.alias("value_text"),
        benchmark.alias("benchmark"),
        status.alias("status"),
    )


def _format_mean(mean: Column, decimals: int, suffix: str) -> Column:
    return NumberFormat(decimals, suffix)(round_half_even(mean, decimals))


def _benchmark_status(
    value: Column, benchmark: float, high_label: str, low_label: str
) -> Column:
    return when(value >= benchmark - BENCHMARK_TOLERANCE, high_label).otherwise(
        low_label
    )


def build_observations(scorecard: DataFrame) -> DataFrame:
    """Return one row per finding and bank, with its supporting value, for the report commentary."""
    rating = col("overall_rating")
    score = col("overall_health_score")
    npa = col("npa_ratio_pct")
    capital = col("capital_ratio_pct")
    cost_to_income = col("cost_to_income")
    banks = checkpointed(
        scorecard.select("bank", rating, score, npa, capital, cost_to_income)
    )
    findings = {
        "rated_strong": when(rating == "Strong", score.cast("double")),
        "under_stress": when(rating.isin(*scales.STRESSED_RATINGS), cost_to_income),
        "highest_npa": when(npa == banks.select(F.max(npa)).scalar(), npa),
        "at_capital_floor": when(capital <= scales.CAPITAL_FLOOR_PCT, capital),
    }
    unpivoted = banks.withColumns(findings).unpivot(
        "bank", list(findings), "finding", "figure"
    )
    return unpivoted.filter(col("figure").isNotNull()).select(
        "finding", "bank", "figure"
    )


def institution_table(scorecard: DataFrame) -> DataFrame:
    """Return key metrics for each scored bank, ranked from best to worst."""
    metrics = scorecard.select(
        "bank",
        "revenue_bn",
        "profit_margin_pct",
        "npa_ratio_pct",
        "roe_pct",
        "capital_ratio_pct",
        "npa_health",
        "basel_status",
        "overall_rating",
        "overall_health_score",
    )
    return rank_banks(metrics).withColumns(
        {
            "npa_colour": metric_colour(col("npa_ratio_pct"), "npa"),
            "roe_colour": metric_colour(col("roe_pct"), "roe"),
            "capital_colour": metric_colour(col("capital_ratio_pct"), "capital"),
            "rating_colour": STATUS_COLOUR(col("overall_rating")),
        }
    )


def capital_adequacy(
    scorecard: DataFrame, minimum_pct: float = scales.CAPITAL_MINIMUM_PCT
) -> DataFrame:
    """Compare each bank's capital ratio to the required minimum.

    Ratios below the minimum are still labelled "Meets minimum"; the buffer shows any shortfall.
    """
    ratio = col("capital_ratio_pct")
    buffer = ratio - minimum_pct
    return scorecard.select(
        "bank",
        "capital_ratio_pct",
        lit(float(minimum_pct)).alias("minimum_pct"),
        buffer.alias("buffer_pct"),
        "basel_status",
        scales.CAPITAL_ASSESSMENT(ratio).alias("assessment"),
        metric_colour(ratio, "capital").alias("capital_colour"),
        metric_colour(buffer, "buffer").alias("buffer_colour"),
        STATUS_COLOUR(col("basel_status")).alias("status_colour"),
    )


def asset_quality(
    kpis: DataFrame, loan_kpis: DataFrame, scored_only: bool = True
) -> DataFrame:
    """Join each bank's latest NPA ratio and trend to its loan book metrics.

    With ``scored_only=False``, banks without loans are included with null loan metrics.
    """
    joined = get_latest_quarter(kpis).join(
        loan_kpis, "bank", "inner" if scored_only else "left"
    )
    return joined.select(
        "bank",
        "npa_ratio_pct",
        "npa_health",
        "npa_trend",
        "total_exposure_mn",
        "npa_count",
        "portfolio_health",
        metric_colour(col("npa_ratio_pct"), "npa").alias("npa_colour"),
        STATUS_COLOUR(col("npa_health")).alias("health_colour"),
    )


def revenue_outlook(
    forecasts: DataFrame, horizon: int = forecast.HORIZON_QUARTERS
) -> DataFrame:
    """Pivot revenue forecasts to one row per bank, starting at its first forecast period."""
    step = struct(
        forecast.forecast_quarter_number(), "period", "forecast_value", "confidence"
    )
    bank_forecasts = (
        forecast.filter_by_metric(forecasts, forecast.REVENUE)
        .groupBy("bank")
        .agg(sort_array(collect_list(step)).alias("steps"))
    )
    steps = [get("steps", index) for index in range(horizon)]
    return bank_forecasts.select(
        "bank",
        steps[0]["period"].alias("first_period"),
        *[
            forecast.to_report_precision(step["forecast_value"]).alias(
                f"revenue_{number}"
            )
            for number, step in enumerate(steps, 1)
        ],
        steps[0]["confidence"].alias("confidence"),
        scales.CONFIDENCE_COLOUR(steps[0]["confidence"]).alias("confidence_colour"),
    )


def loan_book_table(loan_kpis: DataFrame) -> DataFrame:
    """Return colour-coded loan metrics for each lender, ordered by bank."""
    with_colours = loan_kpis.withColumns(
        {
            "npa_colour": metric_colour(col("npa_rate_pct"), "npa"),
            "health_colour": STATUS_COLOUR(col("portfolio_health")),
        }
    )
    return with_colours.orderBy("bank")


def to_metric_cells(section: str, table: DataFrame) -> DataFrame:
    """Format the metrics listed in ``CELL_FORMATS`` and unpivot to one row per bank and metric."""
    formatted_cols = {
        name: CELL_FORMATS[name](col(name))
        for name in table.columns
        if name in CELL_FORMATS
    }
    return to_text_cells(
        section, table.withColumns(formatted_cols), "bank", list(formatted_cols)
    )


def to_text_cells(
    section: str, table: DataFrame, id_col: str, fields: list[str]
) -> DataFrame:
    """Unpivot a report table's text columns into rows of section, subject, field name and text."""
    return table.unpivot(id_col, fields, "field_name", "cell_text").select(
        lit(section).alias("section"),
        col(id_col).alias("subject"),
        "field_name",
        "cell_text",
    )
