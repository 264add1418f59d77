"""Datasets for the management dashboard.

The loan charts scan the loan book once, pre-aggregate it at the finest grain they need, and derive
all coarser aggregates from that result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    first,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from bankgauge.functions.numeric import sum_columns, all_of, percent
from bankgauge.functions.periods import period_label
from bankgauge.operators.cleaning import STATEMENT_KEY
from bankgauge.operators.credit import exposure_mn, aggregate_loans, npa_rate_pct
from bankgauge.operators.forecast import REVENUE, filter_by_metric
from bankgauge.session import checkpointed

LOAN_BREAKDOWNS = ("loan_type", "loan_region", "loan_status")
DRILL_LEVELS = ("bank", "loan_type", "loan_region")

Selections = Mapping[str, Sequence[str]]


def rating_mix(scorecard: DataFrame) -> DataFrame:
    """Return the count and percentage of banks for each rating."""
    counts = scorecard.groupBy("overall_rating").agg(count("*").alias("bank_count"))
    # Collecting into a single row is safe because there are only four ratings.
    collected = counts.agg(
        collect_list(struct("*")).alias("ratings"),
        F.sum("bank_count").alias("all_banks"),
    )
    counts_with_total = collected.select(inline("ratings"), "all_banks")
    return counts_with_total.select(
        *counts.columns, percent(col("bank_count"), col("all_banks")).alias("share_pct")
    )


def performance_trend(financials: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union each bank's quarterly revenue, margin and cost ratio with its revenue forecast."""
    reported = financials.select(
        *STATEMENT_KEY,
        period_label().alias("period"),
        lit(False).alias("is_forecast"),
        "revenue_bn",
        "profit_margin_pct",
        "cost_to_income",
    )
    projected = filter_by_metric(forecasts, REVENUE).select(
        "bank",
        col("forecast_year").alias("year"),
        col("forecast_quarter").alias("quarter"),
        "period",
        lit(True).alias("is_forecast"),
        col("forecast_value").alias("revenue_bn"),
        "lower_bound",
        "upper_bound",
    )
    return reported.unionByName(projected, allowMissingColumns=True)


def npa_history(kpis: DataFrame) -> DataFrame:
    """Return each bank's quarterly NPA ratio, with its peak and the first period to reach it."""
    peak_window = Window.partitionBy("bank").orderBy(
        desc("npa_ratio_pct"), "year", "quarter"
    )
    history = kpis.withColumn("period", period_label()).select(
        "bank",
        "period",
        "npa_ratio_pct",
        "npa_health",
        "npa_trend",
        first("npa_ratio_pct").over(peak_window).alias("peak_npa_pct"),
        first("period").over(peak_window).alias("peak_period"),
    )
    return history.withColumn("is_peak", col("period") == col("peak_period"))


def loan_mix(
    loans: DataFrame, breakdowns: Sequence[str] = LOAN_BREAKDOWNS
) -> DataFrame:
    """Aggregate all loans by each breakdown column, with each segment's share of total exposure."""
    segments = checkpointed(
        _aggregate_charts(aggregate_loans(loans, *breakdowns), breakdowns, {})
    )
    first_breakdown = segments.filter(col("chart") == breakdowns[0])
    grand_total = first_breakdown.select(F.sum("total_amount")).scalar()
    return segments.select(
        col("chart").alias("breakdown"),
        "segment",
        "loan_count",
        exposure_mn().alias("exposure_mn"),
        percent(col("total_amount"), grand_total).alias("exposure_share_pct"),
        npa_rate_pct().alias("npa_rate_pct"),
    )


def cross_filter(
    loans: DataFrame,
    banks: DataFrame,
    selections: Selections,
    charts: Sequence[str] = LOAN_BREAKDOWNS,
) -> DataFrame:
    """Build loan charts for ``banks``, filtering each chart by every selection except its own.

    The bank filter is joined after aggregation, so a very large bank can't skew the join.
    """
    group_columns = dict.fromkeys(["bank", *charts, *selections])
    filtered_totals = aggregate_loans(loans, *group_columns).join(
        banks, "bank", "left_semi"
    )
    return _aggregate_charts(filtered_totals, charts, selections).select(
        "chart",
        "segment",
        "loan_count",
        exposure_mn().alias("exposure_mn"),
        npa_rate_pct().alias("npa_rate_pct"),
    )


def drill_down(
    loans: DataFrame,
    levels: Sequence[str] = DRILL_LEVELS,
    selections: Selections | None = None,
) -> DataFrame:
    """Roll up the selected loans by ``levels``, with each subtotal's share of its parent.

    ``drill_depth`` is the number of grouped levels; it distinguishes subtotals from null values.
    """
    leaves = aggregate_loans(
        loans.filter(_selection_predicate(selections or {})), *levels
    )
    grouped_levels = len(levels) - sum_columns(
        grouping(level).cast("int") for level in levels
    )
    nodes = checkpointed(
        leaves.rollup(*levels).agg(
            grouped_levels.alias("drill_depth"), *_subtotal_aggregates()
        )
    )
    depth = col("drill_depth")

    def get_path_prefix(length: Column) -> Column:
        return F.slice(
            array(*[col(level).cast("string") for level in levels]), 1, length
        )

    # All depth-1 nodes share one parent, so use a scalar subquery to avoid a skewed join key.
    grand_total = nodes.filter(depth == 0).select("total_amount").scalar()
    upper = nodes.filter(depth <= 1).withColumn(
        "parent_amount", when(depth == 1, grand_total)
    )
    parents = nodes.filter(depth.between(1, len(levels) - 1)).select(
        get_path_prefix(depth).alias("parent"),
        col("total_amount").alias("parent_amount"),
    )
    lower = (
        nodes.filter(depth > 1)
        .withColumn("parent", get_path_prefix(depth - 1))
        .join(parents, "parent")
    )
    return upper.unionByName(lower.drop("parent")).select(
        "drill_depth",
        *levels,
        "loan_count",
        exposure_mn().alias("exposure_mn"),
        "npa_count",
        npa_rate_pct().alias("npa_rate_pct"),
        percent(col("total_amount"), col("parent_amount")).alias("parent_share_pct"),
    )


def _aggregate_charts(
    totals: DataFrame, charts: Sequence[str], selections: Selections
) -> DataFrame:
    """Sum ``totals`` by each chart's column, filtered by the selections on all other columns."""

    def build_chart_entry(chart: str) -> Column:
        other_selections = {
            column: values for column, values in selections.items() if column != chart
        }
        return struct(
            lit(chart).alias("chart"),
            col(chart).cast("string").alias("segment"),
            _selection_predicate(other_selections).alias("is_shown"),
        )

    entries = totals.select("*", inline(array(*map(build_chart_entry, charts))))
    return (
        entries.filter("is_shown")
        .groupBy("chart", "segment")
        .agg(*_subtotal_aggregates())
    )


def _selection_predicate(selections: Selections) -> Column:
    return all_of(
        [lit(True), *(col(name).isin(*values) for name, values in selections.items())]
    )


def _subtotal_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("loan_count", "npa_count", "total_amount")
    ]
