"""Validate stress scenarios and apply their shocks to prices and financial statements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    every,
    from_json,
    get,
    inline,
    lead,
    lit,
    octet_length,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from bankgauge.functions import returns
from bankgauge.functions.numeric import round_half_even
from bankgauge.functions.windows import bank_daily_window, preceding_frame
from bankgauge.operators.cleaning import (
    STATEMENT_KEY,
    add_statement_kpis,
    clamp_metrics,
    is_complete,
)
from bankgauge.operators.scorecard import rating_ordinal, with_score
from bankgauge.session import get_sort_partition_count

# Shocks are additive for market metrics and multiplicative for statement metrics.
MARKET_METRICS = ("daily_return",)
STATEMENT_METRICS = ("net_income_bn", "npa_ratio_pct")

MAX_SCENARIO_ARRAY_BYTES = 64 * 1024 * 1024


def validate_scenarios(shocks: DataFrame) -> DataFrame:
    """Add each shock's ``finding`` and flag scenarios as accepted if all their shocks are 'ok'.

    Two otherwise valid shocks overlap if they apply to the same scenario, metric and date.
    """
    start = col("start_date")
    end = col("end_date")
    validation_error = (
        when(~is_complete(shocks), "incomplete")
        .when(
            ~col("shocked_metric").isin(*MARKET_METRICS, *STATEMENT_METRICS),
            "unknown_metric",
        )
        .when(end < start, "reversed")
    )
    window = Window.partitionBy("scenario", "shocked_metric", "defect").orderBy(
        start, "shock_id"
    )
    max_prior_end = F.max(end).over(preceding_frame(window))
    overlaps = (max_prior_end >= start) | (lead(start).over(window) <= end)
    finding = coalesce("defect", when(overlaps, "overlap").otherwise("ok"))
    with_errors = shocks.repartition("scenario").withColumn("defect", validation_error)
    validated = with_errors.withColumn("finding", finding)
    is_accepted = every(col("finding") == "ok").over(Window.partitionBy("scenario"))
    return validated.select(
        *shocks.columns, "finding", is_accepted.alias("scenario_accepted")
    )


def expand_by_scenario(
    df: DataFrame,
    date_col: str,
    shocks: DataFrame,
    metrics: Sequence[str],
    largest_bytes: int = MAX_SCENARIO_ARRAY_BYTES,
) -> DataFrame:
    """Replicate each row per scenario that shocks any of ``metrics``. Shocks must not overlap.

    Adds ``scenario`` and, per metric, ``<metric>_shock``: the size of the shock active on the row's
    ``date_col``, or null. The date ranges are sent to every task as a literal, which avoids a
    shuffle and preserves partitioning. Their size is checked before they are collected, raising
    ``ValueError`` if it exceeds ``largest_bytes`` (about 900,000 shocks by default).
    """

    def get_active_shock(metric_shocks: Column) -> Column:
        def is_active(shock: Column) -> Column:
            return col(date_col).between(shock["start_date"], shock["end_date"])

        return get(F.filter(metric_shocks, is_active), 0)["shock_size"]

    def resolve_shocks(scenario: Column) -> Column:
        sizes = [
            get_active_shock(scenario[metric]).alias(f"{metric}_shock")
            for metric in metrics
        ]
        return struct(scenario["scenario"].alias("scenario"), *sizes)

    scenario_array = _build_scenario_array(shocks, metrics, largest_bytes)
    return df.select("*", inline(transform(scenario_array, resolve_shocks)))


def _build_scenario_array(
    shocks: DataFrame, metrics: Sequence[str], largest_bytes: int
) -> Column:
    """Build a literal array of scenarios, each with an array of shocks per metric."""
    metric = col("shocked_metric")
    shock = struct("start_date", "end_date", "shock_size")
    scenarios = (
        shocks.filter(metric.isin(*metrics))
        .groupBy("scenario")
        .agg(
            *[collect_list(when(metric == name, shock)).alias(name) for name in metrics]
        )
    )
    entries = scenarios.select(to_json(struct("*")).alias("entry"))
    if (entries.agg(F.sum(octet_length("entry"))).first()[0] or 0) > largest_bytes:
        raise ValueError(
            f"The scenarios take more than {largest_bytes} bytes; run them in parts"
        )
    scenarios_json = ",".join(row.entry for row in entries.collect())
    return from_json(lit(f"[{scenarios_json}]"), ArrayType(scenarios.schema))


def reprice(
    prices: DataFrame, shocks: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Compute baseline and stressed returns and price paths per scenario, bank and day.

    Both paths start at the bank's first close and compound the quoted returns from there.

    Scenario expansion happens after the last shuffle, where adaptive query execution can't account
    for it, so the partition count is set here. Pass ``estimated_rows`` to skip counting ``prices``.
    """
    market_shocks = shocks.filter(col("shocked_metric").isin(*MARKET_METRICS))
    num_paths = 1 + market_shocks.select("scenario").distinct().count()
    num_rows = prices.count() if estimated_rows is None else estimated_rows
    by_bank = prices.repartition(
        get_sort_partition_count(prices.sparkSession, num_rows * num_paths), "bank"
    )
    close = col("close_price")
    base_return = col("base_return")
    quotes = by_bank.withColumn("base_return", coalesce("daily_return", lit(0.0)))
    baseline = quotes.select(
        "bank",
        "trade_date",
        "year",
        close,
        base_return,
        returns.price_path(close, base_return, bank_daily_window()).alias("base_price"),
    )
    # Ordering by year is redundant, but lets yearly windows reuse this sort.
    scenario_window = bank_daily_window("scenario").orderBy("year", "trade_date")
    path = returns.price_path(close, col("stressed_return"), scenario_window)
    return (
        expand_by_scenario(baseline, "trade_date", shocks, MARKET_METRICS)
        .withColumn(
            "stressed_return", base_return + coalesce("daily_return_shock", lit(0.0))
        )
        .withColumn("stressed_price", path)
        .drop("close_price", "daily_return_shock")
    )


def stressed_performance(repriced: DataFrame) -> DataFrame:
    """Compute baseline and stressed return and max drawdown per scenario, bank and year.

    Expects the output of ``reprice``.
    """
    cases = ("base", "stressed")
    window = bank_daily_window("scenario", "year")
    with_peaks = repriced.withColumns(
        {
            f"{case}_peak": returns.running_peak(col(f"{case}_price"), window)
            for case in cases
        }
    )

    def annual_return(case: str) -> Column:
        compounded = returns.compound_return_pct(col(f"{case}_return"))
        return round_half_even(compounded, 2).alias(f"{case}_return_pct")

    def max_drawdown(case: str) -> Column:
        drawdown = returns.drawdown_pct(col(f"{case}_price"), col(f"{case}_peak"))
        return round_half_even(F.min(drawdown), 2).alias(f"{case}_drawdown_pct")

    return with_peaks.groupBy("scenario", "bank", "year").agg(
        *map(annual_return, cases), *map(max_drawdown, cases)
    )


def apply_statement_shocks(financials: DataFrame, shocks: DataFrame) -> DataFrame:
    """Shock each statement per scenario, add ``is_shocked``, clamp metrics and recompute KPIs."""
    factors = {metric: col(f"{metric}_shock") for metric in STATEMENT_METRICS}
    scaled = {
        metric: coalesce(round_half_even(col(metric) * factor, 3), col(metric))
        for metric, factor in factors.items()
    }
    shocked = expand_by_scenario(
        financials, "report_date", shocks, STATEMENT_METRICS
    ).withColumns({**scaled, "is_shocked": coalesce(*factors.values()).isNotNull()})
    return add_statement_kpis(clamp_metrics(shocked))


def stressed_financials(financials: DataFrame, shocks: DataFrame) -> DataFrame:
    """Select revenue and the metrics that shocks can affect from ``apply_statement_shocks``."""
    return apply_statement_shocks(financials, shocks).select(
        "scenario",
        *STATEMENT_KEY,
        "is_shocked",
        "revenue_bn",
        *STATEMENT_METRICS,
        "profit_margin_pct",
        "npa_health",
    )


def stressed_scorecard(
    latest_df: DataFrame, loan_kpis: DataFrame, shocks: DataFrame
) -> DataFrame:
    """Rate each lender's latest statement as filed and under each scenario."""
    scored = (
        with_score(latest_df)
        .withColumnsRenamed(
            {"overall_health_score": "base_score", "overall_rating": "base_rating"}
        )
        .join(loan_kpis.select("bank", "total_exposure_mn"), "bank")
    )
    notches_down = rating_ordinal(col("overall_rating")) - rating_ordinal(
        col("base_rating")
    )
    rating_move = (
        when(notches_down > 0, "down").when(notches_down < 0, "up").otherwise("same")
    )
    return with_score(apply_statement_shocks(scored, shocks)).select(
        "scenario",
        "bank",
        "base_score",
        "base_rating",
        col("overall_health_score").alias("stressed_score"),
        col("overall_rating").alias("stressed_rating"),
        rating_move.alias("rating_move"),
        "total_exposure_mn",
    )
