"""Bank health scores and ratings: current scorecard, score history and watchlist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lag,
    max_by,
    row_number,
    when,
)

from bankgauge.functions import scales
from bankgauge.functions.numeric import sum_columns, percent, stable_mean, stable_sum
from bankgauge.functions.periods import period_label, quarter_number
from bankgauge.functions.windows import bank_quarterly_window
from bankgauge.operators.cleaning import STATEMENT_KEY
from bankgauge.operators.forecast import (
    NPA_RATIO,
    forecast_quarter_number,
    filter_by_metric,
)
from bankgauge.operators.ordering import with_row_number
from bankgauge.operators.versions import last_non_null

SCORE_INPUTS = ("profit_margin_pct", "npa_ratio_pct", "capital_ratio_pct", "roe_pct")
POINT_COLUMNS = ("profit_points", "npa_points", "capital_points", "roe_points")
SCORE_COLUMNS = ("overall_health_score", "overall_rating")
LOAN_BOOK_COLUMNS = ("npa_rate_pct", "portfolio_health", "total_exposure_mn")
RATIO_COLUMNS = ("cost_to_income", "npa_ratio_pct", "roe_pct", "capital_ratio_pct")


def with_score(statements: DataFrame) -> DataFrame:
    """Add component points, a health score and a rating based on each row's ``SCORE_INPUTS``."""
    return (
        statements.withColumns(scales.health_score_components(*map(col, SCORE_INPUTS)))
        .withColumn("overall_health_score", sum_columns(map(col, POINT_COLUMNS)))
        .withColumn(
            "overall_rating", scales.OVERALL_RATING(col("overall_health_score"))
        )
    )


def rating_ordinal(rating: Column) -> Column:
    """Map a rating to its ordinal, from 1 (best) to 4 (worst)."""
    return scales.grade_rank(scales.OVERALL_RATING, rating)


def bank_scorecard(financials: DataFrame, loan_kpis: DataFrame) -> DataFrame:
    """Score each bank's latest statement and join its loan KPIs, which don't affect the score.

    Only banks with both statements and loans are included. If the latest quarter has no revenue,
    the last non-null margin is reported, but the score still treats that quarter as poor.
    """
    quarter = quarter_number()
    metric_columns = (
        "revenue_bn",
        "net_income_bn",
        "profit_margin_pct",
        *RATIO_COLUMNS,
    )
    latest_statements = financials.groupBy("bank").agg(
        *[max_by(name, quarter).alias(name) for name in metric_columns],
        last_non_null(col("profit_margin_pct"), quarter).alias("last_known_margin"),
    )
    return (
        with_score(latest_statements)
        .join(loan_kpis, "bank")
        .select(
            "bank",
            "revenue_bn",
            "net_income_bn",
            col("last_known_margin").alias("profit_margin_pct"),
            *RATIO_COLUMNS,
            scales.NPA_HEALTH(col("npa_ratio_pct")).alias("npa_health"),
            scales.BASEL_STATUS(col("capital_ratio_pct")).alias("basel_status"),
            scales.PROFITABILITY(col("profit_margin_pct")).alias(
                "profitability_rating"
            ),
            *LOAN_BOOK_COLUMNS,
            *SCORE_COLUMNS,
        )
    )


def ranking_order() -> list[Column]:
    """Return the ranking sort order: score descending, with ties broken by bank name."""
    return [desc("overall_health_score"), asc("bank")]


def rank_banks(scored: DataFrame) -> DataFrame:
    """Prepend a ``league_position`` column, numbered according to ``ranking_order``."""
    return with_row_number(scored, ranking_order(), "league_position")


def executive_digest(scorecard: DataFrame) -> DataFrame:
    """Return the bank ranking with only the headline metrics."""
    metric_columns = ("revenue_bn", "profit_margin_pct", "npa_ratio_pct", "roe_pct")
    return rank_banks(scorecard.select("bank", *metric_columns, *SCORE_COLUMNS))


def scorecard_history(financials: DataFrame) -> DataFrame:
    """Return each bank's score, score change and rank for every quarter.

    Ranks are derived from bank counts per quarter and score, which avoids sorting all banks in a
    quarter. That aggregate has fewer than 100 rows per quarter regardless of the number of banks.
    """
    score = col("overall_health_score")
    rank_keys = ["year", "quarter", "overall_health_score"]
    scored = with_score(financials).select(
        *STATEMENT_KEY, *POINT_COLUMNS, *SCORE_COLUMNS
    )
    rank_window = Window.partitionBy("year", "quarter").orderBy(score.desc())
    higher_score_count = F.sum("count").over(rank_window) - col("count")
    ranks = scored.groupBy(*rank_keys).count()
    ranks = ranks.select(
        *rank_keys, (higher_score_count + 1).cast("int").alias("quarter_rank")
    )
    return scored.join(broadcast(ranks), rank_keys).select(
        *scored.columns,
        (score - lag(score).over(bank_quarterly_window())).alias("score_change"),
        "quarter_rank",
    )


def sector_aggregates() -> list[Column]:
    """Return sector-wide aggregate expressions for scored banks. Means are unweighted."""
    rating = col("overall_rating")
    return [
        count("*").alias("bank_count"),
        stable_sum(col("revenue_bn")).alias("total_revenue_bn"),
        stable_mean(col("npa_ratio_pct")).alias("avg_npa_pct"),
        stable_mean(col("capital_ratio_pct")).alias("avg_capital_pct"),
        stable_mean(col("roe_pct")).alias("avg_roe_pct"),
        avg("overall_health_score").alias("avg_health_score"),
        count_if(rating == "Strong").alias("strong_banks"),
        count_if(rating.isin(*scales.STRESSED_RATINGS)).alias("stressed_banks"),
    ]


def sector_trend(financials: DataFrame) -> DataFrame:
    """Compute ``sector_aggregates`` per quarter, over the banks that reported for that quarter."""
    return with_score(financials).groupBy("year", "quarter").agg(*sector_aggregates())


def rating_migration(financials: DataFrame) -> DataFrame:
    """Count quarter-to-quarter rating transitions per year, excluding any that span a gap."""
    quarter = quarter_number()
    transitions = with_score(financials).select(
        "year",
        lag("overall_rating").over(bank_quarterly_window()).alias("from_rating"),
        col("overall_rating").alias("to_rating"),
        (quarter - lag(quarter).over(bank_quarterly_window())).alias("quarters_apart"),
    )
    counts = (
        transitions.filter(col("quarters_apart") == 1)
        .groupBy("year", "from_rating", "to_rating")
        .agg(count("*").alias("move_count"))
    )
    from_rating_total = F.sum("move_count").over(
        Window.partitionBy("year", "from_rating")
    )
    return counts.withColumn("share_pct", percent(col("move_count"), from_rating_total))


def build_watchlist(
    kpis: DataFrame, forecasts: DataFrame, worsening_quarters: int = 2
) -> DataFrame:
    """Return banks with a rising NPA ratio, current or forecast NPA stress, or low capital."""
    position = col("position")
    last_non_worsening = F.max(
        when(col("npa_trend") != "Worsening", position).otherwise(0)
    )
    latest_kpis = (
        kpis.withColumn("position", row_number().over(bank_quarterly_window()))
        .groupBy("bank")
        .agg(
            period_label(F.max(quarter_number())).alias("period"),
            max_by("npa_ratio_pct", position).alias("npa_ratio_pct"),
            max_by("capital_ratio_pct", position).alias("capital_ratio_pct"),
            (F.max(position) - last_non_worsening).alias("worsening_streak"),
        )
    )
    final_forecast = max_by("forecast_value", forecast_quarter_number()).alias(
        "forecast_npa_pct"
    )
    npa_forecasts = (
        filter_by_metric(forecasts, NPA_RATIO).groupBy("bank").agg(final_forecast)
    )
    flags = {
        "npa_rising": col("worsening_streak") >= worsening_quarters,
        "npa_stressed": scales.NPA_HEALTH(col("npa_ratio_pct")) == "Stressed",
        "forecast_stressed": scales.NPA_HEALTH(col("forecast_npa_pct")) == "Stressed",
        "capital_short": col("capital_ratio_pct") < scales.CAPITAL_MINIMUM_PCT,
    }
    flagged = latest_kpis.join(npa_forecasts, "bank").withColumns(flags)
    return flagged.filter(array_contains(array(*flags), True))
