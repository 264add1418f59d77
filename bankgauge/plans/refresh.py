"""Incremental refresh after a full run: merge delivered CSV files and rebuild downstream tables.

All refreshed tables are published atomically, together with the log of merged lines. Readers never
see a partial refresh, an interrupted refresh is safe to rerun, and no line is merged twice.
Incoming records take precedence over all existing records.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    row_number,
    xxhash64,
)

from bankgauge.operators import cleaning, forecast, indicators
from bankgauge.operators.cleaning import QUOTE_KEY, QUOTE_ORDER, STATEMENT_KEY
from bankgauge.operators.joins import broadcast_or_salted_join, union_by_name
from bankgauge.plans import deliveries, forecasting, kpis, loading
from bankgauge.plans.full_run import STAGE_TABLES, PipelineRun
from bankgauge.session import checkpointed, run_concurrently
from bankgauge.sources import csv_lines
from bankgauge.sources.inputs import read_input
from bankgauge.sources.warehouse import Warehouse

MERGED_LINES_TABLE = "merged_lines"
PREVIOUS_SCORES_TABLE = "scores_before_delivery"


def delivery_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered CSV lines into the stored tables and return each bank's refreshed metrics.

    If any table is missing, the tables are first built from the raw feeds. The merge overwrites
    that build's CSV exports, so they are deferred and written only if nothing is merged.
    """
    warehouse = Warehouse(spark, output_dir)
    stages = list(filter(STAGE_TABLES.get, STAGE_TABLES))
    deferred_exports = []
    try:
        if not all(
            warehouse.has_table(name)
            for stage in stages
            for name in STAGE_TABLES[stage]
        ):
            with warehouse.postponing_exports(deferred_exports):
                PipelineRun(data_dir, warehouse).run_stages(stages)
        merge_lines(read_input(spark, data_dir, "csv_lines"), warehouse)
    finally:
        if deferred_exports and not _is_built_from_refresh(warehouse):
            run_concurrently(spark, *deferred_exports)
    return bank_overview(warehouse)


def merge_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Merge unprocessed lines into the stored tables and quarantine malformed ones."""
    # Line IDs restart with each import, so line_id alone is not a unique key.
    hashed = lines.withColumn(
        "line_hash", xxhash64("feed", "file_name", "line_no", "line_text")
    )
    keys = hashed.select("line_id", "line_hash")
    merged_keys = (
        warehouse.table(MERGED_LINES_TABLE)
        if _is_built_from_refresh(warehouse)
        else keys.limit(0)
    )
    new_lines = checkpointed(hashed.join(merged_keys, keys.columns, "left_anti"))
    if new_lines.isEmpty():
        return

    def merge_feed(feed: csv_lines.Feed) -> None:
        records = deliveries.ingest(new_lines.select(lines.columns), feed, warehouse)
        MERGE_FUNCTIONS[feed.name](csv_lines.to_raw_schema(records, feed), warehouse)

    with warehouse.together():
        run_concurrently(
            warehouse.spark,
            *[partial(merge_feed, feed) for feed in csv_lines.FEEDS],
            partial(
                warehouse.replace,
                MERGED_LINES_TABLE,
                merged_keys.union(new_lines.select(keys.columns)),
            ),
            partial(warehouse.replace, PREVIOUS_SCORES_TABLE, _read_scores(warehouse)),
        )
        statements = warehouse.table("quarterly_financials")
        run_concurrently(
            warehouse.spark,
            partial(kpis.store_kpi_tables, warehouse),
            partial(forecasting.store_forecasts, statements, warehouse),
        )


def bank_overview(warehouse: Warehouse) -> DataFrame:
    """Return row counts, key metrics, and previous and current scores per bank in a base table."""
    prices = warehouse.table("stock_prices").groupBy("bank")
    statements = warehouse.table("quarterly_financials").groupBy("bank")
    revenue = forecast.filter_by_metric(warehouse.table("forecasts"), forecast.REVENUE)
    forecast_quarter = forecast.forecast_quarter_number()
    previous_scores = (
        warehouse.table(PREVIOUS_SCORES_TABLE)
        if _is_built_from_refresh(warehouse)
        else _read_scores(warehouse)
    )
    metric_dfs = [
        prices.agg(
            count("*").alias("price_days"),
            max_by("ma_200", "trade_date").alias("ma_200"),
        ),
        statements.agg(count("*").alias("financial_quarters")),
        warehouse.table("kpi_loan_summary").select(
            "bank", col("total_loans").alias("loan_count"), "npa_rate_pct"
        ),
        previous_scores.toDF("bank", "score_before"),
        _read_scores(warehouse).toDF("bank", "score_after"),
        revenue.groupBy("bank").agg(
            min_by("period", forecast_quarter).alias("forecast_period"),
            min_by("forecast_value", forecast_quarter).alias("forecast_revenue_bn"),
        ),
    ]
    combined = union_by_name(metric_dfs)
    count_columns = ("price_days", "financial_quarters", "loan_count")
    return combined.groupBy("bank").agg(
        *[coalesce(F.max(name), lit(0)).alias(name) for name in count_columns],
        *[
            F.max(name).alias(name)
            for name in combined.drop("bank", *count_columns).columns
        ],
    )


def _is_built_from_refresh(warehouse: Warehouse) -> bool:
    """Return whether the base tables come from a refresh rather than directly from raw feeds."""
    return warehouse.has_table(MERGED_LINES_TABLE) and (
        warehouse.release_of(MERGED_LINES_TABLE)
        == warehouse.release_of("loan_portfolio")
    )


def _read_scores(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("bank_scorecard").select("bank", "overall_health_score")


def _upsert(
    existing: DataFrame, incoming: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` on ``keys`` and return the result partitioned by bank.

    Each input must have at most one row per key.
    """
    combined = union_by_name(
        [incoming.withColumn("_is_newer", lit(True)), existing]
    ).repartition("bank")
    dedup_window = Window.partitionBy(*keys).orderBy(desc("_is_newer"))
    ranked = combined.withColumn("_age", row_number().over(dedup_window))
    return ranked.filter(col("_age") == 1).drop("_age", "_is_newer")


def _merge_prices(raw_prices: DataFrame, warehouse: Warehouse) -> None:
    """Merge incoming quotes into the price history, recomputing only the affected windows.

    Rows before a bank's first affected window are carried over without a shuffle.
    """
    existing = warehouse.read(warehouse.path("price_history"))
    lookback_starts = indicators.find_lookback_starts(
        existing, raw_prices, indicators.MAX_WINDOW_ROWS
    )
    joined = broadcast_or_salted_join(
        existing, lookback_starts, ["bank"], "trade_date", "left"
    )
    window_input = joined.filter(col("trade_date") >= col("lead_in_start"))
    may_change = coalesce(col("trade_date") >= col("first_changed"), lit(False))
    candidates, unchanged = (
        joined.filter(cond).select(existing.columns)
        for cond in (may_change, ~may_change)
    )

    quotes = cleaning.latest_quotes(raw_prices).drop(*QUOTE_ORDER)
    incoming = quotes.withColumn("is_changed", lit(True))
    merged = _upsert(window_input.select(quotes.columns), incoming, QUOTE_KEY)
    recompute_input = indicators.around_changes(merged, indicators.MAX_WINDOW_ROWS)
    refreshed = (
        indicators.with_indicators(recompute_input)
        .filter("is_stale")
        .select(existing.columns)
    )
    history = union_by_name([unchanged, _upsert(candidates, refreshed, QUOTE_KEY)])
    loading.publish_prices(warehouse.write(history, "price_history"), warehouse)


def _merge_financials(raw_financials: DataFrame, warehouse: Warehouse) -> None:
    existing = warehouse.table("quarterly_financials")
    merged = _upsert(existing, cleaning.clean_financials(raw_financials), STATEMENT_KEY)
    warehouse.replace("quarterly_financials", merged, csv_copy=True)


def _merge_loans(raw_loans: DataFrame, warehouse: Warehouse) -> None:
    """Append each valid record as a new loan. The files have no loan IDs, so loan_id is null."""
    new_loans = cleaning.clean_loans(raw_loans).drop("loan_id")
    merged = union_by_name([warehouse.table("loan_portfolio"), new_loans])
    loading.replace_loans(merged, warehouse)


MERGE_FUNCTIONS = {
    "prices": _merge_prices,
    "financials": _merge_financials,
    "loans": _merge_loans,
}
