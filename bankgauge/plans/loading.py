"""Jobs that clean the raw feeds into the three base tables and publish the summary view."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bankgauge.operators import cleaning, indicators
from bankgauge.operators.financials import HEADLINE_COLUMNS
from bankgauge.operators.joins import union_by_name
from bankgauge.operators.quality import compute_control_totals
from bankgauge.plans.lineage import Lineage
from bankgauge.session import get_scan_partition_count, run_concurrently
from bankgauge.sources.csv_files import read_csv, write_csv, write_csv_by_key
from bankgauge.sources.inputs import input_path
from bankgauge.sources.schemas import INPUT_SCHEMAS, RAW_FEEDS
from bankgauge.sources.warehouse import Warehouse

SUMMARY_VIEW = "bank_summary"
SUMMARY_COLUMNS = (
    *HEADLINE_COLUMNS,
    "capital_ratio_pct",
    "npa_health",
    "profit_margin_pct",
)

# The column summed as the control total for each table or view in the load audit.
CONTROL_COLUMNS = {
    "stock_prices": "close_price",
    "quarterly_financials": "revenue_bn",
    "loan_portfolio": "amount",
    SUMMARY_VIEW: "revenue_bn",
}

# Parquet's default dictionary page fills up at about 35,000 banks, then falls back to plain
# encoding. Skip dictionary encoding for amount: its high cardinality would fill the larger page.
LOAN_FILE_OPTIONS = {
    "parquet.dictionary.page.size": str(32 * 2**20),
    "parquet.enable.dictionary#amount": "false",
}


def price_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the price history with rolling indicators and export combined and per-ticker CSVs."""
    warehouse = Warehouse(spark, output_dir)
    history = store_price_history(Lineage(spark, data_dir), warehouse)
    export_price_history(history, warehouse)
    return history


def clean_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid trading days, with indicators and calendar columns, to stock_prices."""
    history = _build_full_price_history(Lineage(spark, data_dir))
    return store_prices(history, Warehouse(spark, output_dir))


def clean_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one complete, clamped statement per bank and quarter to quarterly_financials."""
    return store_financials(Lineage(spark, data_dir), Warehouse(spark, output_dir))


def clean_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid loans, with derived flags and bands, to loan_portfolio."""
    return store_loans(Lineage(spark, data_dir), Warehouse(spark, output_dir))


def bank_summary_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned statements and return their key metrics from the bank_summary view."""
    warehouse = Warehouse(spark, output_dir)
    store_financials(Lineage(spark, data_dir), warehouse, csv_copy=False)
    publish_summary_view(warehouse)
    return warehouse.database.read(SUMMARY_VIEW)


def load_csv_feeds(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load the base tables from CSV files in ``<feed_dir>/raw_*/`` and return the load audit.

    The feeds are first staged as Parquet under ``landing/``, so an invalid header or a malformed
    record fails the load before any base table is modified. That directory can also be used as
    ``data_dir`` for any other job. Disable ``multi_line`` if no field contains a line break, so
    that large files can be split across tasks. Files may be uncompressed or gzipped.
    """
    warehouse = Warehouse(spark, output_dir)
    landing_dir = warehouse.replaceable("landing")

    def stage_feed(feed: str) -> None:
        records = read_csv(spark, f"{feed_dir}/{feed}", INPUT_SCHEMAS[feed], multi_line)
        records.write.parquet(
            input_path(landing_dir, feed),
            mode="overwrite",
            compression=warehouse.parquet_codec,
        )

    run_concurrently(spark, *[partial(stage_feed, feed) for feed in RAW_FEEDS])
    store_base_tables(Lineage(spark, landing_dir), warehouse)
    publish_summary_view(warehouse)
    return load_audit(warehouse)


def store_price_history(lineage: Lineage, warehouse: Warehouse) -> DataFrame:
    """Materialize the price history so downstream outputs don't recompute its indicators."""
    return warehouse.write(_build_full_price_history(lineage), "price_history")


def export_price_history(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the combined and per-ticker CSV exports of a stored price history.

    The stored history is clustered by bank, so each ticker's rows are already colocated.
    """
    write_by_ticker = partial(
        write_csv_by_key, history, key="ticker", compressed=True, rebalance=False
    )
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.export,
            "price_history",
            partial(write_csv, history, compressed=True),
        ),
        partial(warehouse.export, "ticker_history", write_by_ticker),
    )


def store_prices(
    history: DataFrame, warehouse: Warehouse, csv_copy: bool = True
) -> DataFrame:
    """Overwrite stock_prices with the valid trading days in ``history``, partitioned by year."""
    prices = cleaning.clean_prices(history)
    return warehouse.replace(
        "stock_prices", prices, partition_by=["year"], csv_copy=csv_copy
    )


def store_financials(
    lineage: Lineage, warehouse: Warehouse, csv_copy: bool = True
) -> DataFrame:
    """Overwrite quarterly_financials, clustered by bank."""
    raw_statements = cleaning.partition_statements_by_bank(
        lineage.input("raw_financials")
    )
    statements = cleaning.clean_financials(raw_statements).sortWithinPartitions(
        *cleaning.STATEMENT_KEY
    )
    return warehouse.replace("quarterly_financials", statements, csv_copy=csv_copy)


def store_loans(
    lineage: Lineage, warehouse: Warehouse, csv_copy: bool = True
) -> DataFrame:
    """Overwrite loan_portfolio, coalescing into large files regardless of input partitioning.

    Loan aggregations shuffle one row per bank and product from each task. With many banks, small
    files would make partial aggregation ineffective and shuffle nearly one row per loan.
    """
    num_partitions = get_scan_partition_count(
        warehouse.spark, lineage.input("raw_loans").count()
    )
    return replace_loans(lineage.loans.coalesce(num_partitions), warehouse, csv_copy)


def replace_loans(
    loans: DataFrame, warehouse: Warehouse, csv_copy: bool = True
) -> DataFrame:
    """Overwrite loan_portfolio with the given cleaned loans, writing one file per partition."""
    return warehouse.replace(
        "loan_portfolio", loans, csv_copy=csv_copy, parquet_options=LOAN_FILE_OPTIONS
    )


def store_base_tables(
    lineage: Lineage, warehouse: Warehouse, csv_copies: bool = True
) -> None:
    """Overwrite the three base tables concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: store_loans(lineage, warehouse, csv_copies),
        lambda: store_prices(_build_full_price_history(lineage), warehouse, csv_copies),
        lambda: store_financials(lineage, warehouse, csv_copies),
    )


def publish_prices(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite stock_prices, its CSV copy and the history exports from a stored price history."""
    run_concurrently(
        warehouse.spark,
        lambda: store_prices(history, warehouse),
        lambda: export_price_history(history, warehouse),
    )


def build_clean_layer(lineage: Lineage, warehouse: Warehouse) -> None:
    """Build the base tables, their CSV copies, the price history exports and the summary view."""
    run_concurrently(
        warehouse.spark,
        lambda: publish_prices(store_price_history(lineage, warehouse), warehouse),
        lambda: store_loans(lineage, warehouse),
        lambda: store_financials(lineage, warehouse),
    )
    publish_summary_view(warehouse)


def publish_summary_view(warehouse: Warehouse) -> None:
    """Create the view of each bank's key quarterly metrics if it does not exist."""
    warehouse.publish_view(
        SUMMARY_VIEW,
        "quarterly_financials",
        SUMMARY_COLUMNS,
        "ORDER BY bank, year, quarter",
    )


def load_audit(warehouse: Warehouse) -> DataFrame:
    """Return row count, bank count and control total per loaded table or view in the catalog."""
    return union_by_name(
        compute_control_totals(
            warehouse.database.read(name), CONTROL_COLUMNS[name]
        ).select(lit(name).alias("object_name"), lit(kind).alias("object_kind"), "*")
        for name, kind in warehouse.database.objects().items()
        if name in CONTROL_COLUMNS
    )


def _build_full_price_history(lineage: Lineage) -> DataFrame:
    """Build the rows of ``lineage.price_history`` in one shuffle, for jobs using every column."""
    return indicators.price_history(
        cleaning.partition_quotes_by_bank(lineage.input("raw_prices"))
    )
