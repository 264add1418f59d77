"""Incremental merges of new, late-arriving and corrected records into stored tables.

Each merge writes only changed rows. Version precedence never depends on which delivery a record
arrived in, so deliveries can be applied in any order and an interrupted merge is safe to rerun.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bankgauge.functions.windows import bank_quarterly_window, cumulative_frame
from bankgauge.operators import cleaning, delinquency, indicators
from bankgauge.operators.cleaning import (
    QUOTE_KEY,
    QUOTE_ORDER,
    STATEMENT_KEY,
    STATEMENT_ORDER,
)
from bankgauge.operators.financials import financial_kpis
from bankgauge.operators.versions import init_merge_action, merge_versions
from bankgauge.session import checkpointed, run_concurrently
from bankgauge.sources.daily_table import DailyTable
from bankgauge.sources.inputs import read_input
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import Warehouse

MID_2024 = dt.datetime(2024, 7, 1, tzinfo=dt.UTC)
LAST_QUARTER_OF_2024 = dt.datetime(2024, 10, 1, tzinfo=dt.UTC)
MID_2025 = dt.datetime(2025, 7, 1, tzinfo=dt.UTC)


class StoredStatements:
    """Stores the current statement for each bank and quarter, and the derived KPIs."""

    def __init__(self, warehouse: Warehouse):
        self.statements = KeyedTable(warehouse, "statements", STATEMENT_KEY)
        self.kpis = KeyedTable(warehouse, "statement_kpis", STATEMENT_KEY)

    def build(self, raw_financials: DataFrame) -> None:
        """Rebuild both tables from raw statements."""
        self.statements.replace(init_merge_action(self._current(raw_financials)))
        self.kpis.replace(financial_kpis(self.statements.read()))

    def merge(self, delivery: DataFrame) -> None:
        """Upsert raw statements and recompute each bank's KPIs from its first changed quarter."""
        existing = self.statements.lookup(delivery)
        incoming = self.statements.aligned(self._current(delivery))
        merged = merge_versions(existing, incoming, STATEMENT_KEY, STATEMENT_ORDER)
        is_stale = F.max("is_changed").over(cumulative_frame(bank_quarterly_window()))
        refreshed = financial_kpis(merged.withColumn("is_stale", is_stale)).filter(
            "is_stale"
        )
        refreshed = checkpointed(refreshed.drop("is_stale"))
        # Write the statements last so that a rerun after a failure detects the same changes.
        self.kpis.upsert(refreshed.drop("is_changed"))
        changed = refreshed.filter("is_changed").select(*merged.columns)
        self.statements.upsert(changed.drop("is_changed"))

    def read(self) -> DataFrame:
        """Return all current statements with their KPIs."""
        return self.kpis.read()

    @staticmethod
    def _current(raw_financials: DataFrame) -> DataFrame:
        return cleaning.get_current_statements(
            cleaning.filter_complete_statements(raw_financials)
        )


class StoredPriceHistory:
    """Stores the latest quote for each bank and date, with its rolling indicators.

    ``derive`` adds the indicators, using windows of at most ``window_rows`` rows. A merge reads
    only the years near the incoming dates and recomputes only the affected windows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "price_history",
        derive: Callable[[DataFrame], DataFrame] = indicators.with_indicators,
        window_rows: int = indicators.MAX_WINDOW_ROWS,
    ):
        self.table = DailyTable(warehouse, name)
        self._derive = derive
        self._window_rows = window_rows

    def build(self, raw_prices: DataFrame) -> None:
        """Rebuild the price history from raw quotes."""
        self.table.replace(
            self._derive(init_merge_action(cleaning.latest_quotes(raw_prices)))
        )

    def merge(self, delivery: DataFrame) -> None:
        """Upsert raw quotes and recompute the later rows whose rolling windows include them."""
        incoming = checkpointed(cleaning.latest_quotes(delivery))
        existing = self.table.near(incoming, self._window_rows - 1)
        merged = merge_versions(
            existing, self.table.days.aligned(incoming), QUOTE_KEY, QUOTE_ORDER
        )
        refreshed = self._derive(indicators.around_changes(merged, self._window_rows))
        self.table.announce(incoming, seen=existing)
        self.table.upsert(refreshed.filter("is_stale").drop("is_changed", "is_stale"))

    def read(self) -> DataFrame:
        """Return the latest quote and indicators for each bank and date."""
        return self.table.read()


class StoredLoanBook:
    """Stores cleaned loans with their current status, and quarantines rejected status updates."""

    def __init__(self, warehouse: Warehouse):
        self.loans = KeyedTable(warehouse, "loan_book", ["loan_id"])
        self.quarantine = KeyedTable(warehouse, "quarantined_notices", ["update_id"])

    def build(self, raw_loans: DataFrame) -> None:
        """Rebuild the loan book from raw loans."""
        self.loans.replace(
            delinquency.init_update_columns(cleaning.clean_loans(raw_loans))
        )

    def merge(self, delivery: DataFrame) -> None:
        """Apply status updates, keeping the latest per loan by effective date, not arrival time."""
        matched_loans = checkpointed(self.loans.lookup(delivery))
        run_concurrently(
            delivery.sparkSession,
            lambda: self.loans.upsert(
                delinquency.apply_status_updates(matched_loans, delivery)
            ),
            lambda: self.quarantine.upsert(
                delinquency.get_rejected_updates(matched_loans, delivery)
            ),
        )

    def read(self) -> DataFrame:
        """Return each loan with the update that set its status, if any."""
        return self.loans.read()


def financials_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: dt.datetime = MID_2024,
) -> DataFrame:
    """Build statements and KPIs as of the cutoff, then merge the statements received since."""
    initial, incremental = _split_at_cutoff(
        read_input(spark, data_dir, "raw_financials"), cut_off
    )
    store = StoredStatements(Warehouse(spark, output_dir))
    store.build(initial)
    store.merge(incremental)
    return store.read().select(
        *STATEMENT_KEY,
        "filing_id",
        "merge_action",
        "revenue_bn",
        "net_income_bn",
        "npa_ratio_pct",
        "profit_margin_pct",
        "revenue_growth_pct",
        "revenue_yoy_pct",
        "npa_qoq_change",
        "npa_trend",
        "basel_status",
    )


def price_indicators_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: dt.datetime = LAST_QUARTER_OF_2024,
) -> DataFrame:
    """Build the price indicators as of the cutoff, then merge the quotes received since."""
    initial, incremental = _split_at_cutoff(
        read_input(spark, data_dir, "raw_prices"), cut_off
    )
    store = StoredPriceHistory(Warehouse(spark, output_dir))
    store.build(initial)
    store.merge(incremental)
    return store.read().select(
        *QUOTE_KEY,
        "quote_id",
        "merge_action",
        "close_price",
        "daily_return",
        "volatility_30d",
        *indicators.MOVING_AVERAGE_ROWS,
        "risk_flag",
    )


def loan_status_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: dt.datetime = MID_2025,
) -> DataFrame:
    """Build the loan book, then merge status updates in two batches split at the cutoff."""
    store = StoredLoanBook(Warehouse(spark, output_dir))
    store.build(read_input(spark, data_dir, "raw_loans"))
    for delivery in _split_at_cutoff(
        read_input(spark, data_dir, "loan_status_updates"), cut_off
    ):
        store.merge(delivery)
    return store.read().select(
        "loan_id", "bank", "amount", "loan_status", "is_npa", "status_date", "update_id"
    )


def _split_at_cutoff(
    records: DataFrame, cut_off: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("received_at") < cut_off
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)
