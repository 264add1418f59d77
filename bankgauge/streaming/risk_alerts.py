"""Alerts for high-volatility streaks, updated as quotes and corrections arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, year
from pyspark.sql.streaming import StreamingQuery

from bankgauge.operators import indicators
from bankgauge.operators.cleaning import QUOTE_KEY, QUOTE_ORDER
from bankgauge.operators.versions import compute_changeset
from bankgauge.plans.merges import StoredPriceHistory
from bankgauge.session import checkpointed
from bankgauge.sources.inputs import stream_input
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import Warehouse
from bankgauge.streaming.runner import start_query

NAME = "live_risk_alerts"
RETURNS_TABLE = "live_daily_returns"
ALERT_KEY = ("bank", "alert_start")
STREAK_COLUMNS = (*QUOTE_KEY, "volatility_30d", "risk_flag")


class AlertStore:
    """Stores the alerts and the daily returns and volatilities they are derived from.

    A late quote anywhere in a bank's history shifts the rolling windows of the next 29 days, so the
    daily rows are kept in a table rather than in streaming state. Each batch recomputes the windows
    around its quotes, updates the affected alerts, and writes only the changed rows.
    """

    def __init__(self, warehouse: Warehouse):
        self.returns = StoredPriceHistory(
            warehouse,
            RETURNS_TABLE,
            indicators.with_volatility,
            indicators.VOLATILITY_ROWS,
        )
        self.alerts = KeyedTable(warehouse, NAME, ALERT_KEY)

    def merge(self, raw_prices: DataFrame) -> None:
        """Merge a batch of quotes. Retrying is idempotent and recovers from a partial write."""
        if self.returns.table.exists():
            self.returns.merge(raw_prices)
        else:
            self.returns.build(raw_prices)
        if self.alerts.exists():
            self._revise(
                checkpointed(raw_prices.select(*QUOTE_KEY).dropna().distinct())
            )
        else:
            self.alerts.replace(indicators.risk_alerts(self.returns.read()))

    def read(self) -> DataFrame:
        """Read all alerts, setting ``is_open`` on those that include their bank's last quoted day."""
        alerts = self.alerts.read()
        return alerts.withColumn("is_open", col("cleared_on").isNull()).drop(
            "cleared_on"
        )

    def _revise(self, changed_keys: DataFrame) -> None:
        """Recompute the alerts for days whose rolling windows include a day in ``changed_keys``.

        Each date range is padded by one day on either side and extended to cover every overlapping
        alert, so no range cuts through a streak. The ranges can therefore be treated as one series.
        """
        returns_table = self.returns.table
        window_size = indicators.VOLATILITY_ROWS
        flagged_days = returns_table.near(changed_keys, window_size).join(
            changed_keys.withColumn("is_changed", lit(True)), list(QUOTE_KEY), "left"
        )
        nearby_days = checkpointed(
            indicators.filter_near_changes(flagged_days, 1, window_size).select(
                *STREAK_COLUMNS
            )
        )
        old_alerts = checkpointed(
            _filter_overlapping(
                self.alerts.lookup(changed_keys), nearby_days, col("alert_end")
            )
        )

        end_date = coalesce("cleared_on", "alert_end")
        years = explode(sequence(year("alert_start"), year(end_date)))
        alert_days = _filter_overlapping(
            returns_table.in_years(old_alerts.withColumn("year", years)),
            old_alerts,
            end_date,
        )
        new_alerts = indicators.risk_alerts(
            nearby_days.union(alert_days.select(*STREAK_COLUMNS)).distinct()
        )
        changes = compute_changeset(old_alerts, new_alerts, ALERT_KEY)
        self.alerts.upsert(changes, remove_if=col("alert_end").isNull())


def _filter_overlapping(
    left_df: DataFrame, right_df: DataFrame, end_date: Column
) -> DataFrame:
    """Semi-join alerts to daily rows, or the reverse, on bank and the alert's date range."""
    in_alert_range = col("trade_date").between(col("alert_start"), end_date)
    right_df = right_df.withColumnRenamed("bank", "other_bank")
    return left_df.join(
        right_df, (col("bank") == col("other_bank")) & in_alert_range, "left_semi"
    )


def start(
    raw_prices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Create, extend, merge, split and delete alerts for each micro-batch of quotes."""
    store = AlertStore(warehouse)
    quotes = raw_prices.select(*QUOTE_KEY, *QUOTE_ORDER, "daily_return")
    writer = quotes.writeStream.foreachBatch(lambda batch_df, _: store.merge(batch_df))
    return start_query(writer, warehouse, NAME, every)


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available quotes and return all high-volatility alerts."""
    warehouse = Warehouse(spark, output_dir)
    quotes = stream_input(spark, data_dir, "raw_prices", files_per_batch)
    start(quotes, warehouse, every).awaitTermination()
    return AlertStore(warehouse).read()
