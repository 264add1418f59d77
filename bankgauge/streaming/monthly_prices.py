"""Monthly price summaries, updated as late quotes and corrections arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    dayofmonth,
    lit,
    size,
    struct,
    trunc,
    try_add,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from bankgauge.operators import cleaning
from bankgauge.sources.inputs import stream_input
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import Warehouse
from bankgauge.streaming.runner import start_query

NAME = "live_monthly_prices"

DAYS_OF_MONTH = range(1, 32)


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the monthly summary table, keyed by bank and month."""
    return KeyedTable(warehouse, NAME, ["bank", "month_start"])


def aggregate_monthly_prices(raw_prices: DataFrame) -> DataFrame:
    """Aggregate the days whose latest quote is usable by bank and month, keeping months with none.

    A correction can retract a month's low or high, so a running min and max are not enough. Instead
    the state holds the latest quote for each day of the month. This needs only one aggregation,
    which works in update mode, and the state per month has a fixed size.
    """
    trade_date = col("trade_date")
    usable_close = when(cleaning.is_usable_quote(), col("close_price"))
    quotes = raw_prices.filter(cleaning.has_quote_key()).select(
        "bank",
        trunc(trade_date, "month").alias("month_start"),
        dayofmonth(trade_date).alias("day"),
        struct(*cleaning.QUOTE_ORDER, usable_close.alias("close"), "volume").alias(
            "quote"
        ),
    )

    def get_latest_quote(day_of_month: int) -> Column:
        return F.max(when(col("day") == day_of_month, col("quote")))

    latest_quotes = array(*map(get_latest_quote, DAYS_OF_MONTH))
    monthly_quotes = quotes.groupBy("bank", "month_start").agg(
        F.filter(latest_quotes, lambda quote: quote["close"].isNotNull()).alias("days")
    )
    closes = col("days.close")
    return monthly_quotes.select(
        "bank",
        "month_start",
        size("days").cast("long").alias("trading_days"),
        try_element_at(closes, lit(1)).alias("first_close"),
        try_element_at(closes, lit(-1)).alias("last_close"),
        array_min(closes).alias("min_close"),
        array_max(closes).alias("max_close"),
        aggregate("days.volume", lit(0).cast("long"), try_add).alias("total_volume"),
    )


def start(
    raw_prices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the months affected by each micro-batch, and delete those left without a usable day."""
    monthly_table = table(warehouse)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        monthly_table.upsert(batch_df, remove_if=col("trading_days") == 0)

    writer = (
        aggregate_monthly_prices(raw_prices)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start_query(writer, warehouse, NAME, every)


def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available quotes and return each bank's monthly price summaries."""
    warehouse = Warehouse(spark, output_dir)
    quotes = stream_input(spark, data_dir, "raw_prices", files_per_batch)
    start(quotes, warehouse, every).awaitTermination()
    return table(warehouse).read()
