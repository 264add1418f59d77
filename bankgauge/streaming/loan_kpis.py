"""Streaming aggregation of loan KPIs per bank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankgauge.operators.cleaning import clean_loans
from bankgauge.operators.credit import loan_kpis
from bankgauge.sources.inputs import stream_input
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import Warehouse
from bankgauge.streaming.runner import start_query

QUERY_NAME = "live_loan_kpis"


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the loan KPI table, keyed by bank."""
    return KeyedTable(warehouse, QUERY_NAME, ["bank"])


def start(
    raw_loans: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run the batch KPI aggregation as a stream, whose state is a few sums per bank.

    Each micro-batch upserts the new totals of the affected banks, so replays are idempotent.
    """
    kpi_table = table(warehouse)
    update_writer = loan_kpis(clean_loans(raw_loans)).writeStream.outputMode("update")
    writer = update_writer.foreachBatch(lambda batch_df, _: kpi_table.upsert(batch_df))
    return start_query(writer, warehouse, QUERY_NAME, every)


def stream_loan_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available loans and return each bank's current loan KPIs."""
    warehouse = Warehouse(spark, output_dir)
    loans = stream_input(spark, data_dir, "raw_loans", files_per_batch)
    start(loans, warehouse, every).awaitTermination()
    return table(warehouse).read()
