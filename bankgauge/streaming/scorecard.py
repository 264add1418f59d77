"""Bank scores and ratings, updated as statements and restatements arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from bankgauge.functions.periods import period_label
from bankgauge.operators import cleaning, credit
from bankgauge.operators.scorecard import SCORE_COLUMNS, with_score
from bankgauge.sources.inputs import read_input, stream_input
from bankgauge.sources.keyed_table import KeyedTable
from bankgauge.sources.warehouse import Warehouse
from bankgauge.streaming.runner import start_query

NAME = "live_scorecard"


def table(warehouse: Warehouse) -> KeyedTable:
    """Return the scorecard table, keyed by bank."""
    return KeyedTable(warehouse, NAME, ["bank"])


def start(
    raw_financials: DataFrame,
    raw_loans: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of statements against a static loan table.

    The state is each bank's latest statement. The loans are aggregated once, at startup.
    """
    loan_kpis = credit.loan_kpis(cleaning.clean_loans(raw_loans))
    portfolio_health = warehouse.replace(
        f"{NAME}_lenders", loan_kpis.select("bank", "portfolio_health")
    )
    scorecard_table = table(warehouse)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        scorecard_table.upsert(batch_df.join(portfolio_health, "bank"))

    statement_struct = struct(
        "year", "quarter", *cleaning.STATEMENT_ORDER, *cleaning.STATEMENT_FIGURES
    )
    latest_statements = (
        cleaning.filter_complete_statements(raw_financials)
        .groupBy("bank")
        .agg(F.max(statement_struct).alias("statement"))
        .select("bank", "statement.*")
    )
    scores = with_score(
        cleaning.add_statement_kpis(cleaning.clamp_metrics(latest_statements))
    ).select("bank", "filing_id", period_label().alias("period"), *SCORE_COLUMNS)
    writer = scores.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start_query(writer, warehouse, NAME, every)


def stream_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available statements and return each bank's current score and rating."""
    warehouse = Warehouse(spark, output_dir)
    statements = stream_input(spark, data_dir, "raw_financials", files_per_batch)
    start(
        statements, read_input(spark, data_dir, "raw_loans"), warehouse, every
    ).awaitTermination()
    return table(warehouse).read()
