"""Streaming ingestion that parses and cleans loan files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import StreamingQuery

from bankgauge.operators.cleaning import enrich_loans, loan_rejection_reason
from bankgauge.sources import csv_lines
from bankgauge.sources.inputs import empty_input, stream_input
from bankgauge.sources.warehouse import Warehouse
from bankgauge.streaming.runner import start_query

QUERY_NAME = "arriving_loans"


def validate_loan_lines(lines: DataFrame) -> DataFrame:
    """Parse and enrich loan lines, marking malformed lines and invalid loans as rejected."""
    parsed = csv_lines.parse_feed(lines, csv_lines.LOANS)
    validated = csv_lines.with_outcome(
        parsed.withColumn("reason", coalesce("reason", loan_rejection_reason()))
    )
    return csv_lines.clear_accepted_text(enrich_loans(validated))


def start(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each line to the loans or to the quarantine, exactly once.

    The two are partitions of one file sink, whose log commits each batch to both atomically.
    """
    writer = (
        validate_loan_lines(lines).writeStream.format("parquet").partitionBy("outcome")
    )
    return start_query(
        writer.option("path", _folder(warehouse)), warehouse, QUERY_NAME, every
    )


def read_stored_loans(warehouse: Warehouse) -> DataFrame:
    """Read the clean loans ingested so far."""
    accepted = _read_stored_lines(warehouse, csv_lines.ACCEPTED)
    return accepted.drop("file_name", "line_no", "line_text", "reason", "outcome")


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Read the rejected lines with their source location, raw text and rejection reason."""
    return _read_stored_lines(warehouse, csv_lines.REJECTED).select(
        *csv_lines.QUARANTINE_COLUMNS
    )


def stream_loan_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process the available loan files and return all clean loans ingested so far."""
    warehouse = Warehouse(spark, output_dir)
    lines = stream_input(spark, data_dir, "csv_lines", files_per_batch)
    start(lines, warehouse, every).awaitTermination()
    return read_stored_loans(warehouse)


def _folder(warehouse: Warehouse) -> str:
    return warehouse.path("appended", QUERY_NAME)


def _read_stored_lines(warehouse: Warehouse, outcome: str) -> DataFrame:
    schema = validate_loan_lines(empty_input(warehouse.spark, "csv_lines")).schema
    stored_lines = warehouse.spark.read.schema(schema).parquet(_folder(warehouse))
    return stored_lines.filter(col("outcome") == outcome)
