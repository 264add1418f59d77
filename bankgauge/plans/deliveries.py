"""CSV ingestion jobs: line-by-line parsing, file audits and per-ticker quote exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bankgauge.operators.cleaning import nullify_non_finite
from bankgauge.sources import csv_lines
from bankgauge.sources.csv_files import read_csv, write_csv_by_key
from bankgauge.sources.inputs import read_input
from bankgauge.sources.warehouse import Warehouse


def csv_ingest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the price CSV files into typed rows and quarantine malformed lines."""
    lines = read_input(spark, data_dir, "csv_lines")
    return ingest(lines, csv_lines.PRICES, Warehouse(spark, output_dir))


def csv_ingest_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the statement CSV files into typed rows and quarantine malformed lines."""
    lines = read_input(spark, data_dir, "csv_lines")
    return ingest(lines, csv_lines.FINANCIALS, Warehouse(spark, output_dir))


def csv_ingest_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the loan CSV files into typed rows and quarantine malformed lines."""
    lines = read_input(spark, data_dir, "csv_lines")
    return ingest(lines, csv_lines.LOANS, Warehouse(spark, output_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of each delivered file, so bad files can be returned to the sender."""
    return csv_lines.audit_files(read_input(spark, data_dir, "csv_lines"))


def ticker_files_combine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw quotes as CSV files per ticker, and read all of them back as one table."""
    quotes = nullify_non_finite(
        read_input(spark, data_dir, "raw_prices").drop("received_at")
    )
    export_dir = Warehouse(spark, output_dir).replaceable("csv", "ticker_quotes")
    write_csv_by_key(quotes, export_dir, "ticker")
    return read_csv(spark, export_dir, quotes.schema)


def ingest(lines: DataFrame, feed: csv_lines.Feed, warehouse: Warehouse) -> DataFrame:
    """Write a feed's parsed lines to the warehouse and return the accepted records.

    The ``delivered_<feed>`` table is written in a single pass, partitioned by outcome, so accepted
    and quarantined records stay consistent. The ``accepted_<feed>`` and ``quarantined_<feed>``
    views each expose one partition.
    """
    table_name = f"delivered_{feed.name}"
    record_columns = ["line_id", *feed.fields.names]
    parsed = csv_lines.clear_accepted_text(csv_lines.parse_feed(lines, feed))
    stored = warehouse.replace(table_name, parsed, partition_by=["outcome"])
    for view_name, outcome, columns in (
        (f"accepted_{feed.name}", csv_lines.ACCEPTED, record_columns),
        (f"quarantined_{feed.name}", csv_lines.REJECTED, csv_lines.QUARANTINE_COLUMNS),
    ):
        warehouse.publish_view(
            view_name, table_name, columns, f"WHERE outcome = '{outcome}'"
        )
    return stored.filter(col("outcome") == csv_lines.ACCEPTED).select(*record_columns)
