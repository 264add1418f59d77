"""Load plain CSV files, which have no record IDs or arrival times, as input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    split_part,
    url_decode,
)

from bankgauge.operators.ordering import with_running_totals
from bankgauge.session import checkpointed
from bankgauge.sources.csv_files import read_csv, read_header
from bankgauge.sources.inputs import InputError
from bankgauge.sources.schemas import INPUT_SCHEMAS, STRING, schema

# Maps source CSV headers to column names for each input table.
HEADER_MAPPINGS = {
    "raw_prices": {
        "Date": "trade_date",
        "Bank": "bank",
        "Ticker": "ticker",
        "Open": "open_price",
        "High": "high_price",
        "Low": "low_price",
        "Close": "close_price",
        "Volume": "volume",
        "Daily_Return": "daily_return",
    },
    "raw_financials": {
        "Quarter": "quarter_label",
        "Date": "report_date",
        "Bank": "bank",
        "Revenue_Bn": "revenue_bn",
        "Operating_Cost_Bn": "operating_cost_bn",
        "Net_Income_Bn": "net_income_bn",
        "Cost_to_Income": "cost_to_income",
        "NPA_Ratio_Pct": "npa_ratio_pct",
        "ROE_Pct": "roe_pct",
        "Capital_Ratio_Pct": "capital_ratio_pct",
    },
    "raw_loans": {
        "Bank": "bank",
        "Loan_Type": "loan_type",
        "Amount": "amount",
        "Interest_Rate": "interest_rate",
        "Issue_Date": "issue_date",
        "Tenor_Years": "tenor_years",
        "Status": "loan_status",
        "Region": "loan_region",
    },
}


def read_export(
    spark: SparkSession, path: str, table: str, multi_line: bool = True
) -> DataFrame:
    """Read well-formed CSV files as an input table, renaming columns with ``HEADER_MAPPINGS``.

    Columns are matched by header name, and unmapped ones are ignored. Each record gets an ID that
    increases within its file, and the file's modification time as ``received_at``. For duplicate
    keys, the newer file therefore takes precedence, then the later record within a file. Disable
    ``multi_line`` if no field contains a line break, so large files can be split across tasks.
    """
    table_schema = INPUT_SCHEMAS[table]
    header_mapping = HEADER_MAPPINGS[table]
    header = read_header(spark, path)
    if missing_cols := [
        source_col for source_col in header_mapping if source_col not in header
    ]:
        raise InputError(f"{path} lacks the columns {', '.join(missing_cols)}")
    data_types = {
        source_col: table_schema[name].dataType
        for source_col, name in header_mapping.items()
    }
    csv_schema = schema(**{name: data_types.get(name, STRING) for name in header})
    records_df = read_csv(spark, path, csv_schema, multi_line).withColumn(
        "_file", col("_metadata")
    )
    if not multi_line:
        # Spark orders file splits by size, so sort to restore the original record order.
        sort_cols = ["_file.file_path", "_file.file_block_start", "_place"]
        indexed_df = records_df.withColumn("_place", monotonically_increasing_id())
        records_df = checkpointed(indexed_df.orderBy(*sort_cols))
    col_exprs = {
        table_schema.names[0]: monotonically_increasing_id(),
        "received_at": col("_file.file_modification_time"),
        **{name: col(source_col) for source_col, name in header_mapping.items()},
    }
    return records_df.select(
        *[col_exprs[name].alias(name) for name in table_schema.names]
    )


def read_delivered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in ``<input_dir>/<feed>/``, including malformed ones, as csv_lines rows."""
    # The path is a URI, where "+" is literal, so escape it to avoid decoding it as a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines_df = spark.read.text(input_dir, recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        split_part(path, lit("/"), lit(-2)).alias("feed"),
        split_part(path, lit("/"), lit(-1)).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
        lit(1).alias("lines"),
    )
    numbered_df = with_running_totals(
        lines_df, ["feed", "file_name"], ["block_start", "line_id"], totals=["lines"]
    )
    line_no = col("running_lines").cast("int")
    return numbered_df.withColumn("line_no", line_no).select(
        *INPUT_SCHEMAS["csv_lines"].names
    )
