"""CSV I/O with headers that preserves commas, quotes, surrounding whitespace and line breaks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    upper,
    when,
)
from pyspark.sql.types import StructType

from bankgauge.operators.ordering import with_row_number

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

# Multiline CSV files aren't splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 2_000_000

MAX_FOLDER_LABEL_LENGTH = 48

# Codec used when ``compressed`` is set. Defaults to gzip; "none" writes plain text.
COMPRESSION_SETTING = "spark.bankgauge.csv.compression"


def write_csv(rows: DataFrame, folder: str, compressed: bool = False) -> None:
    """Overwrite ``folder`` with CSV files. File name order preserves the input's sort order."""
    _build_csv_writer(rows, compressed).csv(folder)


def write_csv_by_key(
    rows: DataFrame,
    folder: str,
    key: str,
    compressed: bool = False,
    rebalance: bool = True,
) -> None:
    """Overwrite ``folder`` with CSV files partitioned by a string column, including null values.

    The files retain the key column, so they are self-contained and values needn't be recovered from
    directory names. Rebalancing writes one file per small key and splits skewed keys across tasks.
    Disable it to avoid the shuffle when rows are already co-located by key.
    """
    partition_col = f"by_{key}"
    labelled_df = rows.withColumn(partition_col, _safe_folder_label(col(key)))
    if rebalance:
        labelled_df = labelled_df.hint("rebalance", partition_col)
    _build_csv_writer(labelled_df, compressed).partitionBy(partition_col).csv(folder)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    multi_line: bool = True,
) -> DataFrame:
    """Recursively read the CSV files at ``paths`` into one DataFrame; empty fields become null.

    The read fails if a header or record doesn't match the schema. Disable ``multi_line`` for very
    large files with no embedded line breaks, so that Spark can split each file across tasks.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS,
        multiLine=multi_line,
        recursiveFileLookup=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_csv_in_order(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a CSV directory and add a 1-based ``record_no``, ordered by file name and position."""
    indexed_df = read_csv(spark, folder, schema).withColumns(
        {"_file": col("_metadata.file_name"), "_line": monotonically_increasing_id()}
    )
    return with_row_number(indexed_df, ["_file", "_line"], "record_no", "long").drop(
        "_file", "_line"
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the first CSV file at or below ``path``."""
    return spark.read.options(**CSV_OPTIONS, recursiveFileLookup=True).csv(path).columns


def _build_csv_writer(rows: DataFrame, compressed: bool) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").options(
        **CSV_OPTIONS,
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    if compressed:
        return writer.option(
            "compression", rows.sparkSession.conf.get(COMPRESSION_SETTING, "gzip")
        )
    return writer


def _safe_folder_label(value: Column) -> Column:
    """Build a directory name that is unique on any file system. Short, safe, uppercase values are
    unchanged; all others are sanitized, truncated and suffixed with a hash."""
    sanitized = regexp_replace(upper(value), "[^A-Z0-9.]", "-").substr(
        1, MAX_FOLDER_LABEL_LENGTH
    )
    return when(sanitized == value, value).otherwise(
        concat(sanitized, lit("_"), md5(value))
    )
