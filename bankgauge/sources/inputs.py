"""Input tables, each stored as a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from bankgauge.sources.files import HadoopFileSystem
from bankgauge.sources.schemas import INPUT_SCHEMAS


class InputError(ValueError):
    """Raised when an input table is missing or doesn't match its declared schema."""


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def empty_input(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with an input table's schema, for deriving output schemas."""
    return spark.createDataFrame([], INPUT_SCHEMAS[table])


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = input_path(data_dir, table)
    if HadoopFileSystem(spark).is_file(path):
        # The streaming file source requires a directory or glob; this glob matches only this file.
        path = input_path(data_dir, "{" + table + "}")
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> str:
    """Return a fingerprint that changes when a file in these tables is added, modified or deleted.

    It is computed from file paths, sizes and modification times; file contents are not read.
    """
    paths = list(
        filter(
            HadoopFileSystem(spark).exists,
            (input_path(data_dir, table) for table in tables),
        )
    )
    if not paths:
        return "no files"
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws(" files, ", count("*"), F.hex(digest))).first()[0]


def check_inputs(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> None:
    """Raise ``InputError`` listing any missing tables, missing columns and type mismatches.

    Spark reads a missing Parquet column as nulls, which the cleaning rules would silently drop.
    """
    errors = [
        error
        for table in tables
        for error in _find_schema_errors(spark, input_path(data_dir, table), table)
    ]
    if errors:
        raise InputError("; ".join(errors))


def read_validated_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files from any path after validating them against an input table's schema."""
    if errors := _find_schema_errors(spark, path, table):
        raise InputError("; ".join(errors))
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def _find_schema_errors(spark: SparkSession, path: str, table: str) -> list[str]:
    if not HadoopFileSystem(spark).exists(path):
        return [f"{table}: nothing at {path}"]
    expected = {
        field.name: field.dataType.simpleString() for field in INPUT_SCHEMAS[table]
    }
    actual = dict(spark.read.parquet(path).dtypes)
    return [
        f"{table}.{column}: expected {data_type}, found {actual.get(column, 'no such column')}"
        for column, data_type in expected.items()
        if actual.get(column) != data_type
    ]
