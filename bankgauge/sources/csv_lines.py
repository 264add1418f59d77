"""Strict parsing of raw CSV lines, with a rejection reason for every malformed line.

Spark's CSV reader is lenient: it accepts unclosed quotes, parses ``1,204.50`` and ``1.5d`` as
numbers and doesn't report why a record is malformed. This module validates record and field syntax
with regular expressions evaluated in the JVM, so parsing takes a single scan with no shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    timestamp_seconds,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructType

from bankgauge.sources.schemas import (
    DATE,
    DOUBLE,
    INPUT_SCHEMAS,
    INT,
    LONG,
    STRING,
    drop_fields,
)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text", "reason")

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
PLAIN_FIELD = r'(?!")[^,]*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"
NEXT_FIELD = rf"\G({FIELD}),"
WELL_QUOTED_RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"

VALUE_PATTERNS = {
    DATE: r"(?!0000)\d{4}-\d\d-\d\d",
    INT: r"[+-]?\d++",
    LONG: r"[+-]?\d++",
    DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its name, header prefix and record schema."""

    name: str
    header_start: str
    fields: StructType


PRICES = Feed(
    "prices",
    "Date,Bank,",
    drop_fields(INPUT_SCHEMAS["raw_prices"], "quote_id", "received_at"),
)
FINANCIALS = Feed(
    "financials",
    "Quarter,Date,",
    drop_fields(INPUT_SCHEMAS["raw_financials"], "filing_id", "received_at"),
)
LOANS = Feed(
    "loans", "Bank,Loan_Type,", drop_fields(INPUT_SCHEMAS["raw_loans"], "loan_id")
)
FEEDS = (PRICES, FINANCIALS, LOANS)


def parse_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines into typed columns, with an ``outcome`` and any rejection ``reason``.

    Blank lines and headers are skipped. Only syntax is validated; business rules apply downstream.
    """
    records_df = _with_fields(
        lines_df.filter((col("feed") == feed.name) & ~_is_skipped(feed))
    )
    validated_df = with_outcome(
        records_df.withColumn("reason", _rejection_reason(feed))
    )
    typed_cols = {
        field.name: when(
            col("reason").isNull(), _cast_field(get("fields", index), field.dataType)
        )
        for index, field in enumerate(feed.fields)
    }
    return validated_df.withColumns(typed_cols).drop("feed", "fields")


def parse_statement_lines(lines_df: DataFrame) -> DataFrame:
    """Parse financial statement lines and return the accepted ones as raw_financials rows."""
    return to_raw_schema(
        parse_feed(lines_df, FINANCIALS).filter(col("outcome") == ACCEPTED), FINANCIALS
    )


def to_raw_schema(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's accepted records to its raw table schema, using ``line_id`` as the record ID.

    Lines have no arrival time, so ``received_at`` is constant and the highest line ID is the latest.
    """
    col_names = INPUT_SCHEMAS[f"raw_{feed.name}"].names
    metadata_cols = {
        col_names[0]: col("line_id"),
        "received_at": timestamp_seconds(lit(0)),
    }
    return records_df.withColumns(metadata_cols).select(*col_names)


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Mark parsed lines as rejected if they have a ``reason``, and as accepted otherwise."""
    return parsed_df.withColumn("outcome", _outcome(col("reason")))


def clear_accepted_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines, as keeping it would double the table size."""
    return parsed_df.withColumn(
        "line_text", when(col("outcome") == REJECTED, col("line_text"))
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count skipped, accepted and rejected lines per feed and file.

    All lines from a feed that isn't in ``FEEDS`` are rejected.
    """
    outcome = lit(REJECTED)
    for feed in FEEDS:
        feed_outcome = when(_is_skipped(feed), SKIPPED).otherwise(
            _outcome(_rejection_reason(feed))
        )
        outcome = when(col("feed") == feed.name, feed_outcome).otherwise(outcome)
    validated_df = _with_fields(lines_df).withColumn("outcome", outcome)
    return validated_df.groupBy("feed", "file_name").agg(
        count("*").alias("total_lines"),
        *[
            count_if(col("outcome") == status).alias(f"{status}_lines")
            for status in (SKIPPED, ACCEPTED, REJECTED)
        ],
        F.min(when(col("outcome") == REJECTED, col("line_no"))).alias(
            "first_rejected_line"
        ),
    )


def _is_skipped(feed: Feed) -> Column:
    text = col("line_text")
    return text.isNull() | (text == "") | text.startswith(feed.header_start)


def _outcome(reason: Column) -> Column:
    return when(reason.isNull(), ACCEPTED).otherwise(REJECTED)


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``: an array of the line's unquoted values, or null if quoting is malformed."""
    text = col("line_text")
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(NEXT_FIELD), 1)
    fields = when(~text.contains('"'), split(text, ",")).when(
        text.rlike(WELL_QUOTED_RECORD), transform(raw_fields, _unquote)
    )
    return lines_df.withColumn("fields", fields)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _is_missing(text: Column, data_type: DataType) -> Column:
    return text.isin("", "NaN") if data_type == DOUBLE else text == ""


def _cast_field(text: Column, data_type: DataType) -> Column:
    return when(~_is_missing(text, data_type), text.try_cast(data_type))


def _is_valid_field(text: Column, type_name: Column) -> Column:
    """Check that a field is either missing or has a valid format and range for its type."""
    result = when(type_name == STRING.simpleString(), True)
    for data_type, pattern in VALUE_PATTERNS.items():
        value = text.try_cast(data_type)
        in_range = F.abs(value) < math.inf if data_type == DOUBLE else value.isNotNull()
        is_valid = when(text.rlike(rf"\A{pattern}\z"), in_range).otherwise(
            _is_missing(text, data_type)
        )
        result = result.when(type_name == data_type.simpleString(), is_valid)
    return result


def _rejection_reason(feed: Feed) -> Column:
    """Return the first validation error in a record's ``fields``, or null if it is valid."""
    type_names = lit([field.dataType.simpleString() for field in feed.fields])
    first_invalid_pos = array_position(
        zip_with("fields", type_names, _is_valid_field), False
    )
    reasons = lit([None, *(f"unreadable_{name}" for name in feed.fields.names)])
    return (
        when(col("fields").isNull(), "broken_quotes")
        .when(size("fields") != len(feed.fields), "wrong_field_count")
        .otherwise(reasons[first_invalid_pos])
    )
