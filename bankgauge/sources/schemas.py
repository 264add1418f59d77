"""Explicit schemas for the input tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(columns: StructType, *names: str) -> StructType:
    """Return a copy of the schema without the named fields."""
    return StructType([field for field in columns if field.name not in names])


INPUT_SCHEMAS = {
    "raw_prices": schema(
        quote_id=LONG,
        trade_date=DATE,
        bank=STRING,
        ticker=STRING,
        open_price=DOUBLE,
        high_price=DOUBLE,
        low_price=DOUBLE,
        close_price=DOUBLE,
        volume=LONG,
        daily_return=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "raw_financials": schema(
        filing_id=LONG,
        quarter_label=STRING,
        report_date=DATE,
        bank=STRING,
        revenue_bn=DOUBLE,
        operating_cost_bn=DOUBLE,
        net_income_bn=DOUBLE,
        cost_to_income=DOUBLE,
        npa_ratio_pct=DOUBLE,
        roe_pct=DOUBLE,
        capital_ratio_pct=DOUBLE,
        received_at=TIMESTAMP,
    ),
    "raw_loans": schema(
        loan_id=LONG,
        bank=STRING,
        loan_type=STRING,
        amount=DOUBLE,
        interest_rate=DOUBLE,
        issue_date=DATE,
        tenor_years=INT,
        loan_status=STRING,
        loan_region=STRING,
    ),
    "loan_status_updates": schema(
        update_id=LONG,
        loan_id=LONG,
        effective_date=DATE,
        new_status=STRING,
        received_at=TIMESTAMP,
    ),
    "csv_lines": schema(
        line_id=LONG, feed=STRING, file_name=STRING, line_no=INT, line_text=STRING
    ),
    "banks": schema(
        bank=STRING,
        ticker=STRING,
        start_price=DOUBLE,
        listed_from=DATE,
        listed_to=DATE,
        home_region=STRING,
    ),
    "plan_assumptions": schema(
        plan_id=LONG,
        bank=STRING,
        plan_name=STRING,
        base_revenue_bn=DOUBLE,
        growth_rate=DOUBLE,
        cost_ratio=DOUBLE,
        retention_ratio=DOUBLE,
        npa_base=DOUBLE,
    ),
    "stress_shocks": schema(
        shock_id=LONG,
        scenario=STRING,
        shocked_metric=STRING,
        start_date=DATE,
        end_date=DATE,
        shock_size=DOUBLE,
    ),
}

RAW_FEEDS = ("raw_prices", "raw_financials", "raw_loans")
