"""Factories for small input tables. All banks and values are synthetic test data."""

import calendar
import datetime as dt
from collections.abc import Iterable, Sequence
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bankgauge.operators import cleaning, indicators
from bankgauge.sources.schemas import INPUT_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

_ids = count(2**40)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def weekdays(first: str, num_days: int) -> list[dt.date]:
    dates = (day(first) + dt.timedelta(offset) for offset in range(2 * num_days + 7))
    return [date for date in dates if date.weekday() < 5][:num_days]


def quote(date: dt.date | str = "2024-01-02", **overrides) -> dict:
    date = day(date) if isinstance(date, str) else date
    return {
        "quote_id": next(_ids),
        "trade_date": date,
        "bank": "Alder",
        "ticker": "ALD",
        "open_price": 10.0,
        "high_price": 11.0,
        "low_price": 9.0,
        "close_price": 10.0,
        "volume": 100,
        "daily_return": 0.0,
        "received_at": parse_utc_timestamp(f"{date}T18:00"),
        **overrides,
    }


def make_quotes(
    column: str, values: Sequence, first: str = "2024-01-02", **overrides
) -> list[dict]:
    """Return one quote for each value of `column`, on consecutive weekdays."""
    dates = weekdays(first, len(values))
    return [
        quote(date, **{column: value}, **overrides)
        for date, value in zip(dates, values)
    ]


def statement(period: str = "2024-Q4", **overrides) -> dict:
    year, month = int(period[:4]), 3 * int(period[-1])
    quarter_end = dt.date(year, month, calendar.monthrange(year, month)[1])
    return {
        "filing_id": next(_ids),
        "quarter_label": period,
        "report_date": quarter_end,
        "bank": "Alder",
        "revenue_bn": 10.0,
        "operating_cost_bn": 6.0,
        "net_income_bn": 3.0,
        "cost_to_income": 60.0,
        "npa_ratio_pct": 2.0,
        "roe_pct": 13.0,
        "capital_ratio_pct": 16.0,
        "received_at": parse_utc_timestamp(f"{quarter_end + dt.timedelta(30)}T09:00"),
        **overrides,
    }


def quarter_range(first: str, num_quarters: int) -> list[str]:
    start = int(first[:4]) * 4 + int(first[-1]) - 1
    return [
        f"{index // 4}-Q{index % 4 + 1}" for index in range(start, start + num_quarters)
    ]


def statements(
    column: str, values: Sequence, first: str = "2019-Q1", **overrides
) -> list[dict]:
    """Return one statement for each value of `column`, in consecutive quarters."""
    periods = quarter_range(first, len(values))
    return [
        statement(period, **{column: value}, **overrides)
        for period, value in zip(periods, values)
    ]


def make_loan(**overrides) -> dict:
    return {
        "loan_id": next(_ids),
        "bank": "Alder",
        "loan_type": "Mortgage",
        "amount": 100_000.0,
        "interest_rate": 5.0,
        "issue_date": day("2023-05-17"),
        "tenor_years": 10,
        "loan_status": "Current",
        "loan_region": "UK",
        **overrides,
    }


def notice(loan_id: int | None, date: str, status: str | None, **overrides) -> dict:
    return {
        "update_id": next(_ids),
        "loan_id": loan_id,
        "effective_date": day(date),
        "new_status": status,
        "received_at": parse_utc_timestamp(f"{date}T20:00"),
        **overrides,
    }


def make_shock(
    scenario: str | None, metric: str, start: str, end: str, size: float, **overrides
) -> dict:
    return {
        "shock_id": next(_ids),
        "scenario": scenario,
        "shocked_metric": metric,
        "start_date": day(start),
        "end_date": day(end),
        "shock_size": size,
        **overrides,
    }


def make_plan(**overrides) -> dict:
    return {
        "plan_id": next(_ids),
        "bank": "Alder",
        "plan_name": "base",
        "base_revenue_bn": 10.0,
        "growth_rate": 0.1,
        "cost_ratio": 0.6,
        "retention_ratio": 0.75,
        "npa_base": 0.02,
        **overrides,
    }


def make_csv_lines(
    feed: str, lines: Iterable[str | None], file_name: str = "a.csv"
) -> list[dict]:
    return [
        dict(
            line_id=next(_ids),
            feed=feed,
            file_name=file_name,
            line_no=line_no,
            line_text=text,
        )
        for line_no, text in enumerate(lines, 1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def make_input_df(table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the input table's schema."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def append_input_files(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given input table and return the data directory."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        pq.write_table(make_arrow_table(table_name, rows), table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"part-{next(_ids)}.parquet")
    return str(data_dir)


def build_price_history(rows: Iterable[dict]) -> DataFrame:
    return indicators.price_history(make_input_df("raw_prices", rows))


def build_clean_prices(rows: Iterable[dict]) -> DataFrame:
    return cleaning.clean_prices(build_price_history(rows))


def build_clean_financials(rows: Iterable[dict]) -> DataFrame:
    return cleaning.clean_financials(make_input_df("raw_financials", rows))


def build_clean_loans(rows: Iterable[dict]) -> DataFrame:
    return cleaning.clean_loans(make_input_df("raw_loans", rows))
