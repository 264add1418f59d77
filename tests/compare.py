"""Order-insensitive comparison of results, with each other and with DuckDB query output."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bankgauge.specifications import load_specifications


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql).arrow())


def run_specification(data_dir: Path | str, name: str) -> pa.Table:
    """Run the named SQL specification over the tables in a folder."""
    return run_sql(data_dir, load_specifications()[name])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n  found  {actual_row}\n  wanted {expected_row}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of values, or of tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [_sort_key(value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[us")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _sort_key(value):
    return (False, 0) if value is None else (True, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
