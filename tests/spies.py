"""Test spies for capturing input rows, writes and Spark query plans."""

import contextlib
import io
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row


def capture_input_rows(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, function_name: str
) -> list[list[Row]]:
    """Spy on a function and return a list recording the rows of its first argument per call."""
    calls = []
    original_function = getattr(module, function_name)

    def spy(df: DataFrame, *args):
        calls.append(df.collect())
        return original_function(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return calls


def capture_writes(
    monkeypatch: pytest.MonkeyPatch, file_format: str
) -> list[tuple[str, DataFrame]]:
    """Spy on writes in the given format and return a list recording each path and DataFrame."""
    writes = []
    original_write = getattr(DataFrameWriter, file_format)

    def spy(writer: DataFrameWriter, output_dir: str, **options) -> None:
        writes.append((output_dir, writer._df))
        original_write(writer, output_dir, **options)

    monkeypatch.setattr(DataFrameWriter, file_format, spy)
    return writes


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
