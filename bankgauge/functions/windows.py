"""Window specifications and frames shared across operators."""

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import xxhash64


def hash_sorted_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``, with a leading hash to sort unordered rows faster.

    Spark sorts fastest on the eight-byte prefix of the first column. A leading hash resolves most
    comparisons within that prefix, whereas long, similar bank names would not.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def bank_daily_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by bank and ``extra_keys``, ordered by trade date."""
    return Window.partitionBy("bank", *extra_keys).orderBy("trade_date")


def bank_quarterly_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by bank and ``extra_keys``, ordered by year and quarter."""
    return Window.partitionBy("bank", *extra_keys).orderBy("year", "quarter")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row through the current row of an ordered window."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row of an ordered window."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the full-partition frame. Keeping the order lets it share a pass with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
