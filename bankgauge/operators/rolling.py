"""Rolling statistics over the last n rows of an ordered window, at O(log n) cost per row.

Spark re-aggregates a sliding frame for every row, so a 200-day average takes 200 steps. These
operators merge smaller blocks with ``lag`` instead: 200 rows are four blocks of 50, each made of
two blocks of 25, and so on. Nothing is subtracted from a running total, so each result depends
only on the rows in its window. The result is null if the window is incomplete or contains a null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lag, lit, sqrt, try_divide

from bankgauge.functions.numeric import sum_columns

MAX_BLOCKS_PER_STEP = 10


def with_rolling_means(
    df: DataFrame, window: WindowSpec, column: str, lengths: Mapping[str, int]
) -> DataFrame:
    """Add rolling means of ``column``. ``lengths`` maps output columns to window sizes in rows."""
    block_size = 0
    for output_col, length in sorted(lengths.items(), key=lambda item: item[1]):
        if not block_size or length % block_size:
            df = df.withColumn("_sum", col(column))
            block_size = 1
        for count in _block_merge_factors(length // block_size):
            df = df.withColumn(
                "_sum",
                sum_columns(_lagged_block_values("_sum", count, block_size, window)),
            )
            block_size *= count
        df = df.withColumn(output_col, col("_sum") / length)
    return df.drop("_sum")


def with_rolling_stddev(
    df: DataFrame, window: WindowSpec, column: str, length: int, output_col: str
) -> DataFrame:
    """Add the rolling sample standard deviation of ``column`` over ``length`` rows.

    Each block tracks its mean and sum of squared deviations, which merge without catastrophic
    cancellation (Chan, Golub and LeVeque, 1979). Constant values give exactly 0.
    """
    merged = df.withColumns({"_mean": col(column), "_squares": lit(0.0)})
    block_size = 1
    for count in _block_merge_factors(length):
        mean_cols = [f"_mean_{block}" for block in range(count)]
        lagged = dict(
            zip(mean_cols, _lagged_block_values("_mean", count, block_size, window))
        )
        if block_size > 1:
            lagged["_squares"] = sum_columns(
                _lagged_block_values("_squares", count, block_size, window)
            )
        latest_mean, *prior_means = map(col, mean_cols)
        mean = (
            latest_mean
            + sum_columns(prior - latest_mean for prior in prior_means) / count
        )
        deltas = [col(name) - col("_mean") for name in mean_cols]
        sum_sq = (
            col("_squares")
            + sum_columns(delta * delta for delta in deltas) * block_size
        )
        merged = merged.withColumns(lagged).withColumn("_mean", mean)
        merged = merged.withColumn("_squares", sum_sq)
        block_size *= count
    stddev = sqrt(try_divide(col("_squares"), lit(length - 1)))
    return merged.select(*df.columns, stddev.alias(output_col))


def _lagged_block_values(
    column: str, count: int, size: int, window: WindowSpec
) -> list[Column]:
    """Return ``column`` at the end of each of the last ``count`` blocks of ``size`` rows."""
    return [col(column), *(lag(column, size * i).over(window) for i in range(1, count))]


def _block_merge_factors(length: int) -> list[int]:
    """Factor ``length`` into the number of blocks to merge at each step."""
    if length < 1:
        raise ValueError("A window must hold at least one row")
    factors = []
    while length > 1:
        divisors = (
            count for count in range(MAX_BLOCKS_PER_STEP, 1, -1) if length % count == 0
        )
        factors.append(next(divisors, length))
        length //= factors[-1]
    return factors
