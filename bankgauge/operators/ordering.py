"""Distributed row numbers and running totals for groups too large for one task.

A window function processes a whole group in one task. These operators range-partition the rows
instead, compute within each partition, and add an offset from the preceding partitions. The
partitioned data is checkpointed because range bounds are sampled and must match in both passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from bankgauge.functions.windows import preceding_frame, cumulative_frame
from bankgauge.session import checkpointed


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, dtype: str = "int"
) -> DataFrame:
    """Prepend a global, 1-based row number column. ``order`` must not have ties."""
    partitioned = _range_partition(df, order)
    # Only one summary row per partition is collected to the driver.
    stats_df = partitioned.groupBy("_slice").agg(count("*"), F.min("_place"))
    partition_stats = {
        index: (size, first_id) for index, size, first_id in stats_df.collect()
    }
    offsets, preceding_rows = [], 0
    for index in range(max(partition_stats, default=0) + 1):
        size, first_id = partition_stats.get(index, (0, 0))
        offsets.append(preceding_rows + 1 - first_id)
        preceding_rows += size
    row_number = col("_place") + lit(offsets)[col("_slice")]
    return partitioned.select(row_number.cast(dtype).alias(output_col), *df.columns)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Sequence[str],
    ahead: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lead values per key. Keys must be non-null and ``order`` tie-free.

    Adds ``running_<column>``, including the current row, for each column in ``totals``, and
    ``next_<column>``, the next row's value, for each column in ``ahead`` (which must be non-null).
    """
    partitioned = _range_partition(df, [*keys, *order])
    offsets = _compute_partition_offsets(partitioned, keys, totals, ahead)
    joined = partitioned.join(broadcast(offsets), ["_slice", *keys], "left")
    window = Window.partitionBy("_slice", *keys).orderBy("_place")

    def running_total(name: str) -> Column:
        total = F.sum(name).over(cumulative_frame(window)) + coalesce(
            f"_before_{name}", lit(0)
        )
        return total.alias(f"running_{name}")

    def lead_value(name: str) -> Column:
        return coalesce(lead(name).over(window), f"_after_{name}").alias(f"next_{name}")

    return joined.select(
        *df.columns, *map(running_total, totals), *map(lead_value, ahead)
    )


def _compute_partition_offsets(
    partitioned: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str],
    ahead: Sequence[str],
) -> DataFrame:
    """Compute each key's totals from earlier partitions and its first values in the next one.

    Only a partition's first and last keys can span partitions, so the result has at most two rows
    per partition regardless of input size.
    """
    key_hash = xxhash64(*keys)
    boundary_hashes = array(min_by(key_hash, "_place"), max_by(key_hash, "_place"))
    partition_bounds = partitioned.groupBy("_slice").agg(boundary_hashes.alias("ends"))
    boundary_keys = partition_bounds.select(explode("ends").alias("_end"))
    partial_aggs = (
        partitioned.join(broadcast(boundary_keys), key_hash == col("_end"), "left_semi")
        .groupBy("_slice", *keys)
        .agg(
            *[F.sum(name).alias(name) for name in totals],
            *[min_by(name, "_place").alias(name) for name in ahead],
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    return partial_aggs.select(
        "_slice",
        *keys,
        *[
            F.sum(name).over(preceding_frame(window)).alias(f"_before_{name}")
            for name in totals
        ],
        *[lead(name).over(window).alias(f"_after_{name}") for name in ahead],
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding partition ID ``_slice`` and row ID ``_place``.

    Row IDs are consecutive within each partition.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpointed(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
