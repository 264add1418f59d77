"""Union and join helpers, including joins on skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_entries,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from bankgauge.functions.numeric import sum_columns
from bankgauge.session import SHUFFLE_PARTITIONS_SETTING, checkpointed

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 16

# Use several salts per partition so that hash partitioning distributes them evenly.
SALTS_PER_PARTITION = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left-sided join, salting keys with a hash of the ID column ``spread_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys stay cheap
    and hot keys don't need to be known in advance.
    """
    num_salts = (
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
        * SALTS_PER_PARTITION
    )
    salted = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Checkpoint ``lookup`` and broadcast it if it fits ``limit`` bytes, else use ``salted_join``.

    Adaptive query execution also broadcasts a small side, but only after shuffling the large one.
    """
    checkpointed_lookup = checkpointed(lookup)
    if estimate_size_bytes(checkpointed_lookup) <= limit:
        return rows.join(broadcast(checkpointed_lookup), list(keys), how)
    return salted_join(rows, checkpointed_lookup, keys, spread_by, how)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes. Triggers one full scan."""
    row_size = sum_columns(
        [
            _estimate_value_bytes(col(field.name), field.dataType)
            for field in rows.schema
        ]
    )
    return rows.agg(F.sum(row_size)).first()[0] or 0


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes, including nested values."""
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    payload_bytes = lit(0).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = octet_length(value).cast("long")
    elif isinstance(dtype, StructType):
        payload_bytes = sum_columns(
            [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ]
        )
    elif isinstance(dtype, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, element: acc
            + _estimate_value_bytes(element, dtype.elementType),
        )
    return coalesce(payload_bytes, lit(0)) + BYTES_PER_FIELD
