"""A two-pass uniform shuffle of a corpus into shards with equal row counts.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of the corpus, which is split into shards. No global sort is needed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    first,
    floor,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from bankgauge.functions.windows import preceding_frame
from bankgauge.llm.expressions import digest, let
from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.session import checkpointed

BUCKET_BYTES = 64 * 1024 * 1024

# Ensures that even small corpora are distributed across many tasks.
MIN_BUCKETS = 4096

# Per-row overhead on top of the values' size. It also bounds the number of rows per bucket.
ROW_OVERHEAD_BYTES = 256

# Duplicates are exploded in batches of this size to spread heavily repeated rows across tasks.
COPIES_PER_RUN = 64


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    fewest_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Shard row counts differ by at most one, and each partition is sorted by shard and slot.
    The result depends on the row values and the arguments, not on partitioning or retries.

    Any schema is supported and any column may be null. Duplicate rows are kept and shuffled
    independently, so copies of an upsampled document aren't clustered together.
    With fewer rows than shards, the last shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    records = _with_row_identity(df)
    row_stats = checkpointed(
        records.groupBy("identity").agg(
            F.count("*").alias("copies"), F.sum("size").alias("size")
        )
    )
    num_distinct, num_rows, size = row_stats.agg(
        F.count("*"), F.sum("copies"), F.sum("size")
    ).first()
    num_buckets = max(fewest_buckets, math.ceil((size or 0) / bucket_bytes))
    bucket = pmod(xxhash64(lit(seed), "identity", "copy"), lit(num_buckets)).alias(
        "bucket"
    )

    if num_distinct == num_rows:
        numbered = records.withColumn("copy", lit(0).cast("long"))
    else:
        deduplicated = records.groupBy("identity").agg(
            first("row").alias("row"), F.count("*").alias("copies")
        )
        numbered = _explode_copies(deduplicated)
    row_index = (
        row_number().over(Window.partitionBy("bucket").orderBy("identity", "copy")) - 1
    )
    bucketed = numbered.select("row", "identity", "copy", bucket).withColumn(
        "arrival", row_index
    )

    # Both sides are partitioned by bucket, so this join needs no extra shuffle.
    permutations = _compute_bucket_permutations(
        _explode_copies(row_stats).groupBy(bucket).count(), seed
    )
    permuted = bucketed.join(permutations.hint("merge"), "bucket").select(
        "row", (col("start") + col("places")[col("arrival")]).alias("position")
    )
    sharded = permuted.withColumns(
        _shard_columns(col("position"), num_rows or 0, shards)
    )
    return unpack_row(sharded, "shard", "slot").sortWithinPartitions("shard", "slot")


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write shuffled rows as Parquet to new ``<path>/shard=<n>`` partitions and read them back."""
    sharded = shuffle_into_shards(df, shards, seed)
    sharded.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates_positions(count: Column, seed: Column) -> Column:
    """Return the final positions of ``count`` items when step k swaps k with ``swap_index(k)``.

    Spark arrays are immutable, so the swaps aren't applied sequentially. Step k makes two writes:
    write 2k moves the item at the swap index to position k, and write 2k + 1 moves item k to the
    swap index. An item stays until the next write to its position, whose step moves it again.
    Resolving these chains by pointer doubling gives the same permutation in O(n log n).
    """

    def position_of(write: Column) -> Column:
        step = shiftright(write, 1)
        return when(write % 2 == 0, step).otherwise(swap_index(step, seed))

    def build_pointers(sorted_writes: Column) -> Column:
        def link_to_next(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_writes, index + 1)
            successor = when(
                next_entry["place"] == entry["place"], next_entry["write"] - 1
            )
            return struct(
                entry["write"], coalesce(successor, entry["write"]).alias("onward")
            )

        return sort_array(transform(sorted_writes, link_to_next))["onward"]

    last_index = count.cast("int") - 1
    writes = transform(
        sequence(lit(0), 2 * last_index + 1),
        lambda write: struct(position_of(write).alias("place"), write.alias("write")),
    )
    chain_ends = aggregate(
        sequence(lit(0), floor(log2(count))),
        let(sort_array(writes), build_pointers),
        lambda pointers, _: transform(pointers, lambda pointer: pointers[pointer]),
    )
    indices = sequence(lit(0), last_index)
    return let(
        chain_ends,
        lambda ends: transform(indices, lambda k: position_of(ends[2 * k + 1])),
    )


def swap_index(step: Column, seed: Column) -> Column:
    """Return the index, from 0 to ``step`` inclusive, that this Fisher-Yates step swaps with."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def _with_row_identity(df: DataFrame) -> DataFrame:
    """Pack each ``row`` and add an ``identity`` hash of its values and its estimated ``size``."""
    values = [col("row")[name] for name in df.columns]
    serialised = [
        value if dtype in ("string", "binary") else _serialise_value(value)
        for value, (_, dtype) in zip(values, df.dtypes)
    ]
    sizes = [coalesce(octet_length(value), lit(0)).cast("long") for value in serialised]
    # Hash functions skip nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    row_hash = digest(*serialised, *[value.isNull() for value in values])
    return pack_row(df).withColumns(
        {"identity": row_hash, "size": sum(sizes, lit(ROW_OVERHEAD_BYTES))}
    )


def _serialise_value(value: Column) -> Column:
    """Serialise a value of any type to JSON so that distinct values give distinct strings."""
    micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = {
        "timestampFormat": f"{micros_format}XXX",
        "timestampNTZFormat": micros_format,
    }
    return to_json(array(value), options)


def _explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows with a zero-based ``copy`` index."""
    copies, start = col("copies"), col("run")
    batches = df.withColumn(
        "run", explode(sequence(lit(0), copies - 1, lit(COPIES_PER_RUN)))
    )
    rebalanced = batches.filter(start == 0).union(
        batches.filter(start > 0).repartition("identity", "run")
    )
    return rebalanced.withColumn(
        "copy", explode(sequence(start, least(start + COPIES_PER_RUN, copies) - 1))
    )


def _compute_bucket_permutations(bucket_counts: DataFrame, seed: int) -> DataFrame:
    """Compute each bucket's offset and permutation. Only the counts go to a single partition."""
    offset = coalesce(
        F.sum("count").over(preceding_frame(Window.orderBy("bucket"))), lit(0)
    )
    with_offsets = bucket_counts.withColumn("start", offset).repartition("bucket")
    positions = fisher_yates_positions(col("count"), xxhash64(lit(seed), "bucket"))
    return with_offsets.select("bucket", "start", positions.alias("places"))


def _shard_columns(position: Column, num_rows: int, shards: int) -> dict[str, Column]:
    """Split positions into contiguous shards, distributing the remainder over the first shards."""
    base_size, remainder = divmod(num_rows, shards)
    in_larger = position < remainder * (base_size + 1)
    shard = when(
        in_larger, call_function("div", position, lit(base_size + 1))
    ).otherwise(call_function("div", position - remainder, lit(max(base_size, 1))))
    offset = shard * base_size + least(shard, lit(remainder))
    return {"shard": shard.cast("int"), "slot": position - offset}
