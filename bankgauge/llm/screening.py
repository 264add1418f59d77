"""Bloom filter pre-filtering that keeps non-matching rows out of shuffles.

A lookup table of duplicates or leaks grows with the corpus and soon becomes too large to broadcast.
A split-block Bloom filter of its keys has a bounded size, so it can always be broadcast. It has no
false negatives; more keys only add false positives, which affect performance but not correctness.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from bankgauge.operators.joins import (
    MAX_BROADCAST_BYTES,
    union_by_name,
    estimate_size_bytes,
    salted_join,
)
from bankgauge.session import checkpointed

# A key sets one bit in each 64-bit word of its block. Six bits of its hash select that bit.
WORDS_PER_BLOCK = 4
ADDRESS_BITS = 6

# This load factor gives a false positive rate of about 1 in 3,000.
KEYS_PER_BLOCK = 8

# Caps the filter at 32 MB. The false positive rate is 3% at 35 million keys, 50% at 125 million.
MOST_BLOCKS = 2**20


def with_bloom_membership(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``listed``, which is true if the row's ``key`` is in ``keys`` or is a false positive.

    ``rows`` is not shuffled. Null keys never match. ``keys`` is scanned twice.
    """
    num_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MOST_BLOCKS)
    hashed = xxhash64(lit(num_blocks), key)
    block_index = (
        shiftrightunsigned(hashed, WORDS_PER_BLOCK * ADDRESS_BITS) % num_blocks
    )
    masks = {}
    for word in range(WORDS_PER_BLOCK):
        offset = (
            shiftrightunsigned(hashed, word * ADDRESS_BITS) % 2**ADDRESS_BITS
        ).cast("int")
        masks[f"_word{word}"] = call_function("shiftleft", lit(1).cast("long"), offset)
    bloom_filter = keys.groupBy(block_index.alias("_block")).agg(
        *[bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    )
    might_contain = coalesce(all_bits_set & col(key).isNotNull(), lit(False))
    return (
        rows.withColumn("_block", block_index)
        .join(broadcast(checkpointed(bloom_filter)), "_block", "left")
        .select(*rows.columns, might_contain.alias("listed"))
    )


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run an exact ``inner``, ``semi`` or ``left`` join, optimised for few matching rows.

    A lookup of at most ``limit`` bytes is broadcast. A larger one uses a salted join on only the
    rows that pass a Bloom filter of its keys.
    """
    materialised = checkpointed(lookup)
    if estimate_size_bytes(materialised) <= limit:
        return rows.join(broadcast(materialised), key, how)
    flagged = with_bloom_membership(rows, materialised, key)
    joined = salted_join(
        flagged.filter("listed").drop("listed"), materialised, [key], spread_by, how
    )
    if how == "left":
        return union_by_name([joined, flagged.filter(~col("listed")).drop("listed")])
    return joined
