"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter encodes the member keys. The second encodes the first filter's false positives
among the rest of the universe, the third encodes the second's false positives among the members,
and so on until a filter has none. Lookups are exact for keys in that universe and run as a column
expression, so they need no join or shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    forall,
    getbit,
    lit,
    sequence,
    shiftrightunsigned,
    split,
    xxhash64,
)

from bankgauge.session import checkpointed

WORD_BITS = 64

# Each level costs a few Spark jobs, so spend extra bits on a lower false positive rate to get
# fewer levels.
ERROR_RATE = 1 / 32
MAX_CASCADE_BYTES = 32 * 1024 * 1024


class CascadeTooLarge(ValueError):
    """Raised when the cascade would be too large to send to every task."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, in which each key sets ``hashes`` bits."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def might_hold(self, key: Column) -> Column:
        # Spark constant-folds this; a list literal would be built element by element.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_bit_set(hash_index: Column) -> Column:
            word_index, bit_index = _bit_address(
                key, hash_index, self.seed, len(self.words)
            )
            return getbit(words[word_index], bit_index) == 1

        return forall(sequence(lit(1), lit(self.hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters, each encoding the false positives of the previous one."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        """Test whether the key is a member. Exact for the universe the cascade was built over."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_hold(key) & ~is_member
        return is_member


def build_cascade(
    members_df: DataFrame,
    universe_df: DataFrame,
    universe_size: int,
    largest_bytes: int = MAX_CASCADE_BYTES,
    error_rate: float = ERROR_RATE,
) -> BloomCascade:
    """Build a cascade that distinguishes keys in ``members_df`` from the rest of ``universe_df``.

    Both DataFrames have a single ``key`` column and may contain duplicates. The universe is scanned
    once. ``universe_size`` is an estimate, used only to size the first level so that it yields
    about as many false positives as there are members. The cascade therefore grows with the member
    count, but only logarithmically with the universe. Raises ``CascadeTooLarge`` before collecting
    a level that would take the cascade above ``largest_bytes``.
    """
    levels: list[BloomFilter] = []
    include_df = checkpointed(members_df.distinct())
    exclude_df = universe_df
    while num_keys := include_df.count():
        fp_rate = (
            error_rate if levels else min(error_rate, num_keys / max(universe_size, 1))
        )
        num_hashes = max(1, round(-math.log2(fp_rate)))
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / WORD_BITS)
        if (
            num_words + sum(len(level.words) for level in levels)
        ) * WORD_BITS > largest_bytes * 8:
            raise CascadeTooLarge(
                f"The list needs a cascade of more than {largest_bytes} bytes"
            )
        level = _build_bloom_filter(include_df, num_words, num_hashes, seed=len(levels))
        false_positives_df = exclude_df.filter(level.might_hold(col("key")))
        if not levels:
            false_positives_df = false_positives_df.distinct().join(
                include_df, "key", "left_anti"
            )
        levels.append(level)
        include_df, exclude_df = checkpointed(false_positives_df), include_df
    return BloomCascade(tuple(levels))


def _build_bloom_filter(
    keys: DataFrame, num_words: int, num_hashes: int, seed: int
) -> BloomFilter:
    exploded_df = keys.withColumn("attempt", explode(sequence(lit(1), lit(num_hashes))))
    word_index, bit_index = _bit_address(col("key"), col("attempt"), seed, num_words)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    words_by_index = dict(exploded_df.groupBy(word_index).agg(bit_or(mask)).collect())
    return BloomFilter(
        tuple(words_by_index.get(i, 0) for i in range(num_words)), num_hashes, seed
    )


def _bit_address(
    key: Column, hash_index: Column, seed: int, num_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit index, taken from the high and low bits of a single hash."""
    hash_value = xxhash64(lit(seed), hash_index, key)
    word_index = shiftrightunsigned(hash_value, WORD_BITS.bit_length()) % num_words
    return word_index.cast("int"), hash_value.bitwiseAND(WORD_BITS - 1).cast("int")
