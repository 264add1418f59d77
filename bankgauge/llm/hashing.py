"""Word and n-gram hashes as NumPy arrays, deterministic across machines and runs."""

from collections.abc import Iterator, Sequence

import numpy as np
import xxhash

# The SplitMix64 multipliers, and 2^64 divided by the golden ratio.
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Text is hashed in chunks of this many characters to bound memory use on very large inputs.
STRETCH_CHARACTERS = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, order: int) -> np.ndarray:
    """Hash each n-gram of ``order`` consecutive hashes. Shorter input gives an empty array."""
    rolling_hashes = hashes
    for offset in range(1, order):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + hashes[offset:]
    return mix64(rolling_hashes)


def character_ngrams(text: str, orders: range) -> Iterator[np.ndarray]:
    """Yield hashes of all character n-grams, one chunk at a time. Callers should use the high bits."""
    for start in range(0, len(text), STRETCH_CHARACTERS):
        chunk = text[start : start + STRETCH_CHARACTERS + orders[-1] - 1]
        code_points = (
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
        )
        hashes = [code_points * GOLDEN_GAMMA]
        for offset in range(1, orders[-1]):
            hashes.append((hashes[-1][:-1] + code_points[offset:]) * MIX_MULTIPLIER_1)
        yield np.concatenate(
            [hashes[order - 1][:STRETCH_CHARACTERS] for order in orders]
        )


def bucket_counts(
    hash_chunks: Iterator[np.ndarray], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign hashes to 2^bits buckets and return the non-empty buckets and their counts."""
    buckets = np.empty(0, np.int32)
    counts = np.empty(0, np.int64)
    for hashes in hash_chunks:
        new_buckets, new_counts = np.unique(
            (hashes >> (64 - bits)).astype(np.int32), return_counts=True
        )
        if len(buckets):
            totals = np.bincount(np.r_[buckets, new_buckets], np.r_[counts, new_counts])
            new_buckets = np.flatnonzero(totals).astype(np.int32)
            new_counts = totals[new_buckets]
        buckets, counts = new_buckets, new_counts
    return buckets, counts.astype(np.float32)
