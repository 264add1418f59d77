"""Shingle sets, PartEnum signatures (Arasu, Ganti and Kaushik, 2006) and intersection sizes.

Similar sets have a small symmetric difference. The shingle domain is partitioned into groups, and
each group into parts. A set gets one signature for each way to leave one part out of a group, built
from its elements in the remaining parts. With enough groups, some group contains at most one
differing element, and leaving out that element's part gives both sets the same signature.

The number of groups required depends on set size, so sizes are bucketed into bands. A pair is
matched in the band of its smaller set, so each set gets signatures for every band that the smaller
set could fall in.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from bankgauge.llm.hashing import ngram_hashes, mix64, word_hashes

PARTS_PER_GROUP = 3
BAND_RATIO = 1.5

# Extra groups, as a fraction of the minimum plus a fixed count. They provide redundant signatures.
SURPLUS_SHARE = 0.15
SURPLUS_GROUPS = 3

# Shingles in more sets than this limit are counted by matrix multiplication, in column batches.
MAX_RARE_SHINGLE_FREQUENCY = 16
COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their shingle sets' Jaccard similarity is at least ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as 64-bit hashes.

        A text with fewer than ``shingle_words`` words is a single shingle. Words are split on ASCII
        whitespace, and only A to Z are lower-cased.
        """
        words = word_hashes(text.lower().split())
        hashes = np.sort(ngram_hashes(words, min(self.shingle_words, len(words))))
        return hashes[_run_start_mask(hashes)]

    def signatures(self, shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Return a non-empty set's signatures for each band, and how many can safely be dropped.

        The set shares more than that many with every similar set. If all sets drop signatures in
        the same global order (prefix filtering), similar sets still share at least one.
        """
        size = len(shingles)
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        results = []
        for band in range(_size_band(min_match_size), _size_band(size) + 1):
            band_max_size = math.ceil(BAND_RATIO ** (band + 1))
            min_groups = self._most_differences(band_max_size) // 2 + 1
            n_groups = math.ceil(min_groups * (1 + SURPLUS_SHARE)) + SURPLUS_GROUPS
            max_diffs = self._most_differences(min(size, band_max_size))
            # A group's first difference changes all but one signature; a second changes the last.
            max_changed = max_diffs + min(max_diffs, n_groups) * (PARTS_PER_GROUP - 2)
            results.append(
                (
                    _compute_band_signatures(shingles, band, n_groups),
                    n_groups * PARTS_PER_GROUP - max_changed - 1,
                )
            )
        return results

    def links(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of similar sets, using exact integer arithmetic."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection = _intersection_sizes(shingle_sets)
        union = sizes[:, None] + sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _most_differences(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference with a similar set of equal or greater size."""
        return (
            smaller_size * self.threshold.denominator // self.threshold.numerator
            - smaller_size
        )


def _size_band(size: int) -> int:
    return int(math.log(size, BAND_RATIO))


def _compute_band_signatures(
    shingles: np.ndarray, band: int, n_groups: int
) -> np.ndarray:
    """Compute a band's signatures as sums of hashes, so leaving out a part is a subtraction."""
    part_sums = np.zeros((n_groups, PARTS_PER_GROUP), np.uint64)
    np.add.at(
        part_sums.reshape(-1), (shingles % part_sums.size).astype(np.intp), shingles
    )
    subset_sums = part_sums.sum(axis=1, keepdims=True) - part_sums
    salts = mix64(np.arange(part_sums.size, dtype=np.uint64) + (band << 40))
    return (subset_sums.reshape(-1) + salts).view(np.int64)


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    n_sets = len(shingle_sets)
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(n_sets), [len(hashes) for hashes in shingle_sets])[
        order
    ]
    columns = np.cumsum(_run_start_mask(shingles[order]))
    is_frequent = np.bincount(columns)[columns] > MAX_RARE_SHINGLE_FREQUENCY

    overlaps = np.zeros((n_sets, n_sets), np.int64)
    pending = np.flatnonzero(~is_frequent)
    for offset in range(1, MAX_RARE_SHINGLE_FREQUENCY):
        pending = pending[pending + offset < len(columns)]
        pending = pending[columns[pending + offset] == columns[pending]]
        if not len(pending):
            break
        np.add.at(
            overlaps.reshape(-1),
            set_ids[pending] * n_sets + set_ids[pending + offset],
            1,
        )
    overlaps = overlaps + overlaps.T

    set_ids = set_ids[is_frequent]
    columns = np.cumsum(_run_start_mask(columns[is_frequent])) - 1
    for start in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_PRODUCT):
        batch = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_PRODUCT]))
        incidence = np.zeros((n_sets, columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start
