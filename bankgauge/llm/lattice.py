"""Locality-sensitive hashing (LSH) of unit vectors onto the E8 lattice (Jegou et al., 2008).

E8 consists of the eight-dimensional integer vectors with an even sum, plus the same vectors shifted
by one half in every dimension. Its Voronoi cells are rounder than cubes, so nearby points collide
more often. Each hash table randomly projects a vector onto several copies of the lattice. The
vector is assigned to its own cell and to the neighbours with the nearest boundaries (multi-probe).
"""

import math
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np

from bankgauge.llm.hashing import mix64

RANK = 8

# Approximate projected distance between vectors at the threshold. Lattice points are 1.41 apart.
THRESHOLD_DISTANCE = 0.42

# Approximate factor by which each lattice copy reduces collisions between unrelated vectors.
THINNING_PER_LATTICE = 16

# Size the hash for this multiple of the vector count, so most vectors have no false positives.
SAFETY_FACTOR = 10

TRIAL_PAIRS = 20_000


def _shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to its nearest neighbours."""
    basis = np.eye(RANK)
    int_vectors = [
        sign_i * basis[i] + sign_j * basis[j]
        for i, j in combinations(range(RANK), 2)
        for sign_i, sign_j in product((1, -1), repeat=2)
    ]
    half_vectors = [
        signs for signs in product((0.5, -0.5), repeat=RANK) if sum(signs) % 2 == 0
    ]
    return np.array(int_vectors + half_vectors)


NEIGHBOURS = _shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis (Conway and Sloane, 1982)."""
    ints = _nearest_even_sum_points(points)
    halves = _nearest_even_sum_points(points - 0.5) + 0.5
    sq_dists = [
        ((points - coset) ** 2).sum(axis=-1, keepdims=True) for coset in (ints, halves)
    ]
    return np.where(sq_dists[0] <= sq_dists[1], ints, halves)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(RANK) == np.abs(error).argmax(axis=-1, keepdims=True)
    has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (is_max_error & has_odd_sum) * np.where(error < 0, -1, 1)


@dataclass(frozen=True)
class LatticeHash:
    """LSH with ``tables`` tables, each using ``lattices`` E8 copies and ``probes`` extra cells."""

    threshold: float
    lattices: int
    probes: int
    tables: int = 1
    seed: int = 0

    @classmethod
    def tuned(
        cls, threshold: float, n_vectors: int, recall: float, seed: int = 0
    ) -> "LatticeHash":
        """Build a hash sized for ``n_vectors`` vectors, with enough tables to reach ``recall``.

        The recall applies to pairs exactly at the threshold; it is higher for closer pairs.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        n_lattices = math.ceil(
            math.log(SAFETY_FACTOR * max(n_vectors, 1), THINNING_PER_LATTICE)
        )
        single_table = cls(threshold, n_lattices, probes=2 * n_lattices, seed=seed)
        n_tables = math.ceil(
            math.log(1 - recall) / math.log(1 - single_table._chance_to_meet())
        )
        return replace(single_table, tables=n_tables)

    def cells(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return one row of 64-bit cell ids per unit vector for the given hash table."""
        input_dim = vectors.shape[1]
        proj_dim = self.lattices * RANK
        rng = np.random.default_rng([self.seed, table_index, input_dim])
        scale = THRESHOLD_DISTANCE / math.sqrt(RANK * 2 * (1 - self.threshold))
        points = vectors @ rng.normal(0, scale, (input_dim, proj_dim)) + rng.uniform(
            0, 2, proj_dim
        )
        cell_ids = self._probe(points.reshape(-1, self.lattices, RANK))
        return (mix64(cell_ids) + table_index).view(np.int64)

    def _probe(self, points: np.ndarray) -> np.ndarray:
        """Return the ids of each (lattices x 8) point's cell and its nearest neighbouring cells."""
        centres = nearest_points(points)
        projections = ((points - centres) @ NEIGHBOURS.T).reshape(len(points), -1)
        nearest = np.argpartition(-projections, self.probes, axis=1)[:, : self.probes]
        # A cell id is a random linear hash of the coordinates, so each offset adds a fixed delta.
        coeffs = mix64(np.arange(1, self.lattices * RANK + 1, dtype=np.uint64)).view(
            np.int64
        )
        ids = (2 * centres).astype(np.int64).reshape(len(points), -1) @ coeffs
        deltas = coeffs.reshape(-1, RANK) @ (2 * NEIGHBOURS).astype(np.int64).T
        return np.column_stack([ids, ids[:, None] + deltas.reshape(-1)[nearest]]).view(
            np.uint64
        )

    def _chance_to_meet(self) -> float:
        """Estimate by simulation the per-table collision probability of a pair at the threshold."""
        rng = np.random.default_rng(self.seed)
        points = rng.uniform(0, 2, (TRIAL_PAIRS, self.lattices, RANK))
        perturbed = points + rng.normal(
            0, THRESHOLD_DISTANCE / math.sqrt(RANK), points.shape
        )
        n_collisions = sum(
            (self._probe(left)[:, :, None] == self._probe(right)[:, None])
            .any(axis=(1, 2))
            .sum()
            for left, right in zip(
                np.array_split(points, 20), np.array_split(perturbed, 20)
            )
        )
        return max(n_collisions, 1) / (TRIAL_PAIRS + 1)
