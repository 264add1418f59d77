"""Tests for embedding deduplication and the lattice hashing that generates candidate pairs."""

import math

import numpy as np
import pytest

from bankgauge.llm import queries
from bankgauge.llm.embedding_dedup import link_similar_vectors
from bankgauge.llm.lattice import NEIGHBOURS, LatticeHash, nearest_points
from tests.compare import assert_same_rows, values
from tests.llm.corpus import brute_force_components, folder, run_specification, table


def random_unit_vectors(count: int, seed: int, dimensions: int = 64) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = random_unit_vectors(len(vectors), seed, vectors.shape[1])
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(vectors: np.ndarray):
    return table(
        "embeddings", [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (3000, 8))
    decoded = nearest_points(points)
    assert (
        len(np.unique(NEIGHBOURS, axis=0)) == 240
        and ((NEIGHBOURS**2).sum(axis=1) == 2).all()
    )
    assert (decoded.sum(axis=1) % 2 == 0).all() and (
        decoded % 1 == decoded[:, :1] % 1
    ).all()
    neighbour_sq_errors = ((points - decoded)[:, None] - NEIGHBOURS) ** 2
    assert (
        ((points - decoded) ** 2).sum(axis=1)
        <= neighbour_sq_errors.sum(axis=2).min(axis=1)
    ).all()


@pytest.mark.parametrize("corpus_size", [1_000, 1_000_000])
def test_lattice_hash_has_high_recall_at_threshold_and_few_false_positives(corpus_size):
    lattice = LatticeHash.tuned(0.93, corpus_size, recall=0.99)
    vectors = random_unit_vectors(1000, 1)
    original_cells, rotated_cells = (
        np.hstack(
            [lattice.cells(batch, table_index) for table_index in range(lattice.tables)]
        )
        for batch in (vectors, rotate_vectors(vectors, 0.93, 2))
    )
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(original_cells, rotated_cells)])
        >= 0.98
    )
    _, cell_sizes = np.unique(original_cells, return_counts=True)
    assert (cell_sizes * (cell_sizes - 1)).sum() / 1000**2 * corpus_size < 3


def test_recall_just_above_the_threshold_and_no_link_just_below():
    vectors = random_unit_vectors(600, 3)
    rotated = [
        rotate_vectors(vectors[:300], 0.9301, 4),
        rotate_vectors(vectors[300:], 0.9299, 5),
    ]
    linked_df = link_similar_vectors(embeddings(np.vstack([vectors, *rotated])))
    duplicates = values(linked_df.filter("NOT kept"), "vec_id", "component_id")
    assert (
        set(duplicates) <= {(600 + i, i) for i in range(300)}
        and len(duplicates) >= 0.97 * 300
    )


def test_large_sparse_cluster_matches_brute_force_across_blocks():
    centres = np.repeat(random_unit_vectors(2, 6), [200, 30], axis=0)
    vectors = np.vstack(
        [rotate_vectors(centres, 0.962, 7), centres[-40:], random_unit_vectors(100, 8)]
    )
    cosines = vectors @ vectors.T
    linked_df = link_similar_vectors(
        embeddings(vectors), recall=0.99999, block_nodes=16
    )
    assert values(
        linked_df, "vec_id", "n_links", "component_id"
    ) == brute_force_components(range(len(vectors)), lambda i, j: cosines[i, j] >= 0.93)


def test_does_not_link_invalid_vectors_or_different_labels_or_dimensions(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *[([1.0, 2.0], 1), ([2.0, 4.1], 1), ([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)],
        *[([1.0, 2.0], None)] * 2,
        *[(vector, 1) for vector in invalid_vectors * 2],
    ]
    input_df = table(
        "embeddings", [(i, *row) for i, row in enumerate(rows)] + [(0, *rows[0])]
    )
    data_dir = folder(tmp_path, embeddings=input_df)
    linked_df = queries.near_duplicate_vectors(spark, data_dir)
    assert values(linked_df, *linked_df.columns) == [
        *[(0, 2, 0, True), (0, 2, 0, True), (1, 2, 0, False)],
        *[(i, 0, i, True) for i in range(2, len(rows))],
    ]
    assert_same_rows(linked_df, run_specification(data_dir, "near_duplicate_vectors"))


def test_links_vectors_of_extreme_magnitude_by_direction():
    rows = [(0, [1e300, 2e300], 1), (1, [1e-300, 2e-300], 1), (2, [-1e300, -2e300], 1)]
    assert values(link_similar_vectors(table("embeddings", rows)), "component_id") == [
        0,
        0,
        2,
    ]
