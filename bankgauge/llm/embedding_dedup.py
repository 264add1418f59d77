"""Detect near-duplicate embeddings: lattice hashing finds candidates, exact cosine verifies them.

Candidate generation shuffles only cell ids (see ``lattice``). ``linking`` then co-locates the
candidates' vectors and counts their links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size, struct, when, xxhash64

from bankgauge.functions.numeric import finite_or_null
from bankgauge.llm.expressions import digest
from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.llm.lattice import LatticeHash
from bankgauge.llm.linking import BLOCK_NODES, link_items, find_shared_buckets

VECTORS_PER_BATCH = 1024
BYTES_PER_COMPONENT = 8


def link_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    seed: int = 0,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of vec_id, embedding and label.

    Rows are linked if their labels are equal and their double-precision cosine similarity is at
    least ``threshold``. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, more similar pairs with higher probability, and identical vectors always.
    ``component_id`` is the smallest ``vec_id`` in the row's connected component, and ``kept`` flags
    the row with that id.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to
    each other and get the same ``kept`` value. ``component_id`` is null only if every id in the
    component is null.
    """
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & forall(vector, lambda component: finite_or_null(component).isNotNull())
        & exists(vector, lambda component: component != 0)
    )
    group_key = digest("label", size(vector))
    items = pack_row(
        embeddings,
        id=col("vec_id"),
        content=struct(group_key.alias("space"), vector.alias("vector")),
        size=size(vector) * BYTES_PER_COMPONENT,
        digest=when(is_valid, digest(group_key, vector)),
    )
    max_group_size = (
        embeddings.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    lattice = LatticeHash.tuned(threshold, max_group_size, recall, seed)

    def build_adjacency(contents: pa.Array) -> np.ndarray:
        adjacency = np.zeros((len(contents), len(contents)), bool)
        for indices in _group_indices(contents.field("space")):
            unit_vectors = _normalise_vectors(contents.field("vector").take(indices))
            is_similar = unit_vectors @ unit_vectors.T >= threshold
            adjacency[np.ix_(indices, indices)] = is_similar & is_similar.T
        return adjacency

    def find_candidates(vectors: DataFrame) -> DataFrame:
        return find_shared_buckets(vectors, lambda df: _assign_cells(df, lattice))

    linked = link_items(items, find_candidates, build_adjacency, block_nodes)
    flagged = linked.withColumn("kept", col("id").eqNullSafe(col("component_id")))
    return unpack_row(flagged, "n_links", "component_id", "kept")


def _assign_cells(vectors: DataFrame, lattice: LatticeHash) -> DataFrame:
    """Emit a row for each vector's cell and probed neighbours, with separate buckets per label."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            unit_vectors = _normalise_vectors(batch["vector"])
            group_keys = batch["space"].to_numpy()[:, None]
            nodes = np.repeat(batch["node"].to_numpy(), lattice.probes + 1)
            for table in range(lattice.tables):
                buckets = lattice.cells(unit_vectors, table) + group_keys
                yield pa.record_batch({"node": nodes, "bucket": buckets.reshape(-1)})

    flattened = vectors.select(
        "node", xxhash64("content.space").alias("space"), "content.vector"
    )
    return flattened.mapInArrow(hash_batches, "node long, bucket long")


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into small batches whose vectors all have the same dimension."""
    for batch in batches:
        for indices in _group_indices(batch["vector"].value_lengths()):
            for start in range(0, len(indices), VECTORS_PER_BATCH):
                yield batch.take(indices[start : start + VECTORS_PER_BATCH])


def _group_indices(values: pa.Array) -> list[np.ndarray]:
    """Return the indices of each distinct value."""
    codes = values.dictionary_encode().indices.to_numpy()
    return [np.flatnonzero(codes == code) for code in range(codes.max(initial=-1) + 1)]


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise same-dimension vectors into matrix rows, rescaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
