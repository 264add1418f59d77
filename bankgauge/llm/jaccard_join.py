"""Exact Jaccard similarity self-join of documents over their word shingles.

Candidates are texts that share a PartEnum signature (see ``partenum``), so there are no false
negatives. ``linking`` then verifies them against the full shingle sets. Prefix filtering drops each
text's redundant signatures, most frequent first, which prevents boilerplate and empty-subset
signatures from turning unrelated texts into candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length, when

from bankgauge.functions.windows import cumulative_frame
from bankgauge.llm.expressions import WORD_PATTERN, digest
from bankgauge.llm.frames import pack_row, unpack_row
from bankgauge.llm.linking import (
    BLOCK_NODES,
    Bucketing,
    Comparison,
    link_items,
    deduplicate_by_component,
    find_shared_buckets,
)
from bankgauge.llm.partenum import Similarity

TEXTS_PER_BATCH = 256


def link_similar_texts(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` to rows with ``doc_id`` and ``text``.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component.
    ``n_links`` counts the other rows whose similarity to it is at or above the threshold.

    A text that is null or has no words has no shingles and no links, even to identical texts.
    Duplicate rows link to each other. Null ids link normally, but ``component_id`` is null only if
    every id in the component is. Rows with the same id but different texts are compared separately.
    """
    linked_df = link_items(*_prepare_self_join(docs, similarity), block_nodes)
    return unpack_row(linked_df, "n_shingles", "component_id", "n_links")


def drop_similar_texts(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the document with the smallest id in each ``link_similar_texts`` component.

    Links aren't counted, which avoids all-pairs comparison of large near-duplicate groups.
    """
    return unpack_row(
        deduplicate_by_component(*_prepare_self_join(docs, similarity), block_nodes)
    )


def _prepare_self_join(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, Bucketing, Comparison]:
    """Return the items to link, the bucketing function and the comparison function."""
    text = col("text")
    items = pack_row(
        docs,
        id=col("doc_id"),
        content=text.cast("binary"),
        size=octet_length(text),
        digest=when(text.rlike(WORD_PATTERN), digest(text)),
        n_shingles=_shingle_count(text, similarity),
    )

    def compare_texts(texts: pa.Array) -> np.ndarray:
        return similarity.links([similarity.shingles(value.as_py()) for value in texts])

    return items, lambda texts_df: _assign_buckets(texts_df, similarity), compare_texts


def _assign_buckets(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text's shared signature buckets that remain after prefix filtering."""
    shared_df = find_shared_buckets(
        texts_df, lambda df: _compute_signatures(df, similarity)
    )
    # Bands with equal ``spare`` counts share one drop budget. This is safe: it can only drop fewer.
    frequency_window = Window.partitionBy("node", "spare").orderBy(
        desc("holders"), "bucket"
    )
    return (
        shared_df.groupBy("node", "spare", "holders", "bucket")
        .count()
        .withColumn("rank", F.sum("count").over(cumulative_frame(frequency_window)))
        .filter(col("rank") > col("spare"))
    )


def _compute_signatures(texts_df: DataFrame, similarity: Similarity) -> DataFrame:
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_BATCH):
                rows = batch.slice(start, TEXTS_PER_BATCH).to_pylist()
                signatures, spare_counts, nodes = zip(
                    *[
                        (*band, row["node"])
                        for row in rows
                        for band in similarity.signatures(
                            similarity.shingles(row["content"])
                        )
                    ]
                )
                counts = [len(band_signatures) for band_signatures in signatures]
                yield pa.record_batch(
                    {
                        "bucket": np.concatenate(signatures),
                        "node": np.repeat(nodes, counts),
                        "spare": np.repeat(spare_counts, counts),
                    }
                )

    return texts_df.mapInArrow(
        generate_signatures, "bucket long, node long, spare long"
    )


def _shingle_count(text: Column, similarity: Similarity) -> Column:
    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(similarity.shingles(doc.as_py() or b"")) for doc in texts], "int64"
        )

    return count_shingles(text.cast("binary"))
