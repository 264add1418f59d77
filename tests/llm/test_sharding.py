"""Tests for shuffling rows into shards."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, greatest, lit, sequence, transform

from bankgauge.llm import queries
from bankgauge.llm.sharding import (
    fisher_yates_positions,
    shuffle_into_shards,
    swap_index,
)
from tests.compare import values
from tests.llm.corpus import folder, make_table_with_ids, prose


def get_ids_in_shard_order(df, **options) -> list:
    sharded = shuffle_into_shards(df, 7, fewest_buckets=4, **options)
    return [row[-1] for row in values(sharded, "shard", "slot", "id")]


def test_positions_match_sequential_fisher_yates(spark):
    count = col("id")
    swap_indices = transform(
        sequence(lit(0), count.cast("int") - 1), lambda step: swap_index(step, count)
    )
    buckets = spark.range(1, 140).union(spark.range(5000, 5001))
    for positions, swaps in buckets.select(
        fisher_yates_positions(count, count), swap_indices
    ).collect():
        items = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            items[i], items[j] = items[j], items[i]
        assert positions == np.argsort(items).tolist()


def test_permutations_are_uniformly_distributed(spark):
    permutations = (
        spark.range(12_000).groupBy(fisher_yates_positions(lit(4), col("id"))).count()
    )
    counts = values(permutations, "count")
    assert len(counts) == 24 and 420 < counts[0] and counts[-1] < 580


def test_order_depends_on_seed_but_not_partitioning(spark):
    order = get_ids_in_shard_order(spark.range(3000, numPartitions=2))
    assert sorted(order) == list(range(3000))
    assert abs(np.corrcoef(order, range(3000))[0, 1]) < 0.06
    assert get_ids_in_shard_order(spark.range(3000).repartition(5)) == order
    assert get_ids_in_shard_order(spark.range(3000), seed=1) != order


def test_duplicate_rows_are_evenly_distributed(spark):
    df = spark.range(3000).select(greatest(col("id") - 999, lit(0)).alias("id"))
    order = get_ids_in_shard_order(df, bucket_bytes=20_000)
    assert sorted(order) == [0] * 999 + list(range(2001))
    assert all(
        70 < order[start : start + 300].count(0) < 130 for start in range(0, 3000, 300)
    )


def test_nearly_identical_rows_are_not_treated_as_duplicates(spark):
    df = spark.sql("""
        VALUES (NULL, 'a', map('k', 1), timestamp_micros(1)),
               ('a', NULL, map('k', 1), timestamp_micros(1)),
               ('a', NULL, map('k', 2), timestamp_micros(1)),
               ('a', NULL, map('k', 2), timestamp_micros(2)),
               ('a', NULL, map('k', 2), timestamp_micros(2))
        """)
    sharded = shuffle_into_shards(df, 8)
    assert Counter(map(repr, sharded.select(df.columns).collect())) == Counter(
        map(repr, df.collect())
    )
    assert values(sharded, "shard", "slot") == [(shard, 0) for shard in range(5)]


def test_shard_files_contain_all_documents_in_slot_order(spark, tmp_path):
    texts = [None, "", "é", *[prose(seed, 5) for seed in range(200)]]
    data_dir = folder(tmp_path, documents=make_table_with_ids("documents", texts))
    manifest = queries.shard_manifest(spark, data_dir, str(tmp_path / "shards"))
    encoded = enumerate(map(str.encode, texts[1:]), 1)
    assert values(manifest, "doc_id", "size", "text_crc32") == [
        (0, 1, None),
        *[(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded],
    ]
    assert values(manifest, "shard", "slot") == [
        (shard, slot) for shard in range(16) for slot in range(13 if shard < 11 else 12)
    ]
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
