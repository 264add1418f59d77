"""Tests for mixing sources to target weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set

from bankgauge.llm import queries
from bankgauge.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from tests.compare import values
from tests.llm.corpus import folder, table


def documents(sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("w " * size, "en", source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return table("documents", [(i, *row) for i, row in enumerate(rows)])


def test_weights_cycle_by_code_point_with_null_last():
    docs = documents(
        {None: [1], "a": [1], "B": [1], "é": [1], "": [1], "a2": [1], "a10": [1]}
    )
    assert dict(
        values(assign_cyclic_weights(docs, [5, 2, 1]), "source", "weight")
    ) == dict(zip(["", "B", "a", "a10", "a2", "é", None], [5, 2, 1, 5, 2, 1, 5]))


def test_redistributes_excess_budget_from_capped_sources(spark, tmp_path):
    # Budget of 1,000 words: a hits its cap immediately, b only with a's excess, and d has no capacity.
    docs = documents({"a": [10], "b": [100], "c": [400, 390], "d": [0], None: [100]})
    plan_df = queries.source_mix(spark, folder(tmp_path, documents=docs))
    assert dict(values(plan_df, "source", "target")) == pytest.approx(
        {"a": 30, "b": 300, "c": 370, "d": 0, None: 300}
    )
    assert values(plan_df.filter("source < 'c'"), "size", "source_size", "taken") == [
        (10, 10, 30),
        (100, 100, 300),
    ]


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [None, "", " \t\n\x0b\x0c\r", "a\N{NO-BREAK SPACE}b\x1fc", " a\x0bb  c\n"]
    docs = table("documents", enumerate(texts))
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert values(plan_df, "doc_id", "size") == list(enumerate([0, 0, 0, 1, 3]))


def test_copies_per_document_are_floor_or_ceiling_of_sampling_rate(spark):
    rng = random.Random(1)
    counts = {"big": 2000, "mid": 600, "small": 40, "unwanted": 50}
    docs = documents(
        {name: rng.choices(range(1, 80), k=counts[name]) for name in counts}
    )
    weights_df = spark.sql(
        "VALUES ('big', 10D), ('mid', 15D), ('mid', 5D), ('small', 1D), ('unwanted', double('nan'))"
    ).toDF("source", "weight")
    config = MixConfig(share=0.8)
    plan_df = plan_mix(docs, weights_df, config)
    source_stats_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum(col("size") * col("copies")), collect_set("copies"), avg("copies")
    )
    for (
        source,
        size,
        target,
        sampled_size,
        copies,
        mean_copies,
    ) in source_stats_df.collect():
        assert sampled_size == pytest.approx(target, rel=0.01)
        assert set(copies) == {math.floor(target / size), math.ceil(target / size)}
        assert mean_copies == pytest.approx(target / size, abs=0.1)
        assert (target == 0) == (source == "unwanted")

    mixed_df = mix(docs.repartition(3), weights_df, config)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        dict(values(plan_df, "doc_id", "copies"))
    )
