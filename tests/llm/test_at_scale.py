"""Tests for large-corpus code paths and the query plans of JVM-only operators."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from bankgauge.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    linking,
    mixing,
    screening,
    sharding,
)
from bankgauge.llm.frames import with_group_aggregates
from bankgauge.operators.joins import broadcast_or_salted_join
from tests.compare import values
from tests.llm.corpus import apply_random_edits, make_table_with_ids, prose, table
from tests.llm.test_html_extraction import make_page_without_semantic_markup
from tests.spies import get_query_plan


@pytest.fixture
def docs():
    texts = [apply_random_edits(prose(i % 20, 80), i % 3, i) for i in range(90)] + [
        None,
        "",
    ]
    return table(
        "documents", [(i, text, "en", "ab"[i % 3 % 2]) for i, text in enumerate(texts)]
    )


def rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


def test_results_match_with_broadcast_disabled(docs, monkeypatch, settings):
    pages = [
        (
            i,
            f"http://{i % 2}.example/",
            make_page_without_semantic_markup(i, [prose(i)]),
        )
        for i in range(12)
    ]
    jobs = [
        lambda: jaccard_join.link_similar_texts(docs),
        lambda: jaccard_join.drop_similar_texts(docs),
        lambda: decontamination.find_leaks(
            docs, make_table_with_ids("benchmark", [prose(3, 30)])
        ),
        lambda: mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, [1, 2])),
        lambda: html_extraction.extract_main_text(table("pages", pages)),
    ]

    def run_jobs() -> list:
        with ThreadPoolExecutor(len(jobs)) as pool:
            return list(pool.map(lambda job: sorted(job().collect()), jobs))

    broadcast_results = run_jobs()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(broadcast_or_salted_join, "__defaults__", ("inner", -1))
    monkeypatch.setattr(screening.sparse_join, "__defaults__", ("inner", -1))
    monkeypatch.setattr(screening, "MOST_BLOCKS", 1)
    assert run_jobs() == broadcast_results


def test_group_aggregates_spread_skewed_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9000).withColumn("key", greatest(col("id"), lit(5999)))
    result_df = with_group_aggregates(skewed_df, "key", "id", first=(F.min, "id"))
    assert result_df.filter("first = 0").count() == 6000
    assert max(rows_per_partition(result_df)) < 3000


def test_skewed_bucket_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    bucket = when(col("node") < 4000, -1).otherwise(col("node"))
    nodes = spark.range(9000).toDF("node")
    shared_buckets = linking.find_shared_buckets(
        nodes, lambda df: df.withColumn("bucket", bucket)
    )
    partition_sizes = rows_per_partition(shared_buckets)
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 600


def test_mixing_and_sharding_avoid_python_udfs_and_shuffle_once(docs):
    mixing_plan = get_query_plan(
        mixing.mix(docs, mixing.assign_cyclic_weights(docs, [1, 2]))
    )
    sharding_plan = get_query_plan(sharding.shuffle_into_shards(docs, 4))
    assert not any(
        op in mixing_plan + sharding_plan
        for op in ("Python", "Arrow", "rangepartitioning")
    )
    assert "hashpartitioning" not in mixing_plan
    assert sharding_plan.partition("LocalTableScan")[0].count("Exchange") == 1
