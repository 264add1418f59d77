"""Tests for the Bloom filter and the sparse join, which shuffles only rows that pass the filter."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from bankgauge.llm import screening
from tests.compare import values
from tests.spies import capture_input_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame with two rows per join key and two rows with a null key."""
    return spark.range(20_000).withColumn("key", nullif(col("id") % 10_000, lit(0)))


@pytest.fixture
def lookup(spark):
    return spark.range(0, 10_000, 10).select(
        nullif("id", lit(0)).alias("key"), (-col("id")).alias("value")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(rows, lookup):
    candidate_keys = values(
        screening.with_bloom_membership(rows, lookup, "key").filter("listed"), "key"
    )
    assert set(candidate_keys) >= set(range(10, 10_000, 10))
    assert None not in candidate_keys and len(candidate_keys) < 2040


def test_empty_bloom_filter_rejects_all_rows(rows, lookup):
    flagged_df = screening.with_bloom_membership(rows, lookup.limit(0), "key")
    assert values(flagged_df.groupBy("listed").count(), "listed", "count") == [
        (False, 20_000)
    ]


@pytest.mark.parametrize("how", ["inner", "semi", "left"])
@pytest.mark.parametrize("most_blocks, most_shuffled", [(2**20, 2040), (1, 20_000)])
def test_sparse_join_is_exact_even_when_bloom_filter_is_saturated(
    rows, lookup, monkeypatch, how, most_blocks, most_shuffled
):
    monkeypatch.setattr(screening, "MOST_BLOCKS", most_blocks)
    shuffled_rows = capture_input_rows(monkeypatch, screening, "salted_join")
    joined_df = screening.sparse_join(rows, lookup, "key", "id", how, limit=0)
    expected_df = rows.join(lookup, "key", how)
    assert values(joined_df, *joined_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert len(shuffled_rows[0]) <= most_shuffled
