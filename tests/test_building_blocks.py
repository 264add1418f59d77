"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lit, when

from bankgauge.operators import joins, ordering, rolling, versions
from tests.compare import assert_same_rows, values

NULLABLE_FLOATS = st.one_of(
    *[st.integers(-10_000, 10_000).map(lambda cents: cents / 100)] * 9, st.none()
)


def ordered_window():
    return Window.partitionBy("key").orderBy("step")


def compute_rolling_statistic(series: list, window_size: int, statistic) -> list:
    windows = [
        series[max(end - window_size, 0) : end] for end in range(1, len(series) + 1)
    ]
    return [
        statistic(window) if len(window) == window_size and None not in window else None
        for window in windows
    ]


def make_series_df(spark, series: list):
    rows = [("a", step, value) for step, value in enumerate(series)]
    return spark.createDataFrame(rows, "key string, step int, figure double")


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(NULLABLE_FLOATS, min_size=30, max_size=60),
    st.integers(2, 13),
    st.integers(1, 26),
)
def test_rolling_statistics_match_brute_force(spark, series, short_size, other_size):
    window_sizes = {"short": short_size, "other": other_size}
    result = rolling.with_rolling_means(
        make_series_df(spark, series), ordered_window(), "figure", window_sizes
    )
    result = rolling.with_rolling_stddev(
        result, ordered_window(), "figure", short_size, "deviation"
    )
    actual = result.orderBy("step").toArrow().to_pydict()
    assert actual["short"] == pytest.approx(
        compute_rolling_statistic(series, short_size, statistics.fmean)
    )
    assert actual["other"] == pytest.approx(
        compute_rolling_statistic(series, other_size, statistics.fmean)
    )
    assert actual["deviation"] == pytest.approx(
        compute_rolling_statistic(series, short_size, statistics.stdev)
    )


def test_outlier_has_no_effect_after_leaving_window(spark):
    df = make_series_df(spark, [1e150] + [0.1] * 40)
    result = rolling.with_rolling_means(df, ordered_window(), "figure", {"mean": 30})
    result = rolling.with_rolling_stddev(
        result, ordered_window(), "figure", 30, "deviation"
    )
    assert (
        values(result.filter("step >= 30"), "mean", "deviation")
        == [(pytest.approx(0.1), 0)] * 11
    )


@pytest.fixture
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.usefixtures("many_slices")
def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5_000).withColumn("score", col("id") % 3)
    numbered = ordering.with_row_number(df, [desc("score"), "id"], "position")
    expected = sorted(range(5_000), key=lambda row_id: (-(row_id % 3), row_id))
    assert numbered.rdd.getNumPartitions() > 1
    assert values(numbered, "position", "id") == list(enumerate(expected, 1))


@pytest.mark.usefixtures("many_slices")
def test_running_totals_span_partitions_for_skewed_key(spark):
    rng = random.Random(3)
    keys = [rng.choice([20, rng.randrange(40)]) for _ in range(2_000)]
    rows = sorted((key, step, rng.randrange(9)) for step, key in enumerate(keys))
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, step int, size int"
    )
    result = ordering.with_running_totals(
        df, ["key"], ["step"], totals=["size"], ahead=["step"]
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        _, steps, sizes = zip(*group)
        expected += zip(steps, accumulate(sizes), [*steps[1:], None])
    assert values(result, "step", "running_size", "next_step") == sorted(expected)


def test_merge_actions_are_relative_to_initial_load(spark):
    existing = spark.createDataFrame(
        [
            ("same", 2, "kept"),
            ("older", 2, "updated"),
            ("newer", 2, "kept"),
            ("again", 2, "inserted"),
        ],
        "key string, version int, merge_action string",
    )
    incoming = spark.createDataFrame(
        [("same", 2), ("older", 1), ("newer", 3), ("again", 3), ("fresh", 1)],
        "key string, version int",
    )
    merged = versions.merge_versions(existing, incoming, ["key"], ["version"])
    assert values(merged, *merged.columns) == [
        ("again", 3, "inserted", True),
        ("fresh", 1, "inserted", True),
        ("newer", 3, "updated", True),
        ("older", 2, "updated", False),
        ("same", 2, "kept", False),
    ]


def test_changeset_contains_inserts_updates_and_deletes(spark):
    existing = spark.createDataFrame(
        [(1, 10), (2, 20), (3, 30), (5, None)], "key int, size int"
    )
    updated = spark.createDataFrame(
        [(1, 10), (2, 21), (4, 40), (5, None)], "key int, size int"
    )
    changes = versions.compute_changeset(existing, updated, ["key"])
    assert values(changes, "key", "size") == [(2, 21), (3, None), (4, 40)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit, is_broadcast", [(20_000, True), (10_000, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, capsys, limit, is_broadcast, how
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup = spark.range(100).select(
        col("id").alias("key"), lit("x" * 100).alias("name")
    )
    join_key = when(col("id") % 3 == 0, 7).when(col("id") < 900, col("id") % 150)
    df = spark.range(1_000).withColumn("key", join_key)
    joined = joins.broadcast_or_salted_join(df, lookup, ["key"], "id", how, limit)
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined, df.join(lookup, "key", how))
