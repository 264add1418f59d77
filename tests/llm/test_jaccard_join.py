"""Tests for the Jaccard join, its signatures, and connected components (shared with the vector join)."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankgauge.llm import jaccard_join, linking, queries
from bankgauge.llm.components import connected_components
from bankgauge.llm.partenum import Similarity
from bankgauge.session import checkpointed
from tests.compare import assert_same_rows, values
from tests.llm.corpus import (
    brute_force_components,
    apply_random_edits,
    folder,
    make_table_with_ids,
    prose,
    run_specification,
    table,
)


def shingles(text: str | None, length: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def make_near_duplicate_corpus() -> list[str | None]:
    """Build near-duplicates of varied length and edit distance, a chain, a large sparse cluster and boilerplate."""
    texts: list[str | None] = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "ÉTÉ",
        "été",
        "a b",
        "A\tB\n",
    ]
    for size in (6, 9, 15, 30, 57, 58, 130, 400):
        texts += [
            apply_random_edits(prose(size, size), n_edits, size + n_edits)
            for n_edits in range(5)
        ]
    texts.append(prose("chain", 150))
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 2, f"chain{step}"))
    texts += [apply_random_edits(prose("crowd", 120), i % 7, i) for i in range(150)]
    texts += [f"{prose('notice', 50)} {prose(seed, seed % 30)}" for seed in range(80)]
    random.Random(1).shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 700), st.sampled_from([30, 50, 80, 85, 95, 100]), st.floats(0, 1))
def test_signature_overlap_exceeds_slack_for_sets_at_threshold(
    n_shared, threshold_pct, split_ratio
):
    similarity = Similarity(threshold=Fraction(threshold_pct, 100))
    n_different = n_shared * 100 // threshold_pct - n_shared
    n_left_only = round(split_ratio * n_different)
    elements = np.random.default_rng(n_shared).integers(
        2**64, size=n_shared + n_different, dtype="u8"
    )
    left, right = map(
        similarity.signatures,
        (elements[: n_shared + n_left_only], elements[n_left_only:]),
    )
    assert any(
        len(np.intersect1d(left_signatures, right_signatures))
        > max(left_slack, right_slack)
        for left_signatures, left_slack in left
        for right_signatures, right_slack in right
    )


@pytest.mark.parametrize("block_nodes, scout_one_in", [(1024, 64), (16, 1)])
def test_links_match_brute_force_comparison(monkeypatch, block_nodes, scout_one_in):
    monkeypatch.setattr(linking, "SCOUT_ONE_IN", scout_one_in)
    texts = make_near_duplicate_corpus()
    shingle_sets = [shingles(text, 5) for text in texts]

    def is_similar(i: int, j: int) -> bool:
        return (
            5 * len(shingle_sets[i] & shingle_sets[j])
            >= 4 * len(shingle_sets[i] | shingle_sets[j])
            > 0
        )

    linked_df = jaccard_join.link_similar_texts(
        make_table_with_ids("documents", texts), block_nodes=block_nodes
    )
    actual = values(linked_df, "doc_id", "n_links", "component_id", "n_shingles")
    assert [row[:3] for row in actual] == brute_force_components(
        range(len(texts)), is_similar
    )
    assert [row[3] for row in actual] == [
        len(shingle_set) for shingle_set in shingle_sets
    ]


def test_deduplicates_large_cluster_without_comparing_all_pairs(monkeypatch):
    original = prose("huge", 120)
    near_duplicates = [f"{original} copy{i}" for i in range(1000)]
    # Each transitive duplicate matches only its bridge; the bridges match all the near-duplicates.
    bridges = [f"{original} {prose(f'bridge{i}', 20)}" for i in range(6)]
    transitive_duplicates = [f"{bridge} {prose(bridge, 25)}" for bridge in bridges]
    non_duplicates = [f"{original} {prose(f'stranger{i}', 30)}" for i in range(6)]
    texts = [
        *transitive_duplicates,
        *non_duplicates,
        *near_duplicates,
        *bridges,
        *make_near_duplicate_corpus(),
    ]
    shingle_sets = [set(map(hash, shingles(text, 5))) for text in texts]

    def is_similar(i: int, j: int) -> bool:
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        return (
            5 * n_shared
            >= 4 * (len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared)
            > 0
        )

    tile_counts = []
    compare_tiles = linking._compare_tiles

    def compare_tiles_spy(items, routes, linked):
        routes = checkpointed(routes)
        tile_counts.extend(map(len, values(routes, "others")))
        return compare_tiles(items, routes, linked)

    monkeypatch.setattr(linking, "_compare_tiles", compare_tiles_spy)
    deduplicated_df = jaccard_join.drop_similar_texts(
        make_table_with_ids("documents", texts), block_nodes=32
    )
    components = brute_force_components(range(len(texts)), is_similar)
    assert values(deduplicated_df, "doc_id") == sorted(
        {root for _, _, root in components}
    )
    # Comparing all pairs of blocks would replicate each near-duplicate to 32 tiles.
    assert sum(tile_counts) < 6 * len(texts)


def test_query_matches_reference_sql_and_threshold_is_inclusive(spark, tmp_path):
    words = prose("edge", 23).split()
    # The first text has 20 shingles. The other two have subsets of 17 and 16, with 13 in common.
    boundary_texts = [" ".join(part) for part in (words, words[:20], words[4:])]
    data_dir = folder(
        tmp_path,
        documents=make_table_with_ids(
            "documents", boundary_texts + make_near_duplicate_corpus()
        ),
    )
    linked_df = queries.near_duplicate_texts(spark, data_dir)
    assert values(linked_df, "doc_id", "n_shingles", "component_id")[:3] == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
    ]
    assert_same_rows(linked_df, run_specification(data_dir, "near_duplicate_texts"))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids():
    first, second, third = (prose(seed, 200) for seed in range(3))
    rows = [
        *[
            (7, first),
            (3, apply_random_edits(first, 1, 1)),
            (3, apply_random_edits(first, 1, 1)),
            (None, first),
        ],
        *[(None, second), (None, f"{second} more"), (7, third), (8, None), (9, None)],
    ]
    deduplicated_df = jaccard_join.drop_similar_texts(table("documents", rows))
    assert values(deduplicated_df, "doc_id") == [None, 3, 7, 8, 9]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *[(99, leaf) for leaf in range(10, 90)], (5, 5)]
    roots_df = connected_components(
        spark.createDataFrame(edges * 2, "one long, other long")
    )
    assert dict(values(roots_df, "node", "root")) == {
        **dict.fromkeys([*range(11, 90), 99], 10),
        **dict.fromkeys(range(101, 160), 100),
    }
