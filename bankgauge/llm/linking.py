"""Compute exact links and connected components from candidate buckets without materialising pairs.

This is the final stage of both near-duplicate operators. Identical contents are deduplicated into
one node, and the operator assigns each node to buckets. Nodes that share buckets are partitioned
into blocks of bounded size, and a pair of blocks forms a tile if some bucket has members in both. A
node is shuffled only to tiles where it has a candidate, and any two nodes are compared in at most
one tile. Each tile is compared exactly, in one task, yielding a link count and one edge per member.

A large near-duplicate group is therefore split into many evenly sized tasks. Counting its links
requires a tile for every pair of its blocks. When only components are needed, each block is first
compared with itself and a few anchor nodes shared by all the group's blocks. Nodes connected this
way form a cluster (the ``clan`` column) and aren't compared with each other again, as more links
among them can't change the components. Only the remaining nodes are compared with all their
candidates, so the cost of a densely connected group is linear in its size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bankgauge.llm.components import connected_components
from bankgauge.llm.frames import with_group_aggregates
from bankgauge.llm.screening import with_bloom_membership, sparse_join
from bankgauge.operators.joins import broadcast_or_salted_join, salted_join
from bankgauge.session import checkpointed

# Approximate block size limits, in nodes and in content bytes; whichever is reached first applies.
BLOCK_NODES = 1024
BLOCK_BYTES = 4 * 1024 * 1024

# A bucket is hot if it reaches the minimum size in a 1-in-N sample of nodes. The hottest are salted
# across all tasks. This only affects partitioning, never which candidates are found.
SCOUT_ONE_IN = 64
MIN_HOT_BUCKET_SIZE = 8
MAX_HOT_BUCKETS = 1_000_000

# Groups with at least this many blocks are pre-clustered, using about 1/N of one block's node count
# as anchors. Both settings only affect the number of comparisons, never the resulting components.
MIN_BLOCKS_FOR_CLUSTERING = 8
ANCHOR_SAMPLING_INTERVAL = 8
NO_CLUSTER = 0

# Maps (node, content) to (node, bucket). Nodes that should link must share a bucket.
Bucketing = Callable[[DataFrame], DataFrame]

# Maps n contents to their symmetric n x n adjacency matrix.
Comparison = Callable[[pa.Array], np.ndarray]


def link_items(
    items: DataFrame,
    bucket_fn: Bucketing,
    linked: Comparison,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to every item.

    ``items`` has ``id``, ``content``, its ``size`` in bytes and its ``digest``, which is null for
    an item that can't link. ``n_links`` counts the other directly linked rows, including exact
    duplicates. ``component_id`` is the smallest id in the item's connected component.
    """
    components_df = _find_components(
        items, bucket_fn, linked, block_nodes, every_link=True
    )
    lookup_df = components_df.select("digest", "n_links", "component_id")
    return broadcast_or_salted_join(
        items, lookup_df, ["digest"], "id", "left"
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )


def deduplicate_by_component(
    items: DataFrame,
    bucket_fn: Bucketing,
    linked: Comparison,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the item with the smallest id in each component that ``link_items`` would find.

    Ties between rows with the same id and content are broken arbitrarily.
    """
    components_df = _find_components(
        items, bucket_fn, linked, block_nodes, every_link=False
    ).drop("n_links")
    is_canonical = col("representative") & col("id").eqNullSafe(col("component_id"))
    retained_df = sparse_join(items, components_df, "digest", "id", "left").filter(
        col("representative").isNull() | is_canonical
    )
    is_unique = coalesce("copies", lit(1)) == 1
    return retained_df.filter(is_unique).union(
        retained_df.filter(~is_unique).dropDuplicates(["digest"])
    )


def find_shared_buckets(contents_df: DataFrame, bucket_fn: Bucketing) -> DataFrame:
    """Return the ``bucket_fn`` rows whose bucket size (``holders``) exceeds 1, using one shuffle.

    Each bucket is relabelled with its smallest node id, which merges the many buckets shared by the
    same few nodes. For hot buckets, both the label and the size are derived from a sample.
    """
    sample_df = bucket_fn(contents_df.filter(pmod("node", lit(SCOUT_ONE_IN)) == 0))
    hot_buckets_df = checkpointed(
        sample_df.groupBy("bucket")
        .agg((count("*") * SCOUT_ONE_IN).alias("crowd"), F.min("node").alias("scout"))
        .filter(col("crowd") >= MIN_HOT_BUCKET_SIZE * SCOUT_ONE_IN)
        .orderBy(desc("crowd"), "bucket")
        .limit(MAX_HOT_BUCKETS)
    )
    is_hot = col("crowd").isNotNull()
    window = Window.partitionBy("bucket", "salt")
    # Putting the mostly null columns last improves shuffle compression by about 20%.
    counted_df = (
        bucket_fn(contents_df)
        .join(broadcast(hot_buckets_df), "bucket", "left")
        .withColumn("salt", when(is_hot, col("node")))
        .withColumns(
            {"count": count("*").over(window), "least": F.min("node").over(window)}
        )
    )
    return (
        counted_df.withColumn("holders", coalesce("crowd", "count"))
        .filter(col("holders") > 1)
        .withColumn("bucket", coalesce("scout", "least"))
        .drop("crowd", "scout", "salt", "count", "least")
    )


def _find_components(
    items: DataFrame,
    bucket_fn: Bucketing,
    linked: Comparison,
    block_nodes: int,
    every_link: bool,
) -> DataFrame:
    """Return ``_summarise_components`` rows. ``n_links`` is complete only with ``every_link``."""
    linkable_df = items.select("id", "digest", "content", "size").filter(
        col("digest").isNotNull()
    )
    stats_df = checkpointed(
        linkable_df.groupBy("digest").agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.max("size").alias("size"),
        )
    )
    postings_df = bucket_fn(
        _deduplicate_contents(linkable_df, stats_df).select(_node_id(), "content")
    )
    loads_df = stats_df.select(
        _node_id(),
        greatest(col("size") / BLOCK_BYTES, lit(1 / block_nodes)).alias("load"),
    )
    blocks_df = _partition_nodes(postings_df, loads_df)

    def compare_routes(routes: DataFrame) -> DataFrame:
        digest_routes_df = stats_df.select("digest", "copies", _node_id()).join(
            routes, "node"
        )
        return checkpointed(_compare_tiles(linkable_df, digest_routes_df, linked))

    large_groups_df = blocks_df.filter(col("parts") >= MIN_BLOCKS_FOR_CLUSTERING)
    if every_link or not large_groups_df.count():
        return _summarise_components(stats_df, compare_routes(_build_routes(blocks_df)))
    anchor_edges_df = compare_routes(_build_anchor_routes(large_groups_df))
    return _summarise_components(
        stats_df,
        anchor_edges_df.union(
            compare_routes(
                _build_routes(
                    _isolate_large_clusters(blocks_df, stats_df, anchor_edges_df)
                )
            )
        ),
    )


def _node_id() -> Column:
    """Hash the digest to a node id. A collision only routes two contents to each other's tiles."""
    return xxhash64("digest").alias("node")


def _deduplicate_contents(items: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Deduplicate by digest, shuffling only the rows that may have duplicates."""
    flagged_df = with_bloom_membership(
        items, stats_df.filter(col("copies") > 1), "digest"
    )
    return flagged_df.filter(~col("listed")).union(
        flagged_df.filter("listed").dropDuplicates(["digest"])
    )


def _partition_nodes(postings_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Assign each node that has candidates to a block, and list the ``leaders`` of its buckets.

    A bucket's leader is its smallest node. A node's parent (``followed``) is its smallest leader,
    and its grandparent is its group key (``home``). Near duplicates usually get the same key, so
    they share a block and are shuffled only once.
    """
    members_df = checkpointed(postings_df.select("node", "bucket").distinct())
    leaders_df = with_group_aggregates(
        members_df, "bucket", "node", leader=(F.min, "node"), last=(F.max, "node")
    )
    candidates_df = checkpointed(
        leaders_df.filter(col("leader") != col("last"))
        .groupBy("node")
        .agg(collect_set("leader").alias("leaders"), F.min("leader").alias("followed"))
        .join(loads_df.groupBy("node").agg(F.sum("load").alias("load")), "node")
    )
    group_keys_df = candidates_df.select("node", "followed").toDF("followed", "home")
    keyed_df = salted_join(candidates_df, group_keys_df, ["followed"], spread_by="node")
    return _assign_blocks(keyed_df.withColumn("clan", lit(NO_CLUSTER).cast("long")))


def _assign_blocks(keyed_df: DataFrame) -> DataFrame:
    """Split each ``home`` group into ``parts`` blocks by load, and assign each node a ``block``."""
    nodes_df = checkpointed(keyed_df.select("node", "leaders", "load", "home", "clan"))
    group_loads_df = with_group_aggregates(
        nodes_df, "home", "node", home_load=(F.sum, "load")
    )
    return checkpointed(
        group_loads_df.withColumn("parts", _block_count(col("home_load")))
        .withColumn("block", xxhash64("home", pmod("node", "parts")))
        .drop("home_load")
    )


def _block_count(load: Column) -> Column:
    """Return the block count for ``load``, rounding first so summation order can't change it."""
    return greatest(ceil(F.round(load, 3)), lit(1))


def _build_anchor_routes(large_groups_df: DataFrame) -> DataFrame:
    """Build routes that compare each block only with itself and its group's anchor nodes."""
    n_parts = col("parts")
    is_anchor = pmod(xxhash64("node"), n_parts * ANCHOR_SAMPLING_INTERVAL) == 0
    target_parts = when(
        is_anchor | (col("node") == col("home")), sequence(lit(0), n_parts - 1)
    ).otherwise(array(pmod("node", n_parts)))
    block = xxhash64("home", "part")
    return large_groups_df.withColumn("part", explode(target_parts)).select(
        "node", block.alias("block"), array(block).alias("others")
    )


def _isolate_large_clusters(
    blocks_df: DataFrame, stats_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Move each cluster larger than one block into its own group, labelled by ``clan``."""
    roots_df = connected_components(edges_df.select("digest", "root")).toDF(
        "digest", "root"
    )
    # Contents with colliding node ids share a node, so it can't join just one content's cluster.
    cluster_id = xxhash64(sort_array(collect_set(coalesce("root", "digest"))))
    clusters_df = (
        stats_df.join(roots_df, "digest", "left")
        .groupBy(_node_id())
        .agg(cluster_id.alias("clan"))
    )
    loads_df = checkpointed(blocks_df.select("node", "load").join(clusters_df, "node"))
    totals_df = with_group_aggregates(
        loads_df, "clan", "node", clan_load=(F.sum, "load")
    )
    oversized_df = totals_df.filter(_block_count(col("clan_load")) > 1).select(
        "node", "clan"
    )
    updates = {
        "home": coalesce("clan", "home"),
        "clan": coalesce("clan", lit(NO_CLUSTER)),
    }
    return _assign_blocks(
        blocks_df.drop("clan").join(oversized_df, "node", "left").withColumns(updates)
    )


def _build_routes(blocks_df: DataFrame) -> DataFrame:
    """Return each node's ``block`` and its out-of-cluster candidates' blocks (``others``)."""
    members_df = blocks_df.select(
        "node", "block", "clan", explode("leaders").alias("leader")
    )
    buckets_df = members_df.groupBy("leader").agg(
        collect_set(struct("block", "clan")).alias("all")
    )
    cluster_id = col("clan")
    candidates = F.filter(
        "all", lambda x: (cluster_id == NO_CLUSTER) | (x["clan"] != cluster_id)
    )
    targets_df = (
        buckets_df.withColumn("clan", explode(array_distinct("all.clan")))
        .select("leader", "clan", candidates["block"].alias("others"))
        .filter(size("others") > 0)
    )
    return (
        salted_join(members_df, targets_df, ["leader", "clan"], spread_by="node")
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
    )


def _compare_tiles(
    items: DataFrame, routes: DataFrame, linked: Comparison
) -> DataFrame:
    """Return the tile-local ``n_links`` and component ``root`` for each tile's linked members."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("digest").combine_chunks()
        blocks = tile["block"].to_numpy()
        adjacency = linked(tile["content"].chunk(0))
        if tile["low"][0] != tile["high"][0]:
            adjacency &= blocks[:, None] != blocks
        np.fill_diagonal(adjacency, False)
        result = {
            "digest": tile["digest"],
            "root": tile["digest"].take(_component_roots(adjacency)),
            "n_links": adjacency @ tile["copies"].to_numpy(),
        }
        return pa.table(result).filter(result["n_links"] > 0)

    routes = checkpointed(routes)
    candidates_df = with_bloom_membership(items, routes, "digest").filter("listed")
    tiles_df = (
        candidates_df.dropDuplicates(["digest"])
        .join(routes, "digest")
        .withColumn("other", explode("others"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    return (
        tiles_df.select("low", "high", "block", "digest", "copies", "content")
        .groupBy("low", "high")
        .applyInArrow(compare_tile, "digest binary, root binary, n_links long")
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, using breadth-first search."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _summarise_components(stats_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the link count and component of every digest that has a duplicate or a link.

    ``representative`` marks the one digest in each component that supplies its ``component_id``.
    """
    roots_df = connected_components(edges_df.select("digest", "root")).toDF(
        "digest", "root"
    )
    link_counts_df = edges_df.groupBy("digest").agg(F.sum("n_links").alias("near"))
    members_df = checkpointed(
        stats_df.join(link_counts_df, "digest", "left")
        .join(roots_df, "digest", "left")
        .withColumn("n_links", coalesce("near", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .withColumn("root", coalesce("root", "digest"))
    )
    nulls_last = struct(col("first_id").isNull(), "first_id", "digest")
    return with_group_aggregates(
        members_df, "root", "digest", head=(F.min, nulls_last)
    ).select(
        "digest",
        "n_links",
        "copies",
        col("head.first_id").alias("component_id"),
        (col("head.digest") == col("digest")).alias("representative"),
    )
