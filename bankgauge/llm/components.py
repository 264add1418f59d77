"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from bankgauge.llm.frames import with_group_aggregates
from bankgauge.session import checkpointed


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two non-null columns of the same sortable type. Edge direction, duplicates and
    self-loops are ignored. The number of iterations is logarithmic in the longest path length, each
    iteration is checkpointed, and a high-degree node's edges are never collected in a single task.
    """
    directed_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    while True:
        directed_df = checkpointed(
            directed_df.filter(col("node") != col("root")).distinct()
        )
        if _is_star_forest(directed_df):
            return directed_df
        directed_df = _small_star(checkpointed(_large_star(directed_df)))


def _symmetrise_edges(directed_df: DataFrame) -> DataFrame:
    return directed_df.toDF("node", "other").union(directed_df.select("root", "node"))


def _is_star_forest(directed_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrise_edges(directed_df).groupBy("node")
    stats_df = edges_by_node.agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )
    return not stats_df.filter(
        (col("least") < col("node")) & (col("degree") > 1)
    ).count()


def _large_star(directed_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrise_edges(directed_df), "node", "other", least=(F.min, "other")
    )
    return neighbours_df.filter(col("other") > col("node")).select(
        col("other").alias("node"), least("least", "node").alias("root")
    )


def _small_star(directed_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = with_group_aggregates(
        directed_df, "node", "root", least=(F.min, "root")
    )
    return neighbours_df.select(explode(array("node", "root")), "least").toDF(
        "node", "root"
    )
