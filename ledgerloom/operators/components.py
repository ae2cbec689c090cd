"""Connected components, by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in the path length, the edge count never grows, and every step
is a `min` aggregate and a join, so a node's neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.storage.scratch import materialize


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges (`node`, `root`) that connect all nodes sharing a non-null value in `value_col`.

    Each node is linked to the minimum node in its group, which takes one edge per node instead of one per pair.
    """
    nodes = df.filter(F.isnotnull(value_col)).select(
        F.col(node_col).alias("node"), value_col
    )
    node_ranges = nodes.groupBy(value_col).agg(
        F.min("node").alias("root"), F.max("node").alias("highest")
    )
    shared_values = node_ranges.filter(F.col("root") < F.col("highest"))
    return (
        join_null_safe(nodes, shared_values, [value_col])
        .filter(F.col("node") > F.col("root"))
        .select("node", "root")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every connected `node` to its `root`, the minimum node of its component.

    In `edges`, `node` must be greater than `root`. Root nodes have no output row of their own.
    """
    edges = materialize(edges.distinct(), "links")
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's minimum neighbour, if it has a smaller one."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_null_safe(edges, root_neighbours, ["root"], "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """For each node with multiple roots, reparent the other roots to the minimum one."""
    should_reparent = F.col("root") > F.col("lowest")
    return (
        join_null_safe(edges, _min_neighbours(edges), ["node"])
        .groupBy(
            F.when(should_reparent, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("root"),
        )
        .agg(F.bool_or(F.col("moved") | should_reparent).alias("moved"))
    )
