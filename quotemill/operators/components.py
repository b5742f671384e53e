"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The iteration count grows with the logarithm of a component's size, not with its diameter. Each
step is a per-node minimum and a join, so a node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import skew_join_aggregate
from quotemill.session import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots and isolated nodes have no output row.
    """
    endpoints = [
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    ]
    edges = materialize(edge_list.select(*endpoints).filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("onward")).toDF("root", "onward")
    )
    joined = skew_join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(onward, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    others = skew_join_aggregate(edges, min_neighbours, ["node"]).filter(
        "root != smallest"
    )
    return (
        min_neighbours.union(others.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("leaves").alias("leaving"), F.count("*").alias("all")
    )
    return degrees.filter("leaving > 0 AND `all` > 1").isEmpty()
