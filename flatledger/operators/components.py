"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The iteration count is logarithmic in the length of the longest chain. No step collects a node's
adjacency list, so the algorithm scales to nodes with millions of neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flatledger.operators.keyed import null_safe_join
from flatledger.runtime import materialize


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked `node` to its `component`, identified by its smallest node. That root node is omitted."""
    directed_edges = pairs.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    edges = materialize(directed_edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(expr("min(low) AS lowest"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = null_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = null_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
