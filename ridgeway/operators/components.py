"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math

from pyspark.sql import DataFrame

from ridgeway.functions.sql import named_exprs
from ridgeway.operators.combine import join_per_group
from ridgeway.runtime.parallel import parallelism
from ridgeway.runtime.scratch import write_snapshot

# Target edges per output file. Edge tables are often far smaller than the shuffle partition count was tuned for.
_EDGES_PER_FILE = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` of the undirected graph `edges_df(src, dst)` with `component`, its smallest reachable node.

    That smallest node has no row itself. Each iteration reconnects edges to smaller nodes until every component is a
    star. The edge count never grows, and neighbours are only aggregated with `min`, so high-degree nodes do not
    overload a task.
    """
    oriented_edges = edges_df.where("src != dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    edges = write_snapshot(oriented_edges.distinct(), links="count(*)")
    n_partitions = max(
        parallelism(edges_df.sparkSession),
        math.ceil(edges.measured["links"] / _EDGES_PER_FILE),
    )
    while True:
        # In a star, each node has either a single edge to a smaller node or only edges from larger nodes.
        minima = write_snapshot(
            _find_min_neighbours(edges.rows).coalesce(n_partitions),
            unsettled="count_if(degree > 1)",
        )
        if not minima.measured["unsettled"]:
            edges.discard()
            return minima.rows.selectExpr("node", "least AS component")
        prev_edges = edges
        edges = write_snapshot(
            _small_star(_large_star(edges.rows, minima.rows)).coalesce(n_partitions)
        )
        prev_edges.discard()
        minima.discard()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and the degree of each node that has a smaller neighbour."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, below)")
    return (
        endpoints.groupBy("node")
        .agg(*named_exprs(least="min(below)", degree="count(*)"))
        .where("least IS NOT NULL")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        min_neighbours.selectExpr("node AS low", "least"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_per_group(
        edges, edges.groupBy("high").agg(*named_exprs(least="min(low)")), ["high"]
    )
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()
