"""Connected components of a road network, each identified by its smallest town name in code point order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeway.functions.arrow import positions, sorted_distinct_names
from ridgeway.operators.components import connected_components
from ridgeway.operators.roads import join_town_attributes
from ridgeway.operators.routing.network import RoadNetwork
from ridgeway.runtime.scratch import write_snapshot

_LINK_SCHEMA = "src string, dst string"


def with_components(network: RoadNetwork) -> DataFrame:
    """Return the network's towns with their `component`, as a materialized table.

    Each region is first contracted to its local components, so the iterative algorithm runs only on the much smaller
    set of edges between them. Each batch of those edges is reduced to star graphs, which converge in few iterations.
    """
    internal = network.two_way.where("town_a_region = town_b_region").select(
        "town_a", "town_b", "town_a_region"
    )
    regions = (
        internal.union(network.towns.select("town", "town", "region"))
        .toDF("src", "dst", "region")
        .groupBy("region")
    )
    local_components = write_snapshot(
        regions.applyInArrow(_to_star_edges, _LINK_SCHEMA).toDF("town", "part")
    ).rows
    crossings = join_town_attributes(
        network.crossings.where("src < dst"),
        local_components,
        "src",
        "dst",
        details=["part"],
    )
    edges = (
        crossings.selectExpr("src_part AS src", "dst_part AS dst")
        .distinct()
        .mapInArrow(_batches_to_star_edges, _LINK_SCHEMA)
    )
    global_components = connected_components(edges).withColumnRenamed("node", "part")
    joined = network.towns.join(local_components, "town").join(
        global_components, "part", "left"
    )
    return write_snapshot(
        joined.selectExpr(
            "* EXCEPT (part, component)", "coalesce(component, part) AS component"
        )
    ).rows


def _batches_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _to_star_edges(pa.table(batch)).to_batches()


def _to_star_edges(roads: pa.Table) -> pa.Table:
    """Return an edge from each town to the smallest town name in its connected component of `roads`."""
    names = sorted_distinct_names(roads["src"], roads["dst"])
    parent = np.arange(len(names))
    edges = np.array([positions(roads[end], names) for end in ("src", "dst")])
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"src": names, "dst": names.take(parent)})
