"""Landmark lower bounds that prune the search space for distant pairs (ALT; Goldberg and Harrelson, 2005).

By the triangle inequality, a route costs at least the difference between its endpoints' costs to a landmark. Unlike
straight-line distance, this bound also holds when a ferry or tunnel costs far less than the distance it spans.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ridgeway.functions.sql import array, named_exprs, literal
from ridgeway.operators.routing.cheapest import compute_least_costs_to
from ridgeway.operators.routing.components import with_components
from ridgeway.operators.routing.network import RoadNetwork
from ridgeway.runtime.scratch import write_snapshot

LANDMARKS = 8


def with_landmarks(network: RoadNetwork, count: int = LANDMARKS) -> RoadNetwork:
    """Return the network with each town's costs to up to `count` landmarks on the periphery of its largest component.

    This takes one full search per landmark, so it pays off for many distant pairs or a network reused across batches.
    Routing results are unchanged. Towns in other components get cost 0, which gives a trivial lower bound.
    """
    if count < 1:
        return network
    towns = with_components(network)
    largest = (
        towns.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    )
    if largest is None:
        return network
    component_towns = towns.where(F.col("component") == largest.component)
    landmarks = _select_outermost_towns(component_towns, count)
    costs_by_town = compute_least_costs_to(network, component_towns, landmarks).groupBy(
        "town"
    )
    cost_vectors = costs_by_town.agg(
        *named_exprs(marks="sort_array(collect_list(struct(goal, cost))).cost")
    )
    landmark_costs = towns.join(cost_vectors, "town", "left").selectExpr(
        "town", f"nvl(marks, array_repeat(0L, {len(landmarks)})) AS marks"
    )
    return network.marked(write_snapshot(landmark_costs).rows, len(landmarks))


def _select_outermost_towns(towns: DataFrame, count: int) -> list[Row]:
    """Return the outermost town in each of `count` evenly spaced directions, deduplicated."""
    angles = (2 * math.pi * n / count for n in range(count))
    projections = (
        f"{literal(math.cos(angle))} * x + {literal(math.sin(angle))} * y"
        for angle in angles
    )
    farthest = (
        f"max_by(struct(town, x, y, region), ({projection}, town))"
        for projection in projections
    )
    return towns.selectExpr(f"array_distinct({array(farthest)})").first()[0]
