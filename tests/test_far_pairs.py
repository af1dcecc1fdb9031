"""Tests that large batches of distant pairs are routed through shortcuts and match the reference router."""

import random
from itertools import product

import pytest

from ridgeway.operators.routing import cheapest, hierarchy
from ridgeway.operators.routing.components import with_components
from ridgeway.operators.routing.router import locate_pairs
from ridgeway.runtime.parallel import run_concurrently
from tests.plain_routing import ReferenceRouter
from tests.test_regions import build_network


def build_map_with_ties():
    """Build a grid with missing edges, many equal-cost routes, a cheap long-range edge and a disconnected component."""
    rng = random.Random(0)
    # Synthetic names: many have another name as a prefix and contain the name terminator and escape characters.
    names = [
        "".join(letters)
        for size in range(6)
        for letters in product("\x00\x01\x02é", repeat=size)
    ]
    grid = dict(zip(product(range(80), range(5)), rng.sample(names, 400)))
    points = {name: (10 * x, 10 * y) for (x, y), name in grid.items()} | {
        "isle": (-50, 0),
        "islet": (900, 90),
    }
    grid_edges = [
        (grid[x, y], grid[dst])
        for x, y in grid
        for dst in ((x + 1, y), (x, y + 1))
        if dst in grid
    ]
    entries = [
        (*edge, rng.choice([10, 10, 10, 20]))
        for edge in grid_edges
        if rng.random() < 0.95
    ]
    entries += [(grid[2, 1], grid[50, 4], 1), ("isle", "islet", 999)]
    towns = list(grid.values())
    return (
        points,
        entries,
        [("isle", "islet"), *zip(towns, rng.sample(towns, len(towns)))],
    )


POINTS, ENTRIES, PAIRS = build_map_with_ties()


@pytest.fixture(scope="module")
def network(spark):
    return build_network(spark, POINTS, ENTRIES, region_roads=350)


def test_far_pairs_skip_shortest_path_trees_and_preserve_tie_breaking(
    spark, network, monkeypatch
):
    fallback_counts = []
    original_reach_all = cheapest._reach_all

    def reach_all_spy(network, requests_df, with_paths):
        fallback_counts.append(requests_df.count())
        return original_reach_all(network, requests_df, with_paths)

    monkeypatch.setattr(cheapest, "_reach_all", reach_all_spy)
    monkeypatch.setattr(hierarchy, "MERGED_ZONES", 2)
    pairs_df = spark.createDataFrame(PAIRS, ["origin", "goal"])
    reference = ReferenceRouter(POINTS, ENTRIES)
    reachable_df = locate_pairs(pairs_df, with_components(network)).rows.where(
        "reachable"
    )
    routes, costs = run_concurrently(
        spark,
        lambda: cheapest.find_cheapest_routes(network, reachable_df).collect(),
        lambda: cheapest.find_cheapest_routes(
            network, reachable_df, with_paths=False
        ).collect(),
    )
    expected = {
        pair: reference.cheapest(*pair) for pair in PAIRS if reference.cheapest(*pair)
    }
    assert sorted(((row.origin, row.goal), row.path) for row in routes) == sorted(
        expected.items()
    )
    expected_costs = {pair: reference.least_cost(*pair) for pair in expected}
    for rows in (routes, costs):
        assert {(row.origin, row.goal): row.cost for row in rows} == expected_costs
    assert len(network.hierarchy()) == 3 and max(fallback_counts) < len(PAIRS) / 2


def test_hierarchy_is_empty_when_zones_exceed_road_limit(network, monkeypatch):
    monkeypatch.setattr(hierarchy, "ZONE_ROADS", 100)
    assert (
        hierarchy.build_hierarchy(network.roads, network.crossings, network.n_regions)
        == []
    )
