"""A wide shortest-path tree sends its target towns to a task once, regardless of the number of boundary passes."""

import random

import pytest

from tests.plain_routing import ReferenceRouter
from tests.test_regions import build_network, routes_between


def build_grid_with_ties():
    """Build a grid with many equal-cost routes, random town names and a shortcut that lowers distance labels late."""
    rng = random.Random(0)
    coords = [(x, y) for x in range(8) for y in range(40)]
    towns = dict(zip(coords, map(str, rng.sample(range(999), len(coords)))))
    edges = [
        (towns[x, y], towns[dst])
        for x, y in towns
        for dst in ((x + 1, y), (x, y + 1))
        if dst in towns
    ]
    entries = [(*edge, rng.choice([10, 10, 20])) for edge in edges] + [
        (towns[4, 15], towns[4, 38], 1)
    ]
    return (
        {name: (10 * x, 10 * y) for (x, y), name in towns.items()},
        entries,
        towns[0, 0],
    )


POINTS, ENTRIES, CAPITAL = build_grid_with_ties()


def build_instrumented_network(spark):
    """Return the network and a list that records the number of target towns in each pass."""
    network = build_network(spark, POINTS, ENTRIES)
    target_counts = []
    in_regions = network.in_regions

    def in_regions_spy(df, *args, **kwargs):
        target_counts.append(df.where("wanted IS NOT FALSE").count())
        return in_regions(df, *args, **kwargs)

    network.in_regions = in_regions_spy
    return network, target_counts


@pytest.mark.parametrize("outward", [False, True])
def test_one_to_all_and_all_to_one_routes_are_traced_once(spark, outward):
    (network, target_counts), reference = build_instrumented_network(
        spark
    ), ReferenceRouter(POINTS, ENTRIES)
    pairs = [(CAPITAL, town) if outward else (town, CAPITAL) for town in POINTS]
    assert routes_between(spark, network, pairs) == [
        reference.cheapest(*pair) for pair in pairs
    ]
    assert len(target_counts) > 2 and sum(target_counts) == len(pairs)
