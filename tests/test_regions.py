"""Tests that routing results are independent of how the network is partitioned into regions."""

import copy
import math
import random
from functools import partial
from itertools import product

import pytest

from ridgeway.datasets.road_map import RoadMap
from ridgeway.operators.roads import find_redundant_roads
from ridgeway.operators.routing import network as regions
from ridgeway.operators.routing.components import with_components
from ridgeway.operators.routing.landmarks import with_landmarks
from ridgeway.operators.routing.network import RoadNetwork
from ridgeway.operators.routing.router import Router
from ridgeway.runtime.parallel import run_concurrently
from ridgeway.runtime.scratch import write_snapshot
from tests.plain_routing import ReferenceRouter
from tests.support import as_dicts, assert_rows_equal


def collect_paths_by_request(routes):
    return {row["request_id"]: row["path"] for row in as_dicts(routes)}


def build_network(spark, points, edges, **options):
    towns = spark.createDataFrame(
        [(name, *point) for name, point in points.items()],
        "town string, x long, y long",
    )
    return RoadNetwork(
        spark.createDataFrame(edges, "src string, dst string, distance long"),
        towns,
        **options,
    )


def test_regions_are_balanced_by_road_count_when_towns_share_coordinates(spark):
    names = [f"town {i:03}" for i in range(900)]
    edges = [
        (a, b, 1)
        for i, a in enumerate(names)
        for b in names[i + 1 : i + (10 if i < 100 else 2)]
    ]
    network = build_network(
        spark, dict.fromkeys(names, (7, 7)), edges, region_roads=380
    )
    sizes = [
        row["count"] for row in network.roads.groupBy("src_region").count().collect()
    ]
    assert len(sizes) == 9 and max(sizes) <= 1.3 * 380


def test_road_is_redundant_only_if_short_detour_is_retained(spark):
    roads = [
        ("a", "b", 1),
        ("b", "c", 10),
        ("a", "c", 10),
        ("x", "y", 4),
        ("y", "z", 7),
        ("x", "z", 10),
    ]
    edges = spark.createDataFrame(
        roads + [(b, a, distance) for a, b, distance in roads],
        ["src", "dst", "distance"],
    )
    assert_rows_equal(find_redundant_roads(edges, 1.1), [("x", "z"), ("z", "x")])


def test_region_filter_is_pushed_down_for_small_search_batches(spark):
    points = {f"town {i:02}": (i, i) for i in range(36)}
    names = list(points)
    network = build_network(
        spark, points, [(a, b, 2) for a, b in zip(names, names[1:])]
    )
    search = network.towns.where("x = 0").selectExpr(
        "array(region) AS regions", "0 AS seed"
    )
    result = network.in_regions(
        search, 1, lambda _, rows: rows, search.select("seed").schema
    )
    assert (
        "EqualTo(src_region,0)"
        in result._jdf.queryExecution().executedPlan().toString()
    )

    request = spark.createDataFrame(
        [(1, names[0], names[-1])], "request_id long, origin string, goal string"
    )
    assert collect_paths_by_request(Router(network, request).hill_climb()) == {1: names}


def routes_between(spark, network, pairs):
    request_rows = [(i, *pair) for i, pair in enumerate(pairs)]
    requests = spark.createDataFrame(
        request_rows, "request_id long, origin string, goal string"
    )
    paths = collect_paths_by_request(
        Router(network, write_snapshot(requests).rows).cheapest()
    )
    return [paths[i] for i in range(len(pairs))]


def test_repeated_region_crossings_do_not_each_require_a_pass(spark, caplog):
    points = {f"{x:02}/{y:02}": (x, y) for x in range(24) for y in range(12)}
    edges = [
        (f"{x:02}/{y + x % 2:02}", f"{x + 1:02}/{y + 1 - x % 2:02}", 2)
        for x in range(23)
        for y in range(11)
    ]
    network = build_network(spark, points, edges)
    pairs = [(f"00/{y:02}", f"23/{y + 1:02}") for y in range(11)]
    assert network.crossings.count() > 40
    with caplog.at_level("INFO", regions.log.name):
        assert routes_between(spark, network, pairs) == [
            ReferenceRouter(points, edges).cheapest(*pair) for pair in pairs
        ]
    assert 0 < len(caplog.records) <= 3


def test_long_routes_with_ties_and_shortcut_match_reference_with_and_without_landmarks(
    spark,
):
    rng = random.Random(0)
    # Synthetic names: many have another name as a prefix and contain the terminator and escape characters.
    names = [
        "".join(letters)
        for size in range(5)
        for letters in product("\x00\x01\x02é", repeat=size)
    ]
    grid = dict(zip(product(range(16), repeat=2), rng.sample(names, 256)))
    points = {name: (10 * x, 10 * y) for (x, y), name in grid.items()} | {
        "isle": (-50, 0),
        "islet": (-50, 90),
    }
    edges = [
        (grid[x, y], grid[dst], 10)
        for x, y in grid
        for dst in ((x + 1, y), (x, y + 1))
        if dst in grid
    ]
    edges += [(grid[2, 1], grid[13, 14], 1), ("isle", "islet", 99)]
    pairs = [("isle", "islet"), *(rng.sample(list(points), 2) for _ in range(150))]
    reference = ReferenceRouter(points, edges)
    network = build_network(spark, points, edges, region_roads=250)
    landmark_network = with_landmarks(network)
    assert landmark_network.n_landmarks >= 4
    for routes in run_concurrently(
        spark,
        *(
            partial(routes_between, spark, net, pairs)
            for net in (network, landmark_network)
        ),
    ):
        assert routes == [reference.cheapest(*pair) for pair in pairs]


def test_connected_components_when_most_roads_cross_regions(spark):
    rng = random.Random(0)
    points = {f"town {i}": (rng.randrange(999), rng.randrange(999)) for i in range(150)}
    edges = [(*rng.sample(list(points), 2), 1) for _ in range(120)]
    reference = ReferenceRouter(points, edges)
    expected = {
        a: min(b for b in points if reference.least_cost(a, b) is not None)
        for a in points
    }
    result = with_components(build_network(spark, points, edges, region_roads=24))
    assert {row.town: row.component for row in result.collect()} == expected
