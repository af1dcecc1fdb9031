"""Tests against known results for the Romania road map used in search textbooks."""

import pytest

from ridgeway.operators.paths import compute_path_costs
from ridgeway.operators.requests import find_best_candidates, validate
from ridgeway.operators.routing.network import RoadNetwork
from ridgeway.operators.routing.router import Router
from tests.support import assert_rows_equal

# Each city's coordinates and road distances. Each road is listed once, under its alphabetically first endpoint.
CITIES = {
    "Arad": (91, 492, {"Sibiu": 140, "Timisoara": 118, "Zerind": 75}),
    "Bucharest": (
        400,
        327,
        {"Fagaras": 211, "Giurgiu": 90, "Pitesti": 101, "Urziceni": 85},
    ),
    "Craiova": (253, 288, {"Drobeta": 120, "Pitesti": 138, "Rimnicu": 146}),
    "Drobeta": (165, 299, {"Mehadia": 75}),
    "Eforie": (562, 293, {"Hirsova": 86}),
    "Fagaras": (305, 449, {"Sibiu": 99}),
    "Giurgiu": (375, 270, {}),
    "Hirsova": (534, 350, {"Urziceni": 98}),
    "Iasi": (473, 506, {"Neamt": 87, "Vaslui": 92}),
    "Lugoj": (165, 379, {"Mehadia": 70, "Timisoara": 111}),
    "Mehadia": (168, 339, {}),
    "Neamt": (406, 537, {}),
    "Oradea": (131, 571, {"Sibiu": 151, "Zerind": 71}),
    "Pitesti": (320, 368, {"Rimnicu": 97}),
    "Rimnicu": (233, 410, {"Sibiu": 80}),
    "Sibiu": (207, 457, {}),
    "Timisoara": (94, 410, {}),
    "Urziceni": (456, 350, {"Vaslui": 142}),
    "Vaslui": (509, 444, {}),
    "Zerind": (108, 531, {}),
}
PAIRS = [
    ("Arad", "Bucharest"),
    ("Bucharest", "Arad"),
    ("Bucharest", "Craiova"),
    ("Craiova", "Arad"),
    ("Timisoara", "Bucharest"),
]


def create_requests(spark, pairs):
    return spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], ["request_id", "origin", "goal"]
    )


def column(df, name):
    return [row[name] for row in df.orderBy("request_id").collect()]


@pytest.fixture(scope="module")
def network(spark):
    towns = spark.createDataFrame(
        [(city, x, y) for city, (x, y, _) in CITIES.items()], ["town", "x", "y"]
    )
    roads = [
        (city, *road)
        for city, (_, _, neighbors) in CITIES.items()
        for road in neighbors.items()
    ]
    return RoadNetwork(spark.createDataFrame(roads, ["src", "dst", "distance"]), towns)


@pytest.fixture(scope="module")
def router(spark, network):
    return Router(network, create_requests(spark, PAIRS))


def test_greedy_routes(router):
    routes = router.greedy()
    assert column(routes, "cost") == [450, 450, 239, 366, 615]
    assert column(routes, "path")[0] == ["Arad", "Sibiu", "Fagaras", "Bucharest"]


def test_hill_climbing_gets_stuck_in_mehadia(router):
    routes = router.hill_climb()
    assert column(routes, "cost") == [450, 450, 239, 366, 181]
    assert column(routes, "status") == ["ok", "ok", "ok", "ok", "stuck"]
    assert column(routes, "path")[-1] == ["Timisoara", "Lugoj", "Mehadia"]


def test_annealed_routes_have_correct_endpoints_and_costs(router, network):
    routes = router.annealed()
    assert [(path[0], path[-1]) for path in column(routes, "path")] == PAIRS
    recomputed = compute_path_costs(
        routes.select("request_id", "path"), network.undirected()
    )
    assert column(routes, "cost") == column(recomputed, "cost")


def test_detour_costs(spark, network):
    detours = [
        (0, ["Arad", "Sibiu", "Rimnicu", "Craiova", "Pitesti", "Bucharest"]),
        (
            1,
            [
                "Bucharest",
                "Pitesti",
                "Craiova",
                "Rimnicu",
                "Sibiu",
                "Oradea",
                "Zerind",
                "Arad",
            ],
        ),
    ]
    paths = spark.createDataFrame(detours, ["request_id", "path"])
    assert column(compute_path_costs(paths, network.undirected()), "cost") == [605, 762]


def test_validation_rejects_unknown_and_identical_endpoints(spark, network):
    requests = create_requests(
        spark, [("Boston", "Arad"), ("Arad", "Arad"), ("Arad", "Bucharest")]
    )
    assert column(validate(requests, network.towns), "status") == [
        "unknown_origin",
        "same_endpoints",
        "ok",
    ]


def test_finds_top_two_next_hop_candidates(spark, network):
    best = find_best_candidates(
        create_requests(spark, PAIRS[:1]), network.towns, network.roads, k=2
    )
    assert_rows_equal(
        best.select("rank", "next_town", "n_candidates"),
        [(1, "Sibiu", 3), (2, "Timisoara", 3)],
    )
