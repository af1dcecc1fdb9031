"""Tests that road endpoint bands are derived from town names and coordinates without a join."""

from ridgeway.operators.routing.network import BANDS, RoadNetwork
from tests.test_regions import build_network


def test_road_bands_match_town_bands_without_shuffle(spark, monkeypatch):
    plans, original_store = [], RoadNetwork._store

    def store_spy(network, roads):
        plans.append(roads._jdf.queryExecution().executedPlan().toString())
        original_store(network, roads)

    monkeypatch.setattr(RoadNetwork, "_store", store_spy)
    points = {f"{x}/{y}": (x // 2, -y // 2) for x in range(12) for y in range(12)}
    network = build_network(
        spark,
        points,
        [(a, b, 2) for a, b in zip(points, list(points)[1:])],
        region_roads=60,
    )
    bands = {row.town: row.band for row in network.towns.collect()}
    roads = network.roads.collect()
    assert bands.keys() == points.keys() and set(bands.values()) == set(
        range(network.n_regions * BANDS)
    )
    assert len(roads) == 2 * (len(points) - 1)
    assert all(
        (road.src_band, road.dst_band) == (bands[road.src], bands[road.dst])
        for road in roads
    )
    assert "Join" not in plans[0] and "Exchange" not in plans[0]
