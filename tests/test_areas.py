"""Tests that areas are assembled from bands that are each packed only once."""

from ridgeway.operators.routing import network as regions
from ridgeway.operators.routing.region import RegionRoads, pack_region
from tests.test_regions import build_network

TOWN_COORDINATES = {f"town {n:03}": (0, n) for n in range(240)}
CHAIN_EDGES = [(a, b, 2) for a, b in zip(TOWN_COORDINATES, list(TOWN_COORDINATES)[1:])]


def test_margin_roads_are_not_repacked_for_each_area(spark, monkeypatch):
    network = build_network(spark, TOWN_COORDINATES, CHAIN_EDGES)
    packed_row_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        regions,
        "pack_region",
        lambda rows: packed_row_count.add(len(rows)) or pack_region(rows),
    )
    areas = [RegionRoads([bytes(area.pack)]) for area in network.areas().collect()]
    assert sum(len(area.target) for area in areas) > 1.25 * network.n_roads
    assert (
        network.n_roads
        < packed_row_count.value
        < 1.05 * (network.n_roads + len(TOWN_COORDINATES))
    )


def test_area_keeps_only_shortest_exit_road_per_town(spark):
    hub_edges = [("town 000", f"town {n}", 1000 - n) for n in range(100, 240)]
    (pack,) = (
        build_network(spark, TOWN_COORDINATES, CHAIN_EDGES + hub_edges)
        .areas()
        .where("area = 0")
        .select("pack")
        .first()
    )
    area = RegionRoads([bytes(pack)])
    area_towns = set(area.names.filter(area.inside).to_pylist())
    exit_distances = area.distance[(area.source == 0) & ~area.inside[area.target]]
    assert exit_distances.tolist() == [
        min(distance for _, town, distance in hub_edges if town not in area_towns)
    ]
