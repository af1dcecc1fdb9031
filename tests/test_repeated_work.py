"""Tests that routing computes each expensive step once and reuses it across strategies and outputs."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridgeway.datasets.road_map import RoadMap
from ridgeway.operators.routing import network as regions
from ridgeway.operators.routing.region import (
    HIGH_DEGREE_THRESHOLD,
    RegionRoads,
    pack_region,
)
from ridgeway.operators.routing.spelling import decode_path_expr, encode_names
from ridgeway.sources.tables import ROAD_LISTS, ROUTE_REQUESTS, TOWNS
from ridgeway.streaming import traffic
from tests.support import assert_rows_equal, write_table
from tests.test_areas import CHAIN_EDGES, TOWN_COORDINATES
from tests.test_regions import build_network

REQUEST_PAIRS = [
    ("A", "D"),
    ("D", "B"),
    ("D", "B"),
    ("C", "B"),
    ("A", "Isle"),
    ("A", "Nowhere"),
]


@pytest.fixture
def inputs(spark, tmp_path):
    """Write the request, town and road list tables for a chain from A to E plus one isolated town."""
    towns = [(name, i, 0, None) for i, name in enumerate([*"ABCDE", "Isle"])]
    road_lists = [(a, {b: 1}, None) for a, b in zip("ABCD", "BCDE")]
    requests = [(i, 0, *pair, None, None) for i, pair in enumerate(REQUEST_PAIRS)]
    tables = ((ROUTE_REQUESTS, requests), (TOWNS, towns), (ROAD_LISTS, road_lists))
    return [write_table(table, table.path(tmp_path), rows) for table, rows in tables]


def counted(df, accumulator):
    """Return `df` with a no-op filter that increments `accumulator` each time a row is evaluated."""
    return df.where(
        F.udf(lambda _: accumulator.add(1) or True, "boolean").asNondeterministic()(
            df.columns[0]
        )
    )


def test_roads_are_serialized_once_for_regions_and_areas(spark, monkeypatch):
    network = build_network(spark, TOWN_COORDINATES, CHAIN_EDGES)
    n_serialized = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        regions,
        "pack_region",
        lambda rows: n_serialized.add(len(rows)) or pack_region(rows),
    )
    network.areas()
    roads = []
    for region in (
        RegionRoads([bytes(row.pack)]) for row in network.regions().collect()
    ):
        roads += zip(
            *(
                region.names.take(ids).to_pylist()
                for ids in (region.source, region.target)
            ),
            region.distance
        )
    assert sorted(roads) == sorted(
        CHAIN_EDGES + [(b, a, distance) for a, b, distance in CHAIN_EDGES]
    )
    assert n_serialized.value < 1.05 * (network.n_roads + len(TOWN_COORDINATES))


def test_town_degrees_are_computed_only_when_a_hub_may_exist(spark, monkeypatch):
    monkeypatch.setattr(regions, "cut_hubs", lambda *_: "counted")
    spokes = [
        ("town 000", town, 1)
        for town in list(TOWN_COORDINATES)[-HIGH_DEGREE_THRESHOLD:]
    ]
    assert (
        build_network(
            spark, TOWN_COORDINATES, CHAIN_EDGES, hub_roads=HIGH_DEGREE_THRESHOLD
        ).hubs()
        is None
    )
    assert (
        build_network(
            spark,
            TOWN_COORDINATES,
            CHAIN_EDGES + spokes,
            hub_roads=HIGH_DEGREE_THRESHOLD,
        ).hubs()
        == "counted"
    )


def test_request_batch_is_validated_once(spark, inputs, tmp_path, monkeypatch):
    n_validated = spark.sparkContext.accumulator(0)
    validate = traffic.validate
    monkeypatch.setattr(
        traffic, "validate", lambda *tables: counted(validate(*tables), n_validated)
    )
    job = traffic.RouteAnswers(spark, str(tmp_path / "out"), *inputs[1:])
    job.catch_up(inputs[0])
    routes = job.read(job.ANSWERS).select("requests", "path", "cost")
    assert_rows_equal(
        routes,
        [
            (1, "A → B → C → D", 3),
            (2, "D → C → B", 2),
            (1, "C → B", 1),
            (1, None, None),
        ],
    )
    assert n_validated.value == len(REQUEST_PAIRS)


def test_path_encoding_round_trips_with_and_without_escapes(spark):
    # Synthetic names, including empty strings and names containing the terminator and escape characters.
    paths = [[], [""], ["", "é", ""], ["A", "Бор 𝄞"], ["\x00", "a\x01\x02", "\x01\x01"]]
    encoded = [("".join(encode_names(pa.array(path, pa.string()))),) for path in paths]
    rows = (
        spark.createDataFrame([*encoded, (None,)], "path string")
        .selectExpr(decode_path_expr("path"))
        .collect()
    )
    assert [names for (names,) in rows] == [*paths, None]
