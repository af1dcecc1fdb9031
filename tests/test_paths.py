"""Tests for shuffle behavior and edge-case handling in the trip queries."""

from datetime import datetime
from itertools import combinations, product

import pytest

from ridgeway.operators.paths import compute_path_costs, legs_with_distances
from ridgeway.plans import trips
from ridgeway.sources import tables
from tests.support import assert_rows_equal, configured, write_table

NOW = datetime(2025, 6, 16)
ROADS_SCHEMA = "town_a string, town_b string, distance bigint"

# Synthetic rows of (`trip_id`, `request_id`, `visited`).
EDGE_CASE_TRIPS = [
    *[(1, 7, ["A", "B", "C"])] * 3,
    (2, 7, None),
    (3, 7, []),
    (4, 7, [None]),
    (5, 7, [None, None]),
    (6, 7, ["A", None, "C"]),
    (7, None, ["D"]),
    (8, 99, ["Nowhere"]),
    (9, 7, ["A", "A", "C"]),
    (10, 7, ["A", "B", "A", "C"]),
    (11, 7, ["A", "B"]),
    (11, 7, ["B", "C"]),
    (None, 7, ["A", "C"]),
]


@pytest.fixture(params=["-1", "10m"], ids=["shuffled", "broadcast"])
def any_join(spark, request):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield


@pytest.fixture
def query_on(spark, tmp_path):
    """Run a query on the given trips, using roads A-B (distance 3), B-C (4), C-D (5) and A-C (9)."""

    def run_query(query, trip_rows, request_rows=((7, "A", " C"),)):
        for table, rows in [
            (tables.TOWNS, [(name, i, 0, None) for i, name in enumerate("ABCD")]),
            (
                tables.ROAD_LISTS,
                [("A", {"B": 3, "C": 9}, None), ("C", {"B": 4, "D": 5}, None)],
            ),
            (
                tables.ROUTE_REQUESTS,
                [
                    (request_id, 1, *endpoints, NOW, NOW)
                    for request_id, *endpoints in request_rows
                ],
            ),
            (
                tables.TRIPS,
                [
                    (trip_id, request_id, NOW, visited)
                    for trip_id, request_id, visited in trip_rows
                ],
            ),
        ]:
            write_table(table, table.path(tmp_path), rows, files=2)
        return query(spark, str(tmp_path))

    return run_query


def get_shuffle_nodes(df):
    """Execute `df` with automatic broadcast joins disabled and return the shuffle nodes in its plan."""

    def find_shuffles(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return find_shuffles(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return find_shuffles(node.plan())
        shuffles = [node] if node_type == "ShuffleExchangeExec" else []
        return sum(
            (
                find_shuffles(node.children().apply(i))
                for i in range(node.children().size())
            ),
            shuffles,
        )

    with configured(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df.collect()
    return find_shuffles(df._jdf.queryExecution().executedPlan())


def get_shuffle_column_types(df):
    return [
        [field.dataType().typeName() for field in node.schema().fields()]
        for node in get_shuffle_nodes(df)
    ]


def test_full_paths_are_shuffled_only_for_deduplication_and_neighbor_join(query_on):
    shuffles = get_shuffle_column_types(
        query_on(trips.expand_frontier, EDGE_CASE_TRIPS)
    )
    assert sum("array" in types or "binary" in types for types in shuffles) == 2


def test_expand_frontier_handles_edge_cases(query_on, any_join):
    assert_rows_equal(
        query_on(trips.expand_frontier, EDGE_CASE_TRIPS),
        [
            (1, "D", 5, 12),
            (7, "C", 5, 5),
            (10, "D", 5, 20),
            (11, "A", 9, 16),
            (11, "D", 5, 12),
            (None, "B", 4, 13),
            (None, "D", 5, 14),
        ],
    )


def test_road_lookup_uses_single_join_key_and_adds_only_distance(spark):
    paths = spark.createDataFrame(
        [(1, ["A", "B", "C"])], "trip_id int, path array<string>"
    )
    roads = spark.createDataFrame([("A", "B", 3)], ROADS_SCHEMA)
    shuffles = sorted(
        map(sorted, get_shuffle_column_types(compute_path_costs(paths, roads)))
    )
    assert shuffles == [
        ["boolean", "integer", "long"],
        ["boolean", "integer", "string"],
        ["long", "string"],
    ]


def test_path_cost_handles_edge_cases(query_on, any_join):
    assert_rows_equal(
        query_on(trips.path_cost, EDGE_CASE_TRIPS),
        [
            (1, 2, 0, 7),
            (2, 0, 0, None),
            (3, 0, 0, None),
            (4, 0, 0, 0),
            (5, 1, 1, None),
            (6, 2, 2, None),
            (7, 0, 0, 0),
            (8, 0, 0, 0),
            (9, 2, 1, None),
            (10, 3, 0, 15),
            (11, 2, 0, 7),
            (None, 1, 0, 9),
        ],
    )


def test_road_join_keys_do_not_collide_when_concatenated_names_match(spark):
    names = sorted(
        ["", "1", ":", ":1", "A", "A:", "A:1", "AB", "ABC", "B", "BC", "C", "É", "ÉC"]
    )
    distances = {
        endpoints: i for i, endpoints in enumerate(combinations(names, 2), 1) if i % 5
    }
    roads = spark.createDataFrame(
        [(*endpoints, distance) for endpoints, distance in distances.items()],
        ROADS_SCHEMA,
    )
    paths = list(enumerate(map(list, product(names, repeat=2))))
    costs = compute_path_costs(spark.createDataFrame(paths, ["trip_id", "path"]), roads)
    assert_rows_equal(
        costs.select("trip_id", "cost"),
        [(i, distances.get(tuple(sorted(path)))) for i, path in paths],
    )


def test_single_path_does_not_require_id_column(spark):
    path = spark.createDataFrame([(["A", "B", "A"],)], ["path"])
    assert_rows_equal(
        compute_path_costs(path, spark.createDataFrame([("A", "B", 3)], ROADS_SCHEMA)),
        [(2, 0, 6)],
    )


def test_trip_audit_filters_on_endpoints_and_drops_endpoint_columns_before_shuffling_legs(
    query_on,
):
    trip_rows = [
        (1, 7, list("AB" * 50 + "C")),
        (2, 7, list("AB" * 500)),
        (3, None, list("AC" * 500)),
    ]
    shuffles = get_shuffle_nodes(query_on(trips.trip_audit, trip_rows))
    sizes = [
        (
            node.metrics().apply("shuffleRecordsWritten").value(),
            node.schema().fieldNames(),
        )
        for node in shuffles
    ]
    assert [
        (n_rows, "first_town" in columns) for n_rows, columns in sizes if n_rows > 10
    ] == [(102, False)] * 2


def test_paths_without_legs_do_not_skew_road_lookup(spark):
    paths = spark.range(4000).selectExpr("id", "CAST(NULL AS array<string>) AS path")
    legs = legs_with_distances(
        paths, spark.createDataFrame([("A", "B", 3)], ROADS_SCHEMA), keep_legless=True
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows_per_task = (
            legs.selectExpr("spark_partition_id() AS task", "distance")
            .groupBy("task", "distance")
            .count()
        )
        assert {
            (row.distance, row["count"] < 1000) for row in rows_per_task.collect()
        } == {(None, True)}


def test_trip_audit_handles_edge_cases(query_on, any_join):
    assert_rows_equal(
        query_on(trips.trip_audit, EDGE_CASE_TRIPS),
        [
            (1, 7, "ok"),
            (2, 7, "empty"),
            (3, 7, "empty"),
            (4, 7, "wrong_start"),
            (5, 7, "wrong_start"),
            (6, 7, "missing_road"),
            (7, None, "no_request"),
            (8, 99, "no_request"),
            (9, 7, "missing_road"),
            (10, 7, "repeated_town"),
            (11, 7, "wrong_end"),
            (11, 7, "wrong_start"),
            (None, 7, "ok"),
        ],
    )


def test_distinct_rows_with_same_id_are_audited_separately(query_on, any_join):
    request_rows = [
        (7, "A", "C"),
        (7, "A ", "C"),
        (8, "B", "C"),
        (8, None, "C"),
        (None, "A", "C"),
    ]
    paths = [
        (1, 7, "AC"),
        (1, 7, "ABC"),
        (1, 7, "ABDC"),
        (2, 7, "ABC"),
        (2, 7, "ADC"),
        (3, 8, "AC"),
        (4, None, "AC"),
    ]
    assert_rows_equal(
        query_on(
            trips.trip_audit,
            [(*ids, list(towns)) for *ids, towns in paths],
            request_rows,
        ),
        [
            *[(1, 7, "ok")] * 2,
            (1, 7, "missing_road"),
            (2, 7, "missing_road"),
            *[(3, 8, "wrong_start")] * 2,
            (4, None, "no_request"),
        ],
    )
