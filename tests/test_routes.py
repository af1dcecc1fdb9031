"""Tests comparing the routing queries with a brute-force reference implementation."""

import math
import random

import pytest

from ridgeway.plans import requests, tours, trips
from tests.plain_routing import plain_map
from tests.support import assert_rows_equal, deduplicate_rows, read_rows

PATH_SEPARATOR = " → "
COOLING_SCHEDULES = {
    "geometric": [max(0.99**t, 0.01) for t in range(1000)],
    "exponential": [20 * math.exp(-0.005 * t) for t in range(1000)],
    "reciprocal": [1 / (1 + t) for t in range(1000)],
}


def build_expected_route(reference, path):
    return (
        ("ok", PATH_SEPARATOR.join(path), len(path) - 1, reference.cost(path))
        if path
        else ("unreachable", None, None, None)
    )


def assert_proportions_close(actual, expected):
    """Assert that two samples of binary outcomes, paired by request, agree within four standard errors."""
    disagreements = sum(a != b for a, b in zip(actual, expected, strict=True))
    assert abs(sum(actual) - sum(expected)) <= 4 * math.sqrt(disagreements)


def test_trip_detours(result_of, folder):
    reference, expected = plain_map(folder), []
    for trip in deduplicate_rows(read_rows(folder, "trips")):
        path = trip["visited"] or [None]
        if path[0] != path[-1] and all(
            b in reference.roads.get(a, ()) for a, b in zip(path, path[1:])
        ):
            trip_cost = reference.cost(path)
            min_cost = reference.least_cost(path[0], path[-1])
            expected.append(
                (
                    trip["trip_id"],
                    trip_cost,
                    min_cost,
                    trip_cost - min_cost,
                    trip_cost / min_cost,
                )
            )
    assert_rows_equal(result_of(trips.trip_detours), expected)


def test_tour_road_cost(result_of, folder):
    reference, expected = plain_map(folder), []
    for tour in read_rows(folder, "tours"):
        stops = [
            stop
            for stop in dict.fromkeys(tour["stops"] or [])
            if stop in reference.points
        ]
        costs = [
            reference.least_cost(a, b) for a, b in zip(stops, stops[1:] + stops[:1])
        ]
        if len(stops) > 1:
            expected.append(
                (
                    tour["tour_id"],
                    len(costs),
                    costs.count(None),
                    None if None in costs else sum(costs),
                )
            )
    assert_rows_equal(result_of(tours.tour_road_cost), expected)


def test_normalize_names(result_of, folder):
    points, expected = plain_map(folder).points, []
    for row in deduplicate_rows(read_rows(folder, "route_requests")):
        names = [
            row[column] and row[column].strip().title() for column in ("origin", "goal")
        ]
        expected.append(
            (row["request_id"], *names, *(name in points for name in names))
        )
    assert_rows_equal(result_of(requests.normalize_names), expected)
