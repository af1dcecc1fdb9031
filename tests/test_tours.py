"""Tests comparing tour optimization with brute-force search over 2-opt moves and permutations."""

import math
from itertools import combinations, permutations

import numpy as np
import pytest

from ridgeway.functions import two_opt
from ridgeway.plans import tours
from tests.support import as_dicts, assert_rows_equal, group_rows, read_rows

PATH_SEPARATOR = " → "


def places(tour):
    points = {
        name: (point["x"], point["y"])
        for name, point in (tour["locations"] or {}).items()
        if point
    }
    return {name: point for name, point in points.items() if None not in point}


def get_valid_stops(tour):
    points = places(tour)
    return {name: points[name] for name in tour["stops"] or [] if name in points}


def compute_distance_matrix(points):
    return np.array([[math.dist(a, b) for b in points] for a in points])


def lengths(distances, orders):
    return distances[orders, np.roll(orders, 1, axis=-1)].sum(axis=-1)


def reversals(n):
    """Return the identity permutation followed by every segment reversal, ordered by start and then end index."""
    order = list(range(n))
    moves = [
        order[:a] + order[a : b + 1][::-1] + order[b + 1 :]
        for a, b in combinations(order, 2)
    ]
    return np.array([order, *moves])


def run_reference_local_search(points):
    distances = np.rint(1000 * compute_distance_matrix(points)).astype(int)
    moves = reversals(len(points))
    order, n_moves = moves[0], 0
    while best_move := lengths(distances, order[moves]).argmin():
        order = order[moves[best_move]]
        n_moves = n_moves + 1
    return lengths(distances, moves[0]), lengths(distances, order), n_moves, order


def assert_locally_optimal(route, points, length):
    names = route.split(PATH_SEPARATOR)
    assert sorted(names) == sorted(points)
    candidate_lengths = lengths(
        compute_distance_matrix([points[name] for name in names]), reversals(len(names))
    )
    assert (
        length == pytest.approx(candidate_lengths[0])
        and candidate_lengths.min() >= candidate_lengths[0] - 1e-5
    )


def test_improve_tours(result_of, folder):
    expected = []
    for tour in read_rows(folder, "tours"):
        if stops := get_valid_stops(tour):
            *metrics, order = run_reference_local_search(stops.values())
            expected.append(
                (
                    tour["tour_id"],
                    *metrics,
                    PATH_SEPARATOR.join(list(stops)[i] for i in order),
                )
            )
    assert_rows_equal(result_of(tours.improve_tours), expected)


@pytest.mark.parametrize("extent", [4, 1000])
def test_blockwise_two_opt_matches_reference_on_long_tours(monkeypatch, extent):
    monkeypatch.setattr(two_opt, "_BLOCK_CELLS", 100)
    points = (
        np.random.default_rng(extent).integers(0, extent, (2, 12, 30)).astype(float)
    )
    for tour_index, (order, n_moves) in enumerate(
        zip(*two_opt.descend_steepest(points, 1000))
    ):
        *_, expected_n_moves, expected_order = run_reference_local_search(
            points[:, tour_index].T
        )
        assert (n_moves, order.tolist()) == (expected_n_moves, expected_order.tolist())


def test_planned_tours_are_two_opt_optimal(result_of, folder):
    points_by_tour = {
        tour["tour_id"]: points
        for tour in read_rows(folder, "tours")
        if (points := places(tour))
    }
    result = as_dicts(result_of(tours.tour_planning_job))
    assert sorted(row["tour_id"] for row in result) == sorted(points_by_tour)
    for row in result:
        points = points_by_tour[row["tour_id"]]
        start_length = lengths(
            compute_distance_matrix([points[name] for name in sorted(points)]),
            np.arange(row["n_places"]),
        )
        assert row["final_length"] <= row["start_length"] == pytest.approx(start_length)
        assert_locally_optimal(row["route"], points, row["final_length"])


def test_restarts_find_near_optimal_small_tours(result_of, folder):
    stops_by_tour = {
        row["tour_id"]: stops
        for row in read_rows(folder, "tours")
        if (stops := get_valid_stops(row))
    }
    result = group_rows(as_dicts(result_of(tours.tour_restarts)), "tour_id")
    near_optimal = []
    assert result.keys() == stops_by_tour.keys()
    for tour_id, rows in result.items():
        assert sorted(row["restart"] for row in rows) == list(range(1, 11))
        for row in rows:
            assert_locally_optimal(
                row["route"], stops_by_tour[tour_id], row["tour_length"]
            )
        (best,) = (row["tour_length"] for row in rows if row["is_best"])
        assert best == min(row["tour_length"] for row in rows)
        if 4 <= (n_stops := rows[0]["n_stops"]) <= 9:
            orders = np.array([(0, *rest) for rest in permutations(range(1, n_stops))])
            near_optimal.append(
                best
                <= 1.02
                * lengths(
                    compute_distance_matrix(stops_by_tour[tour_id].values()), orders
                ).min()
            )
    assert np.mean(near_optimal) >= 0.95
