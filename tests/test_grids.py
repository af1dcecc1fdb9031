"""Tests for simulated annealing walkers against the exact distribution of their Markov chain."""

import math
from collections import Counter

import numpy as np
import pytest

from ridgeway.operators.grids import (
    FOUR_NEIGHBOURS,
    EIGHT_NEIGHBOURS,
    run_simulated_annealing,
)
from ridgeway.plans import grids
from ridgeway.sources.tables import HEIGHT_GRIDS
from tests.support import as_dicts, assert_rows_equal, group_rows, read_rows


def get_grids_with_valid_start(folder):
    """Yield (grid ID, heights by cell, start cell) for each grid whose start cell has a height."""
    for grid in read_rows(folder, "height_grids"):
        rows = enumerate(grid["heights"] or [])
        cells = {
            (i, j): value
            for i, row in rows
            for j, value in enumerate(row or [])
            if value is not None
        }
        if (start := (grid["start_i"], grid["start_j"])) in cells:
            yield grid["grid_id"], cells, start


def compute_exact_walk_outcomes(cells, start, moves):
    """Return the probability of ending in each cell and the expected number of moves."""
    probabilities = Counter({start: 1.0})
    expected_moves = 0.0
    for step in range(100):
        temperature = 20 * math.exp(-0.005 * step)
        for (i, j), probability in list(probabilities.items()):
            neighbours = [
                (i + di, j + dj) for di, dj in moves if (i + di, j + dj) in cells
            ]
            for cell in neighbours:
                flow = (
                    probability
                    / len(neighbours)
                    * math.exp(min(cells[cell] - cells[i, j], 0) / temperature)
                )
                probabilities.update({cell: flow, (i, j): -flow})
                expected_moves += flow
    return probabilities, expected_moves


def group_by_grid(walks):
    return group_rows(as_dicts(walks), "grid_id")


@pytest.mark.parametrize("moves", [FOUR_NEIGHBOURS, EIGHT_NEIGHBOURS])
def test_final_positions_match_markov_chain_distribution(spark, awkward_folder, moves):
    n = 5000
    walks = group_by_grid(
        run_simulated_annealing(
            HEIGHT_GRIDS.read(spark, awkward_folder), moves, walkers=n
        )
    )
    for grid_id, cells, start in get_grids_with_valid_start(awkward_folder):
        probabilities, expected_moves = compute_exact_walk_outcomes(cells, start, moves)
        end_counts = Counter((walk["i"], walk["j"]) for walk in walks[grid_id])
        for cell in cells:
            assert (
                abs(end_counts[cell] - n * probabilities[cell])
                <= 4.5 * math.sqrt(n * abs(probabilities[cell])) + 2
            )
        move_counts = [walk["moves"] for walk in walks[grid_id]]
        assert (
            abs(np.mean(move_counts) - expected_moves)
            <= 4.5 * np.std(move_counts) / math.sqrt(n) + 1e-6
        )


def test_each_grid_with_valid_start_has_100_walkers_on_valid_cells(result_of, folder):
    walks = group_by_grid(result_of(grids.grid_walkers))
    for grid_id, cells, (i, j) in get_grids_with_valid_start(folder):
        assert sorted(walk["walker"] for walk in walks[grid_id]) == list(range(100))
        for walk in walks.pop(grid_id):
            assert cells[walk["i"], walk["j"]] == walk["height"]
            assert max(abs(walk["i"] - i), abs(walk["j"] - j)) <= walk["moves"] <= 100
    assert not walks


def test_peak_search_aggregates_same_walks_regardless_of_partitioning(
    spark, result_of, folder
):
    walks = group_by_grid(
        run_simulated_annealing(HEIGHT_GRIDS.read(spark, folder).coalesce(1))
    )
    expected = []
    for grid_id, cells, start in get_grids_with_valid_start(folder):
        height_counts = Counter(walk["height"] for walk in walks[grid_id])
        outcomes = ",".join(
            f"{height}:{height_counts[height]}" for height in sorted(height_counts)
        )
        expected.append(
            (
                grid_id,
                cells[start],
                100,
                outcomes,
                max(height_counts),
                max(cells.values()),
            )
        )
    assert_rows_equal(result_of(grids.peak_search_job), expected)
