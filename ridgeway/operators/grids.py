"""Peak finding on height grids. Each row is a grid: `grid_id`, `heights`, and the start cell `start_i`, `start_j`.

Cells are the non-null `heights[i][j]` values; grid rows may be ragged or null. Each grid is stored in a single
row, so neighbours are looked up by index and cells are never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgeway.functions.annealing import (
    Schedule,
    acceptance,
    exponential_cooling,
    temperatures,
    uniform,
)
from ridgeway.functions.arrow import (
    enumerate_runs,
    list_sizes,
    sizes_to_offsets,
    to_numpy,
)
from ridgeway.functions.sql import array, named_exprs

Moves = Sequence[tuple[int, int]]

# Neighbour offsets (di, dj) for 4-connectivity (shared edge) and 8-connectivity (shared edge or corner).
FOUR_NEIGHBOURS: Moves = ((-1, 0), (0, -1), (0, 1), (1, 0))
EIGHT_NEIGHBOURS: Moves = (
    (-1, -1),
    (-1, 0),
    (-1, 1),
    (0, -1),
    (0, 1),
    (1, -1),
    (1, 0),
    (1, 1),
)

START_HEIGHT = "get(get(heights, start_i), start_j)"
MAX_HEIGHT = "array_max(flatten(array_compact(heights)))"

# Approximate number of cells plus walkers in each group of grids unpacked together.
_GROUP_SIZE = 100_000


def to_cells(grids: DataFrame) -> DataFrame:
    """Explode grids into one row per cell, with `grid_id`, `i`, `j` and `height`."""
    rows = grids.selectExpr("grid_id", "posexplode(heights) AS (i, cells)")
    return rows.selectExpr("grid_id", "i", "posexplode(cells) AS (j, height)").where(
        "height IS NOT NULL"
    )


def find_local_peaks(grids: DataFrame, moves: Moves = FOUR_NEIGHBOURS) -> DataFrame:
    """Return cells with no higher neighbour, flagging strict (`is_strict`) and global (`is_summit`) maxima."""
    rows = grids.selectExpr("grid_id", "heights", f"{MAX_HEIGHT} AS top")
    cells = rows.selectExpr("*", "posexplode(heights) AS (i, cells)").selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (j, height)"
    )
    neighbour_max = f"array_max({array(f'get(get(heights, i + {di}), j + {dj})' for di, dj in moves)})"
    return cells.where(
        f"height IS NOT NULL AND ({neighbour_max} > height) IS NOT TRUE"
    ).selectExpr(
        "grid_id",
        "i",
        "j",
        "height",
        f"NOT ({neighbour_max} <=> height) AS is_strict",
        "height = top AS is_summit",
    )


def find_basins(grids: DataFrame, moves: Moves = FOUR_NEIGHBOURS) -> DataFrame:
    """Run steepest-ascent hill climbing from every cell and return one row per basin of attraction.

    Ties between neighbours are broken by the order of `moves`.
    """

    def compute_basins(batch: pa.RecordBatch) -> dict:
        graph = _GridGraph(batch, moves)
        cell_ids = np.arange(graph.size)
        neighbour_heights = np.where(
            graph.neighbours >= 0,
            graph.height[graph.neighbours],
            np.iinfo(np.int64).min,
        )
        can_ascend = neighbour_heights.max(axis=1) > graph.height
        destination = np.where(
            can_ascend,
            graph.neighbours[cell_ids, neighbour_heights.argmax(axis=1)],
            cell_ids,
        )
        path_length = can_ascend.astype(np.int32)
        while can_ascend[destination].any():
            destination, path_length = (
                destination[destination],
                path_length + path_length[destination],
            )
        max_path_length = np.zeros_like(path_length)
        np.maximum.at(max_path_length, destination, path_length)
        peak_ids = np.flatnonzero(~can_ascend)
        return {
            **graph.describe(peak_ids),
            "n_cells": np.bincount(destination, minlength=graph.size)[peak_ids],
            "longest_climb": max_path_length[peak_ids],
            "holds_start": np.isin(
                peak_ids, destination[graph.start[graph.start >= 0]]
            ),
        }

    peaks = _apply_to_grid_groups(
        grids, compute_basins, "n_cells bigint, longest_climb int, holds_start boolean"
    )
    return peaks.withColumnsRenamed({"i": "peak_i", "j": "peak_j"})


def run_simulated_annealing(
    grids: DataFrame,
    moves: Moves = FOUR_NEIGHBOURS,
    walkers: int = 100,
    steps: int = 100,
    schedule: Schedule | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run independent walkers from each grid's start cell and return each walker's final cell.

    At each step, a walker proposes a random neighbour and accepts it with probability e^(-drop / temperature),
    where drop is the decrease in height. Grids without a valid start cell are skipped.
    """
    step_temperatures = temperatures(schedule or exponential_cooling(), steps)

    def anneal(batch: pa.RecordBatch) -> dict:
        graph = _GridGraph(batch, moves)
        degrees = (graph.neighbours >= 0).sum(axis=1)
        flat_neighbours = np.sort(graph.neighbours, axis=1)[:, ::-1].ravel()
        seeds = to_numpy(pc.list_flatten(batch["seeds"]))
        current = graph.start.repeat(walkers)
        move_counts = np.zeros(len(current), np.int32)
        for step, temperature in enumerate(step_temperatures):
            # The integer part selects the neighbour; the fractional part is an independent uniform draw.
            draw = uniform(seeds, step) * degrees[current]
            neighbour_idx = draw.astype(np.int64)
            proposed = flat_neighbours[current * len(moves) + neighbour_idx]
            accepted = (proposed >= 0) & (
                draw - neighbour_idx
                < acceptance(
                    graph.height[current] - graph.height[proposed], temperature
                )
            )
            current = np.where(accepted, proposed, current)
            move_counts += accepted
        walker_ids = np.tile(np.arange(walkers, dtype=np.int32), batch.num_rows)
        return {**graph.describe(current), "walker": walker_ids, "moves": move_counts}

    seeds_expr = f"transform(sequence(0, {walkers - 1}), walker -> xxhash64({seed}L, grid_id, walker)) AS seeds"
    seeded_grids = grids.where(f"{START_HEIGHT} IS NOT NULL").selectExpr(
        "*", seeds_expr
    )
    final_cells = _apply_to_grid_groups(
        seeded_grids, anneal, "walker int, moves int", walkers
    )
    return final_cells.select("grid_id", "walker", "i", "j", "height", "moves")


def summarize_restarts(
    runs: DataFrame, outcome_col: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's run count (`runs`), ascending value:count pairs (`outcomes`) and maximum (`best`)."""
    outcome_counts = runs.groupBy(*by, outcome_col).agg(*named_exprs(times="count(*)"))
    histogram = f"sort_array(collect_list(({outcome_col} AS value, times)))"
    return outcome_counts.groupBy(*by).agg(
        *named_exprs(
            runs="int(sum(times))",
            outcomes=f"array_join(transform({histogram}, t -> concat(t.value, ':', t.times)), ',')",
            best=f"max({outcome_col})",
        )
    )


def _apply_to_grid_groups(
    grids: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    result_schema: str,
    walkers: int = 0,
) -> DataFrame:
    """Apply `func` to groups of whole grids. It must return the cell columns, then those in `result_schema`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heights = batch["heights"]
            cell_offsets = sizes_to_offsets(list_sizes(pc.list_flatten(heights)))[
                sizes_to_offsets(list_sizes(heights))[:-1]
            ]
            group_ids = (
                cell_offsets + walkers * np.arange(batch.num_rows)
            ) // _GROUP_SIZE
            _, starts, counts = np.unique(
                group_ids, return_index=True, return_counts=True
            )
            for start, count in zip(starts, counts):
                yield pa.record_batch(func(batch.slice(start, count)))

    key_schema = grids.select("grid_id").schema.toNullable().toDDL()
    return grids.mapInArrow(
        process_batches, f"{key_schema}, i int, j int, height int, {result_schema}"
    )


class _GridGraph:
    """Adjacency graph for a batch of grids. Cells have sequential IDs; -1 marks a missing cell."""

    def __init__(self, grids: pa.RecordBatch, moves: Moves):
        rows = pc.list_flatten(grids["heights"])
        flat_heights = pc.list_flatten(rows)
        self._grids = grids
        self._depth = list_sizes(grids["heights"])
        self._width = list_sizes(rows)
        is_cell = to_numpy(flat_heights.is_valid())
        self._number = np.where(is_cell, np.cumsum(is_cell) - 1, -1)

        row, self.j = (indexes[is_cell] for indexes in enumerate_runs(self._width))
        self.grid, self.i = (indexes[row] for indexes in enumerate_runs(self._depth))
        self.height = to_numpy(flat_heights.drop_null()).astype(np.int64)
        self.size = len(self.height)
        self.neighbours = np.column_stack(
            [self._find(self.grid, self.i + di, self.j + dj) for di, dj in moves]
        )
        start_i, start_j = (
            to_numpy(grids[name], null=-1) for name in ("start_i", "start_j")
        )
        self.start = self._find(np.arange(grids.num_rows), start_i, start_j)

    def describe(self, cell_ids: np.ndarray) -> dict:
        int_columns = {"i": self.i, "j": self.j, "height": self.height}
        return {
            "grid_id": self._grids["grid_id"].take(self.grid[cell_ids]),
            **{
                name: values[cell_ids].astype(np.int32)
                for name, values in int_columns.items()
            },
        }

    def _find(self, grid: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        cell_ids = np.full(len(grid), -1)
        candidates = np.flatnonzero((i >= 0) & (i < self._depth[grid]) & (j >= 0))
        row = sizes_to_offsets(self._depth)[grid[candidates]] + i[candidates]
        in_bounds = j[candidates] < self._width[row]
        cell_ids[candidates[in_bounds]] = self._number[
            sizes_to_offsets(self._width)[row[in_bounds]] + j[candidates[in_bounds]]
        ]
        return cell_ids
