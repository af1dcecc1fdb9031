"""Executor-side logic for `cheapest`: vectorized edge relaxation for many search trees within one region.

A cell is a (tree, town) pair, encoded as `tree_id * n_towns + town_id`.
"""

import copy
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ridgeway.functions.arrow import (
    distinct,
    enumerate_runs,
    isin_sorted,
    factorize_pairs,
    to_list_array,
    to_matrix,
    to_numpy,
    replace_columns,
)
from ridgeway.operators.routing.cells import TiledCellStore, run_adaptive_batches
from ridgeway.operators.routing.network import BATCH_ROADS
from ridgeway.operators.routing.region import RegionRoads

FOUND_SCHEMA = """root string, outward boolean, town string, region int, cost bigint, path string,
    border boolean, wanted boolean, bound double"""

_UNREACHED = 2**62
# Prevents floating-point error from pruning a shortest path.
_MARGIN = 1 - 1e-12
# Each tree expands the cells whose estimate is at most its minimum estimate times this factor, plus the stride.
_LEEWAY = 1.05


def grow_trees(
    region: RegionRoads,
    labels: pa.Table,
    stretch: float,
    stride: float,
    with_paths: bool,
) -> pa.Table:
    """Propagate fresh `labels` within the region and return the targets reached and the updated border labels."""
    town_ids = region.number(labels["town"])
    is_border = _border_mask(region, town_ids[to_numpy(labels["fresh"], null=False)][0])
    return _propagate_labels(
        region, labels, town_ids, is_border, stretch, stride, with_paths
    )


def fill_region(
    region: RegionRoads,
    labels: pa.Table,
    stretch: float,
    stride: float,
    with_paths: bool,
) -> pa.Table:
    """Resolve a region's targets from final border `labels`. Margins cannot improve the result, so they are skipped."""
    town_ids = region.number(labels["town"])
    core_region = copy.copy(region)
    core_region.inside = region.inside & (region.region == region.region[town_ids[0]])
    return _propagate_labels(
        core_region,
        labels,
        town_ids,
        np.zeros(region.size, bool),
        stretch,
        stride,
        with_paths,
    )


def _propagate_labels(
    region: RegionRoads,
    labels: pa.Table,
    town: np.ndarray,
    is_border: np.ndarray,
    stretch: float,
    stride: float,
    with_paths: bool,
) -> pa.Table:
    return run_adaptive_batches(
        labels.append_column("number", pa.array(town)),
        factorize_pairs(labels["root"], labels["outward"]),
        TiledCellStore.most_searches(region, BATCH_ROADS),
        lambda batch, tree_ids: _Trees(region, batch, tree_ids, stretch).grow(
            is_border, stride, with_paths
        ),
    )


def settle_nearby(
    region: RegionRoads,
    wanted: pa.Table,
    stretch: float,
    stride: float,
    with_paths: bool,
) -> pa.Table:
    """Populate `cost` and `path` for each `town` whose local route from `root` is cheaper than any leaving the area.

    Also runs the first pass for trees with unresolved targets, appending the rows `grow_trees` would return.
    """
    endpoints = region.number(
        pa.chunked_array([*wanted["root"].chunks, *wanted["town"].chunks])
    ).reshape(2, -1)
    pairs = wanted.append_column("start", pa.array(endpoints[0])).append_column(
        "number", pa.array(endpoints[1])
    )
    is_local = ((endpoints >= 0) & region.inside[endpoints]).all(axis=0)
    is_border = _border_mask(region, endpoints[0, 0])

    def settle_batch(batch: pa.Table, tree_ids: np.ndarray) -> pa.Table:
        trees = _Trees(
            region, *_initialize_labels(region, batch, tree_ids, with_paths), stretch
        )
        cost, path = trees.settle(
            tree_ids * region.size + to_numpy(batch["number"]), stride, with_paths
        )
        return replace_columns(batch, cost=cost, path=path)

    def expand_batch(batch: pa.Table, tree_ids: np.ndarray) -> pa.Table:
        return _Trees(
            region, *_initialize_labels(region, batch, tree_ids, with_paths), stretch
        ).grow(is_border, stride, with_paths)

    def apply_by_tree(
        rows: pa.Table, batch_fn: Callable[[pa.Table, np.ndarray], pa.Table]
    ) -> pa.Table:
        max_searches = TiledCellStore.most_searches(region, BATCH_ROADS)
        return (
            run_adaptive_batches(
                rows,
                factorize_pairs(rows["start"], rows["outward"]),
                max_searches,
                batch_fn,
            )
            if rows
            else rows
        )

    pairs = pa.concat_tables(
        [apply_by_tree(pairs.filter(is_local), settle_batch), pairs.filter(~is_local)]
    )
    return pa.concat_tables(
        [pairs, apply_by_tree(pairs.filter(pairs["cost"].is_null()), expand_batch)],
        promote_options="permissive",
    )


def _border_mask(region: RegionRoads, town: int) -> np.ndarray:
    """Return a mask of the towns with a road leaving the region that contains `town`."""
    in_region = region.region == region.region[town]
    is_border = np.zeros(region.size, bool)
    is_border[region.source[in_region[region.source] & ~in_region[region.target]]] = (
        True
    )
    return is_border


def _initialize_labels(
    region: RegionRoads, wanted: pa.Table, tree_ids: np.ndarray, with_paths: bool
) -> tuple[pa.Table, np.ndarray]:
    """Return the initial labels for complete trees and each label's tree ID. Each root precedes its targets."""
    tree_offsets = np.flatnonzero(np.diff(tree_ids, prepend=-1))
    target_ids = to_numpy(wanted["number"])
    row_idx = np.insert(np.arange(len(tree_ids)), tree_offsets, tree_offsets)
    is_root = np.insert(np.zeros(len(tree_ids), bool), tree_offsets, True)
    town_ids = target_ids[row_idx]
    town_ids[is_root], coords = to_numpy(wanted["start"])[tree_offsets], to_matrix(
        wanted["place"]
    )
    bbox_min, bbox_max = (
        ufunc.reduceat(coords, tree_offsets)[tree_ids[row_idx]].ravel()
        for ufunc in (np.minimum, np.maximum)
    )
    labels = {
        "root": wanted["root"].take(row_idx),
        "outward": wanted["outward"].take(row_idx),
        "number": town_ids,
        "cost": np.where(is_root, 0, _UNREACHED),
        "path": (
            pa.array(region.spellings[town_ids], pa.string())
            if with_paths
            else pa.repeat("", len(row_idx))
        ),
        "answer": np.full(len(row_idx), _UNREACHED),
        "fresh": is_root,
        "wanted": ~is_root,
        "bound": np.maximum.reduceat(to_numpy(wanted["radius"]), tree_offsets)[
            tree_ids[row_idx]
        ],
        "holds_all": np.ones(len(row_idx), bool),
        "low": to_list_array(bbox_min, np.full(len(row_idx), coords.shape[1])),
        "high": to_list_array(bbox_max, np.full(len(row_idx), coords.shape[1])),
    }
    return pa.table(labels), tree_ids[row_idx]


class _Trees:
    """A batch of search trees and their labels in one region. `trees` holds one label per tree to supply its bounds."""

    def __init__(
        self,
        region: RegionRoads,
        labels: pa.Table,
        tree_ids: np.ndarray,
        stretch: float,
    ):
        town_ids = to_numpy(labels["number"])
        is_local = (town_ids >= 0) & region.inside[town_ids]
        self.region = region
        self.labels = labels.filter(is_local)
        self.stretch = stretch
        self.cells = (tree_ids * region.size + town_ids)[is_local]
        self.trees = labels.take(np.flatnonzero(np.diff(tree_ids, prepend=-1)))
        self.low, self.high = (
            to_matrix(self.trees[corner]).T.copy() for corner in ("low", "high")
        )
        self.bound, self.holds_all = to_numpy(self.trees["bound"]), to_numpy(
            self.trees["holds_all"]
        )
        self.holds_all[tree_ids[~is_local]] = False
        self.given, result_costs = (
            to_numpy(self.labels[name], null=_UNREACHED) for name in ("cost", "answer")
        )
        self.is_fresh, is_target = to_numpy(self.labels["fresh"], null=False), to_numpy(
            self.labels["wanted"]
        )
        self.wanted = np.sort(self.cells[is_target])
        # Add 1 to previous costs so that equal-cost paths are accepted, as they may win the lexicographic tie-break.
        self.costs = TiledCellStore(
            region, len(self.trees), np.int64(_UNREACHED), BATCH_ROADS
        )
        self.costs.lower(
            self.cells, np.minimum(self.given + ~self.is_fresh, result_costs + 1)
        )

    def grow(self, is_border: np.ndarray, stride: float, with_paths: bool) -> pa.Table:
        """Expand the trees and return border label updates for other regions, plus labels for the targets reached."""
        region = self.region
        prev_costs = self.costs[self.wanted]
        sources = self.cells[self.is_fresh & (self.costs[self.cells] == self.given)]
        border_cells = self._relax(sources, is_border, stride)
        border_cells = border_cells[
            self._is_promising(
                border_cells, self._estimate(border_cells, self.costs[border_cells])
            )
        ]
        reached_targets = self.wanted[
            (self.costs[self.wanted] < prev_costs)
            | isin_sorted(self.wanted, np.sort(sources))
        ]
        cells = distinct(np.concatenate([border_cells, reached_targets]))
        is_unchanged = self.costs[self.cells] == self.given
        sources = self.cells[is_unchanged & self.is_fresh]
        source_paths = to_numpy(
            self.labels["path"].filter(is_unchanged & self.is_fresh)
        )
        paths = (
            self._trace(cells, sources, source_paths)
            if with_paths
            else np.repeat(source_paths[:1], len(cells))
        )

        is_tie = is_unchanged & ~self.is_fresh & isin_sorted(self.cells, border_cells)
        is_border_update = isin_sorted(cells, border_cells)
        is_target = isin_sorted(cells, reached_targets)
        tie_idx = np.searchsorted(cells, self.cells[is_tie])
        is_border_update[tie_idx] = paths[tie_idx] < to_numpy(
            self.labels["path"].filter(is_tie)
        )
        tree_ids, town_ids = np.divmod(cells, region.size)
        columns = {
            "root": self.trees["root"].take(tree_ids),
            "outward": self.trees["outward"].take(tree_ids),
            "town": region.names.take(town_ids),
            "region": region.region[town_ids],
            "cost": self.costs[cells],
            "path": pa.array(paths, self.labels["path"].type),
            "border": is_border_update,
            "wanted": is_target,
            "bound": self.bound[tree_ids],
        }
        return pa.table(columns).filter(is_border_update | is_target)

    def settle(
        self, cells: np.ndarray, stride: float, with_paths: bool
    ) -> tuple[pa.Array, pa.Array]:
        """Return costs and paths from the roots to `cells`, or null where a route leaving the area may be as cheap."""
        n_towns = self.region.size
        exit_distances = self.region.way_out
        roots = self.cells[self.is_fresh]
        exits = self._relax(roots, exit_distances < np.inf, stride)
        exit_costs = self.costs[exits]
        exit_bounds = np.full(len(self.bound), np.inf)
        np.minimum.at(
            exit_bounds,
            exits // n_towns,
            np.maximum(
                exit_costs + exit_distances[exits % n_towns],
                self._estimate(exits, exit_costs),
            ),
        )
        costs = self.costs[cells]
        paths = np.full(len(cells), None)
        is_settled = (costs < _UNREACHED) & (
            costs < exit_bounds[cells // n_towns] * _MARGIN
        )
        root_paths = to_numpy(self.labels["path"].filter(self.is_fresh))
        paths[is_settled] = (
            self._trace(cells[is_settled], roots, root_paths) if with_paths else ""
        )
        return pa.array(costs, mask=~is_settled), pa.array(paths, pa.string())

    def _relax(
        self, cells: np.ndarray, is_border: np.ndarray, stride: float
    ) -> np.ndarray:
        """Relax edges from `cells` in best-first order until no cost within the bounds improves.

        Returns the border cells visited.
        """
        costs = self.costs
        n_towns = self.region.size
        border_cells = [cells[:0]]
        estimate = self._estimate(cells, costs[cells])
        bounding_targets = self.wanted[self.holds_all[self.wanted // n_towns]]
        while cells.size:
            min_estimate = np.full(len(self.bound), np.inf)
            np.minimum.at(min_estimate, cells // n_towns, estimate)
            should_expand = (
                estimate <= (min_estimate * _LEEWAY + stride)[cells // n_towns]
            )
            frontier = distinct(cells[should_expand])
            border_cells.append(frontier[is_border[frontier % n_towns]])

            src_idx, neighbors, distance = self._steps(frontier)
            new_costs = costs[frontier][src_idx] + distance
            improved = np.flatnonzero(
                (new_costs < costs[neighbors])
                & (new_costs * _MARGIN <= self.bound[neighbors // n_towns])
            )
            new_estimate = self._estimate(neighbors[improved], new_costs[improved])
            is_promising = self._is_promising(neighbors[improved], new_estimate)
            improved = improved[is_promising]
            new_estimate = new_estimate[is_promising]
            costs.lower(neighbors[improved], new_costs[improved])

            bounding_targets = bounding_targets[
                min_estimate[bounding_targets // n_towns] < np.inf
            ]
            max_target_cost = np.full(len(self.bound), -1)
            np.maximum.at(
                max_target_cost, bounding_targets // n_towns, costs[bounding_targets]
            )
            np.minimum(
                self.bound,
                max_target_cost,
                out=self.bound,
                where=(max_target_cost >= 0) & (max_target_cost < _UNREACHED),
            )
            is_deferred = ~should_expand & (
                estimate * _MARGIN <= self.bound[cells // n_towns]
            )
            cells = np.append(cells[is_deferred], neighbors[improved])
            estimate = np.append(estimate[is_deferred], new_estimate)
            costs.require_room_for(len(cells))
        return distinct(np.concatenate(border_cells))

    def _steps(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source's index in `cells`, the destination cell and the distance for every outgoing edge."""
        town_ids = cells % self.region.size
        self.costs.require_room_for(self.region.degree(town_ids).sum())
        src_idx, road_ids = self.region.roads_from(town_ids)
        return (
            src_idx,
            (cells - town_ids)[src_idx] + self.region.target[road_ids],
            self.region.distance[road_ids],
        )

    def _estimate(self, cells: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Return the A* lower bound on the cost of a route through each cell to a target."""
        tree_ids, town_ids = np.divmod(cells, self.region.size)
        coords = self.region.places.take(town_ids, axis=1)
        bbox_deltas = np.abs(
            coords
            - coords.clip(
                self.low.take(tree_ids, axis=1), self.high.take(tree_ids, axis=1)
            )
        )
        return costs + np.maximum(
            self.stretch * np.hypot(*bbox_deltas[:2]),
            bbox_deltas[2:].max(axis=0, initial=0),
        )

    def _is_promising(self, cells: np.ndarray, estimate: np.ndarray) -> np.ndarray:
        tree_ids, town_ids = np.divmod(cells, self.region.size)
        return self.region.inside[town_ids] & (
            estimate * _MARGIN <= self.bound[tree_ids]
        )

    def _cheapest_steps(self, cells: np.ndarray) -> np.ndarray:
        """Return all edges on shortest paths to `cells` as (source, destination) columns, sorted by source cell."""
        edges = [np.empty((2, 0), np.int64)]
        unvisited = TiledCellStore(
            self.region, len(self.trees), np.int8(1), BATCH_ROADS
        )
        while cells.size:
            unvisited.lower(cells, np.int8(0))
            cell_idx, neighbors, distance = self._steps(cells)
            is_predecessor = (
                self.costs[neighbors] + distance == self.costs[cells][cell_idx]
            )
            edges.append(
                np.array([neighbors[is_predecessor], cells[cell_idx[is_predecessor]]])
            )
            predecessors = distinct(edges[-1][0])
            cells = predecessors[unvisited[predecessors] == 1]
        edges = np.hstack(edges)
        return edges[:, np.argsort(edges[0])]

    def _trace(
        self, cells: np.ndarray, sources: np.ndarray, known: np.ndarray
    ) -> np.ndarray:
        """Reconstruct shortest paths to `cells` from `known` paths to `sources`, breaking ties lexicographically."""
        edges = self._cheapest_steps(cells)
        path_cells = distinct(np.concatenate([cells, sources, edges[0]]))
        self.costs.require_room_for(2 * len(path_cells))
        (edge_src, edge_dst), frontier = np.searchsorted(
            path_cells, edges
        ), np.searchsorted(path_cells, sources)
        tree_ids, town_ids = np.divmod(path_cells, self.region.size)
        is_outward = to_numpy(self.trees["outward"])[tree_ids]
        paths = np.empty(len(path_cells), object)
        has_path = np.zeros(len(path_cells), bool)
        paths[frontier], has_path[frontier] = known, True
        indptr = np.searchsorted(edge_src, np.arange(len(path_cells) + 1))
        while frontier.size:
            src_idx, offsets = enumerate_runs(indptr[frontier + 1] - indptr[frontier])
            dst = edge_dst[indptr[frontier][src_idx] + offsets]
            partial_paths = paths[frontier][src_idx]
            dst_names = self.region.spellings[town_ids[dst]]
            candidates = np.where(is_outward[dst], partial_paths, dst_names) + np.where(
                is_outward[dst], dst_names, partial_paths
            )
            improved = np.less(
                candidates, paths[dst], out=np.ones(len(dst), bool), where=has_path[dst]
            )
            paths[dst[improved]], has_path[dst] = candidates[improved], True
            np.minimum.at(paths, dst[improved], candidates[improved])
            frontier = distinct(dst[improved])
        return paths[np.searchsorted(path_cells, cells)]
