"""Executor-side code for `hierarchy`: contract the interior towns of one zone, replacing them with shortcuts.

A road's ID (`number`) is `source * towns + target`. Its `stops` encode its intermediate towns and its destination.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridgeway.functions.arrow import (
    enumerate_runs,
    min_by_key,
    sizes_to_offsets,
    packed,
    positions,
    sorted_distinct_names,
    to_numpy,
)

# Towns with a higher degree are deferred to a later level, since each pair of their roads would need a shortcut.
MAX_BRIDGED_ROADS = 512
# Approximate limit on the number of shortcuts or detours evaluated per batch.
STEP_SHORTCUTS = 1_000_000


class _Roads(NamedTuple):
    number: np.ndarray
    distance: np.ndarray
    stops: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Roads":
        return _Roads(*(column[indexer] for column in self))


def contract(rows: pa.Table, max_roads: int) -> tuple[bytes, pa.Table]:
    """Contract a zone and return its serialized hierarchy for `Ladder`, along with the remaining roads.

    A row with a null `dst` marks a town that must not be contracted. Stops early if the road count exceeds `max_roads`.
    """
    road_rows = rows.filter(rows["dst"].is_valid())
    names = sorted_distinct_names(rows["src"])
    n_towns = len(names)
    road_ids = positions(road_rows["src"], names) * n_towns + positions(
        road_rows["dst"], names
    )
    roads = _Roads(
        road_ids, to_numpy(road_rows["distance"]), to_numpy(road_rows["stops"])
    ).take(np.argsort(road_ids))
    is_eligible = np.ones(n_towns, bool)
    depth = np.zeros(n_towns, np.int64)
    is_eligible[positions(rows["src"].filter(rows["dst"].is_null()), names)] = False
    jitter = np.random.default_rng(0).random(n_towns)
    contracted = [np.zeros(0, np.int64)]
    up_roads = []
    down_paths = []
    while len(roads.number) <= max_roads:
        source, target = np.divmod(roads.number, n_towns)
        degree = np.bincount(source, minlength=n_towns)
        selected = _select_towns_to_contract(
            source,
            target,
            degree,
            degree + depth + jitter,
            is_eligible & (degree <= MAX_BRIDGED_ROADS),
        )
        if not selected.size:
            break
        is_selected = np.bincount(selected, minlength=n_towns) > 0
        up = np.flatnonzero(is_selected[source])
        outgoing = roads.take(up)
        incoming = roads.take(
            np.searchsorted(roads.number, target[up] * n_towns + source[up])
        )
        np.maximum.at(depth, target[up], depth[source[up]] + 1)
        is_eligible[selected] = False
        contracted.append(selected)
        up_roads.append(outgoing)
        down_paths.append(incoming.stops)
        roads = _add_shortcuts(
            roads.take(~is_selected[source] & ~is_selected[target]),
            incoming,
            outgoing,
            degree[selected],
            n_towns,
        )

    contracted = np.concatenate(contracted)
    order = np.append(contracted, np.setdiff1d(np.arange(n_towns), contracted))
    search_graph = _Roads(*map(np.concatenate, zip(*up_roads, roads)))
    source, target = np.argsort(order)[
        np.array(np.divmod(search_graph.number, n_towns))
    ]
    by_source = np.argsort(source, kind="stable")
    serialized = packed(
        names=names.take(order),
        stays=np.arange(n_towns) >= len(contracted),
        degree=np.bincount(source, minlength=n_towns),
        target=target[by_source].astype(np.int32),
        distance=search_graph.distance[by_source],
        up=pa.array(search_graph.stops[: len(source) - len(roads.number)], pa.string()),
        down=pa.array(np.concatenate([roads.stops[:0], *down_paths]), pa.string()),
    )
    src, dst = (names.take(end) for end in np.divmod(roads.number, n_towns))
    remaining = {
        "src": src,
        "dst": dst,
        "distance": roads.distance,
        "stops": pa.array(roads.stops, pa.string()),
    }
    return serialized, pa.table(remaining)


def _select_towns_to_contract(
    source: np.ndarray,
    target: np.ndarray,
    degree: np.ndarray,
    importance: np.ndarray,
    is_eligible: np.ndarray,
) -> np.ndarray:
    """Select an independent set from the eligible towns whose `importance` is at or below their median."""
    if not is_eligible.any():
        return np.zeros(0, np.int64)
    is_candidate = is_eligible & (importance <= np.median(importance[is_eligible]))
    is_candidate[
        source[is_candidate[target] & (importance[target] <= importance[source])]
    ] = False
    selected = np.flatnonzero(is_candidate)
    return selected[
        : np.searchsorted(np.cumsum(degree[selected] ** 2), STEP_SHORTCUTS) + 1
    ]


def _add_shortcuts(
    roads: _Roads, incoming: _Roads, outgoing: _Roads, degree: np.ndarray, n_towns: int
) -> _Roads:
    """Return `roads` plus a shortcut for each path through a contracted town, unless a cheaper witness path is found.

    Ties are broken by the lexicographic order of the paths, which preserves every route that a query can return.
    """
    town = enumerate_runs(degree)[0]
    first, offset = enumerate_runs(degree[town])
    second = sizes_to_offsets(degree)[town[first]] + offset
    first, second = first[first != second], second[first != second]
    neighbour = outgoing.number % n_towns
    shortcut_ids = neighbour[first] * n_towns + neighbour[second]
    cost = incoming.distance[first] + outgoing.distance[second]
    road_ids, distance = min_by_key(
        np.append(roads.number, shortcut_ids), np.append(roads.distance, cost)
    )
    old_idx = np.searchsorted(road_ids, roads.number)
    new_idx = np.searchsorted(road_ids, shortcut_ids)
    is_needed = ~_has_cheaper_detour(
        road_ids, distance, np.bincount(new_idx, minlength=len(road_ids)) > 0, n_towns
    )

    stops = np.empty(len(road_ids), object)
    is_old_optimal = np.zeros(len(road_ids), bool)
    stops[old_idx], is_old_optimal[old_idx] = (
        roads.stops,
        roads.distance == distance[old_idx],
    )
    is_best = is_needed[new_idx] & (cost == distance[new_idx])
    update_idx, paths = min_by_key(
        new_idx[is_best],
        incoming.stops[first[is_best]] + outgoing.stops[second[is_best]],
    )
    stops[update_idx] = np.minimum(
        paths, stops[update_idx], out=paths, where=is_old_optimal[update_idx]
    )
    return _Roads(road_ids, distance, stops).take(is_needed)


def _has_cheaper_detour(
    road_ids: np.ndarray, distance: np.ndarray, is_candidate: np.ndarray, n_towns: int
) -> np.ndarray:
    """Return a mask of the candidate roads that have a cheaper two-hop path, marking both directions."""
    source, target = np.divmod(road_ids, n_towns)
    degree = np.bincount(source, minlength=n_towns)
    is_dominated = np.zeros(len(road_ids), bool)
    road_offsets = sizes_to_offsets(degree)
    degree_rank = degree * n_towns + np.arange(n_towns)
    candidates = np.flatnonzero(
        is_candidate & (degree_rank[source] < degree_rank[target])
    )
    for batch in np.split(
        candidates,
        np.flatnonzero(np.diff(np.cumsum(degree[source[candidates]]) // STEP_SHORTCUTS))
        + 1,
    ):
        run_idx, offset = enumerate_runs(degree[source[batch]])
        road = batch[run_idx]
        first = road_offsets[source[batch]][run_idx] + offset
        is_shorter = distance[first] < distance[road]
        road, first = road[is_shorter], first[is_shorter]
        second_ids = target[road] * n_towns + target[first]
        second = np.searchsorted(road_ids, second_ids).clip(max=len(road_ids) - 1)
        is_dominated[
            road[
                (road_ids[second] == second_ids)
                & (distance[first] + distance[second] < distance[road])
            ]
        ] = True
    is_dominated[
        np.searchsorted(road_ids, target[is_dominated] * n_towns + source[is_dominated])
    ] = True
    return is_dominated
