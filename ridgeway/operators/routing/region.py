"""Array representation and serialization of the subgraph assigned to a task."""

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridgeway.functions.arrow import (
    ArrowColumn,
    enumerate_runs,
    factorize_names,
    sizes_to_offsets,
    packed,
    positions,
    sorted_distinct_names,
    to_matrix,
    to_numpy,
    unpack_columns,
)
from ridgeway.operators.routing.spelling import encode_names

# Sentinel region ID for hubs, whose roads are stored in separate blocks.
AT_HUB = -1
# Above this degree, searches expand a town's roads only a few at a time.
HIGH_DEGREE_THRESHOLD = 64
# Number of nearby towns per spatial tile.
TILE_SIZE = 64

_TOWN_ATTRIBUTES = ("x", "y", "region")
PACKED_COLUMNS = (
    "src",
    "dst",
    "distance",
    *(f"{endpoint}_{name}" for endpoint in ("src", "dst") for name in _TOWN_ATTRIBUTES),
)


def pack_region(rows: pa.Table) -> bytes:
    """Serialize a region. `rows` holds roads with both endpoints' attributes, plus one row per town with null `dst`."""
    is_road = to_numpy(rows["dst"].is_valid())
    names = sorted_distinct_names(rows["src"], rows["dst"].drop_null())
    src = positions(rows["src"], names)
    dst = positions(rows["dst"], names)[is_road]
    attributes = np.zeros((len(_TOWN_ATTRIBUTES), len(names)), np.int64)
    for values, name in zip(attributes, _TOWN_ATTRIBUTES):
        values[src], values[dst] = to_numpy(rows[f"src_{name}"]), to_numpy(
            rows[f"dst_{name}"].filter(is_road)
        )
    src_landmark_costs = (
        to_matrix(rows["src_marks"])
        if "src_marks" in rows.column_names
        else np.zeros((len(rows), 0))
    )
    landmark_costs = np.zeros((len(names), src_landmark_costs.shape[1]), np.int64)
    landmark_costs[src] = src_landmark_costs
    order = np.argsort(src[is_road] * len(names) + dst)
    return packed(
        names=names,
        details=attributes.ravel(),
        marks=landmark_costs.ravel(),
        is_listed=np.bincount(src, minlength=len(names)) > 0,
        degree=np.bincount(src[is_road], minlength=len(names)),
        target=dst[order].astype(np.int32),
        distance=to_numpy(rows["distance"].filter(is_road))[order],
    )


def merge_packs(packs: Sequence[bytes]) -> bytes:
    """Merge the towns and roads of several serialized subgraphs into one pack."""
    merged = RegionRoads(packs)
    order = np.argsort(merged.source * merged.size + merged.target, kind="stable")
    return packed(
        names=merged.names,
        details=np.concatenate([merged.x, merged.y, merged.region]),
        marks=merged.places[2:].T.ravel(),
        is_listed=merged.inside,
        degree=merged.degree(np.arange(merged.size)),
        target=merged.target[order].astype(np.int32),
        distance=merged.distance[order],
    )


def tile_order(x: np.ndarray, y: np.ndarray, tile_size: int) -> np.ndarray:
    """Return each point's rank in a spatial ordering that keeps any `tile_size` consecutive points close together."""
    strip = np.argsort(np.argsort(x)) // max(math.isqrt(len(x) * tile_size), 1)
    return np.argsort(np.lexsort((np.where(strip % 2, ~y, y), strip)))


class RegionRoads:
    """Outgoing roads of a region's towns in compressed sparse row (CSR) form, sorted by `source` and `target`.

    Town IDs follow name order. A town is `inside` if its outgoing roads are stored here; the rest are only targets.
    """

    def __init__(self, packs: Sequence[bytes]):
        """Deserialize `pack_region` output for one region, or for several that are searched together."""
        parts = [unpack_columns(pack) for pack in packs]
        names = pa.chunked_array(
            [part["names"].cast(pa.string()) for part in parts], pa.string()
        ).combine_chunks()
        self.names, all_town_ids = (
            (parts[0]["names"], np.arange(len(names)))
            if len(parts) == 1
            else factorize_names(names)
        )
        self.size, self.n_tiles = len(self.names), len(self.names) // TILE_SIZE + 1
        self.x, self.y, self.region = attributes = np.zeros(
            (len(_TOWN_ATTRIBUTES), self.size), np.int64
        )
        self.inside = np.zeros(self.size, bool)
        self._marks = []
        roads = [np.zeros((3, 0), np.int64)]
        for part, town_ids in zip(
            parts,
            np.split(all_town_ids, np.cumsum([len(part["names"]) for part in parts])),
        ):
            attributes[:, town_ids] = to_numpy(part["details"]).reshape(
                len(_TOWN_ATTRIBUTES), -1
            )
            is_listed = to_numpy(part["is_listed"])
            self.inside[town_ids] |= is_listed & (self.region[town_ids] != AT_HUB)
            self._marks.append(
                (
                    town_ids[is_listed],
                    to_numpy(part["marks"]).reshape(len(town_ids), -1)[is_listed],
                )
            )
            degree, target, distance = (
                to_numpy(part[name]) for name in ("degree", "target", "distance")
            )
            roads.append(
                np.array([town_ids.repeat(degree), town_ids[target], distance])
            )
        roads = np.hstack(roads)
        if len(parts) > 1:
            roads = roads.take(np.argsort(roads[0], kind="stable"), axis=1)
        self.source, self.target, self.distance = roads
        self._first_road = sizes_to_offsets(
            np.bincount(self.source, minlength=self.size)
        )

    @cached_property
    def places(self) -> np.ndarray:
        """Matrix with a column per town and rows for x, y and each landmark. Only inside towns have landmark costs."""
        town_ids, stored_costs = map(np.concatenate, zip(*self._marks))
        landmark_costs = np.zeros((stored_costs.shape[1], self.size), np.int64)
        landmark_costs[:, town_ids] = stored_costs.T
        return np.vstack([self.x, self.y, landmark_costs])

    @cached_property
    def way_out(self) -> np.ndarray:
        """Length of each town's shortest road to a town that is not `inside`, or infinity if there is none."""
        min_distance = np.full(self.size, np.inf)
        is_exit = ~self.inside[self.target]
        np.minimum.at(min_distance, self.source[is_exit], self.distance[is_exit])
        return min_distance

    @cached_property
    def tiled(self) -> np.ndarray:
        return tile_order(self.x, self.y, TILE_SIZE)

    @cached_property
    def stops(self) -> np.ndarray:
        """Single-town path for each town. Paths are name tuples, which NumPy can concatenate and compare in bulk."""
        return np.fromiter(zip(to_numpy(self.names)), object, self.size)

    @cached_property
    def spellings(self) -> np.ndarray:
        return encode_names(self.names)

    def number(self, names: ArrowColumn) -> np.ndarray:
        """Return each name's town ID, or -1 if absent. Hashes `names`, as they are far fewer than the region's."""
        unique_names = pc.unique(names)
        town_ids = np.full(len(unique_names) + 1, -1)
        town_ids[positions(self.names, unique_names)] = np.arange(self.size)
        return town_ids[positions(names, unique_names)]

    def degree(self, town_ids: np.ndarray) -> np.ndarray:
        return self._first_road[town_ids + 1] - self._first_road[town_ids]

    def roads_from(self, town_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source's index in `town_ids` and the road ID for every outgoing road of the given towns."""
        src_idx, offsets = enumerate_runs(self.degree(town_ids))
        return src_idx, self._first_road[town_ids][src_idx] + offsets

    def nth_road(self, town_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._first_road[town_ids] + offsets

    def exit_to(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the zero-based offset of each `dst` in the adjacency list of its `src`, or -1 if not adjacent."""
        edge_keys = src * self.size + dst
        road_ids = np.searchsorted(self._ends, edge_keys)
        return np.where(
            self._ends.take(road_ids, mode="clip") == edge_keys,
            road_ids - self._first_road[src],
            -1,
        )

    @cached_property
    def _ends(self) -> np.ndarray:
        return self.source * self.size + self.target
