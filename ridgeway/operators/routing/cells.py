"""Sparse state for many searches in one task. Memory scales with the towns visited rather than the region size.

A cell is a (search, town) pair, indexed as `search * towns + town`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from ridgeway.functions.arrow import distinct
from ridgeway.operators.routing.region import TILE_SIZE, RegionRoads


class BatchCapacityError(Exception):
    """Raised when a batch of searches exceeds its memory budget."""


def check_capacity(required: int, capacity: int, n_searches: int) -> None:
    """Raise if a batch exceeds `capacity`. A single search is exempt, since its input roads bound its memory use."""
    if required > capacity and n_searches > 1:
        raise BatchCapacityError


def run_adaptive_batches(
    rows: pa.Table,
    search_ids: np.ndarray,
    max_size: int,
    process_batch: Callable[[pa.Table, np.ndarray], pa.Table],
) -> pa.Table:
    """Concatenate the results of `iter_adaptive_batches`."""
    return pa.concat_tables(
        iter_adaptive_batches(rows, search_ids, max_size, process_batch)
    )


def iter_adaptive_batches(
    rows: pa.Table,
    search_ids: np.ndarray,
    max_size: int,
    process_batch: Callable[[pa.Table, np.ndarray], pa.Table],
) -> Iterator[pa.Table]:
    """Process up to `max_size` whole searches at a time, retrying with a smaller batch on `BatchCapacityError`.

    Search IDs must be contiguous. Searches are processed in ID order and renumbered from 0 in each batch.
    """
    order = np.argsort(search_ids, kind="stable")
    rows = rows.take(order)
    search_ids = search_ids[order]
    start = 0
    batch_size = max_size
    while start < len(search_ids):
        end = np.searchsorted(search_ids, search_ids[start] + batch_size)
        try:
            yield process_batch(
                rows[start:end], search_ids[start:end] - search_ids[start]
            )
            start, batch_size = end, min(batch_size + batch_size // 8 + 1, max_size)
        except BatchCapacityError:
            batch_size = max((search_ids[end - 1] - search_ids[start]) // 3, 1)


class TiledCellStore:
    """Stores the minimum value per cell, initially `fill_value`. Each search allocates map tiles on first write."""

    def __init__(
        self,
        region: RegionRoads,
        n_searches: int,
        fill_value: np.integer,
        capacity: int,
    ):
        self._region = region
        self._n_searches = n_searches
        self._blank = fill_value
        self._room = capacity
        # Offset into `_values` for each (search, tile). Unallocated tiles share the default tile at offset 0.
        self._starts = np.zeros(n_searches * region.n_tiles, np.int32)
        self._values = np.full(TILE_SIZE, fill_value)
        self._used = TILE_SIZE

    @staticmethod
    def most_searches(region: RegionRoads, capacity: int) -> int:
        return max(capacity // (2 * region.n_tiles + 8 * TILE_SIZE), 1)

    def __getitem__(self, cells: np.ndarray) -> np.ndarray:
        tile, offset = self._locate(cells)
        return self._values[self._starts[tile] + offset]

    def lower(self, cells: np.ndarray, values: np.ndarray | np.integer) -> None:
        tile, offset = self._locate(cells)
        new_tiles = distinct(tile[self._starts[tile] == 0])
        self._starts[new_tiles] = self._used + TILE_SIZE * np.arange(len(new_tiles))
        self._used += TILE_SIZE * len(new_tiles)
        if self._used > len(self._values):
            check_capacity(2 * self._used, self._room, self._n_searches)
            self._values = np.pad(
                self._values,
                (0, 2 * self._used - len(self._values)),
                constant_values=self._blank,
            )
        np.minimum.at(self._values, self._starts[tile] + offset, values)

    def require_room_for(self, n_roads: int) -> None:
        """Check the capacity to process `n_roads` at once. Each takes about as much memory as eight cells."""
        check_capacity(8 * n_roads, self._room, self._n_searches)

    def _locate(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        search_ids = cells // self._region.size
        position = self._region.tiled[cells - search_ids * self._region.size]
        tile = position // TILE_SIZE
        return search_ids * self._region.n_tiles + tile, position - tile * TILE_SIZE
