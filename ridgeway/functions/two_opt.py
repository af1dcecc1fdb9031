"""Optimize closed tours with 2-opt segment reversals (Croes 1958), vectorized over tours with equal stop counts.

`points` has shape (2, tours, stops). Edge k of a tour ends at position k, and replacing edges i < j
reverses positions i through j - 1. Edge lengths are rounded to integer units of 1 / `resolution`, so gains
are exact and the search cannot cycle. Both strategies stop at a local optimum and return the new visit
orders and the reversal count per tour.
"""

import numpy as np

# Maximum number of gains evaluated in one array, sized to fit in the CPU cache.
_BLOCK_CELLS = 65_536

Moves = tuple[np.ndarray, np.ndarray, np.ndarray]


def sweep_legs(points: np.ndarray, resolution: float) -> tuple[np.ndarray, np.ndarray]:
    """Apply the best reversal for each edge in turn. Converges in a few passes regardless of tour size."""
    _, n_tours, n = points.shape
    orders = np.tile(np.arange(n), (n_tours, 1))
    reversals = np.zeros(n_tours, np.int32)
    active = np.arange(n_tours)
    while active.size:
        prev_reversals = reversals[active]
        loops = _closed_tour_points(points, orders, active)
        lengths = _rounded_distance(loops[..., :-1], loops[..., 1:], resolution)
        for edge in range(n):
            distances = _rounded_distance(
                loops[..., edge : edge + 2, None], loops[..., None, :], resolution
            )
            gains = (lengths[:, edge, None] + lengths) - (
                distances[:, 0, :-1] + distances[:, 1, 1:]
            )
            gains[:, edge] = 0
            improved = np.flatnonzero(gains.max(axis=1) > 0)
            if improved.size:
                best_edge = gains[improved].argmax(axis=1)
                _reverse_segments(
                    orders,
                    active[improved],
                    np.minimum(edge, best_edge),
                    np.maximum(edge, best_edge),
                )
                reversals[active[improved]] += 1
                loops[:, improved] = updated = _closed_tour_points(
                    points, orders, active[improved]
                )
                lengths[improved] = _rounded_distance(
                    updated[..., :-1], updated[..., 1:], resolution
                )
        active = active[reversals[active] > prev_reversals]
    return orders, reversals


def descend_steepest(
    points: np.ndarray, resolution: float
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly apply each tour's best reversal, breaking ties by lowest start index, then lowest end index."""
    _, n_tours, n = points.shape
    orders = np.tile(np.arange(n), (n_tours, 1))
    reversals = np.zeros(n_tours, np.int32)
    find_best_moves = (
        _find_best_moves_exhaustive
        if n * n <= _BLOCK_CELLS
        else _find_best_moves_pruned
    )
    for active in np.array_split(
        np.arange(n_tours), min(n_tours, n_tours * n * n // _BLOCK_CELLS + 1)
    ):
        while active.size:
            gain, i, j = find_best_moves(
                _closed_tour_points(points, orders, active), resolution
            )
            active = active[gain > 0]
            _reverse_segments(orders, active, i[gain > 0], j[gain > 0])
            reversals[active] += 1
    return orders, reversals


def _rounded_distance(a: np.ndarray, b: np.ndarray, resolution: float) -> np.ndarray:
    return np.rint(np.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) * resolution)


def _closed_tour_points(
    points: np.ndarray, orders: np.ndarray, tours: np.ndarray
) -> np.ndarray:
    """Return the selected tours' points in visit order, with the last point prepended to close each tour."""
    return points[:, tours[:, None], np.hstack([orders[tours, -1:], orders[tours]])]


def _reverse_segments(
    orders: np.ndarray, tours: np.ndarray, i: np.ndarray, j: np.ndarray
) -> None:
    position = np.arange(orders.shape[1])
    i = i[:, None]
    j = j[:, None]
    orders[tours] = orders[
        tours[:, None],
        np.where((i <= position) & (position < j), i + j - 1 - position, position),
    ]


def _find_best_moves_exhaustive(loops: np.ndarray, resolution: float) -> Moves:
    """Evaluate all edge pairs and return each tour's maximum gain and the two edges to replace."""
    distances = _rounded_distance(loops[..., :, None], loops[..., None, :], resolution)
    lengths = distances.diagonal(1, axis1=1, axis2=2)
    n_tours, n = lengths.shape
    gains = (lengths[:, :, None] + lengths[:, None, :]) - (
        distances[:, :-1, :-1] + distances[:, 1:, 1:]
    )
    gains = gains.reshape(n_tours, -1)
    gains[:, :: n + 1] = 0
    best_moves = gains.argmax(axis=1)
    return gains[np.arange(n_tours), best_moves], *np.divmod(best_moves, n)


def _find_best_moves_pruned(loops: np.ndarray, resolution: float) -> Moves:
    """Return the maximum gain and the two edges to replace for a single large tour, using bounded memory.

    By the triangle inequality, a reversal gains at most twice the length of its shorter edge. Edges are therefore
    scanned longest first and paired only with longer edges, stopping once none can match the best gain.
    """
    tails, heads = loops[:, 0, :-1], loops[:, 0, 1:]
    lengths = _rounded_distance(tails, heads, resolution)
    n, by_length = len(lengths), np.argsort(-lengths)
    tails = tails[:, by_length]
    heads = heads[:, by_length]
    lengths = lengths[by_length]
    best_gain = 0.0
    best_move = 0
    block_size = min(max(_BLOCK_CELLS // n, 1), 32)
    for start in range(0, n, block_size):
        if 2 * lengths[start] + 2 < best_gain:
            break
        block = slice(start, start + block_size)
        longer = slice(start + block_size)
        gains = (lengths[block, None] + lengths[longer]) - (
            _rounded_distance(tails[:, block, None], tails[:, None, longer], resolution)
            + _rounded_distance(
                heads[:, block, None], heads[:, None, longer], resolution
            )
        )
        np.fill_diagonal(gains[:, start:], 0)
        if (block_gain := gains.max()) >= max(best_gain, 1):
            rows, columns = np.nonzero(gains == block_gain)
            i, j = np.sort([by_length[rows + start], by_length[columns]], axis=0)
            block_move = (i * n + j).min()
            best_gain, best_move = block_gain, (
                block_move if block_gain > best_gain else min(best_move, block_move)
            )
    return np.array([best_gain]), *np.divmod([best_move], n)
