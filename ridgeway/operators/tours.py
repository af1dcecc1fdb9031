"""Closed tour operators. A tour is one row with `tour_id` and `points`, an array of (name, x, y) in visit order.

Storing each tour in a single row allows it to be measured and optimised without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from ridgeway.functions.arrow import (
    list_sizes,
    sizes_to_offsets,
    to_list_array,
    to_numpy,
)
from ridgeway.functions.numeric import straight_line
from ridgeway.functions.sql import pushdown_barrier, named_exprs, first_match
from ridgeway.functions.two_opt import descend_steepest, sweep_legs
from ridgeway.operators.roads import join_town_attributes
from ridgeway.runtime.parallel import repartition_by_keys

# Leg lengths are compared in millionths of a map unit unless the caller passes a coarser resolution.
FINE_RESOLUTION = 1_000_000


def explode_locations(tours: DataFrame) -> DataFrame:
    """Explode `locations` into rows of `tour_id`, `place`, `x` and `y`, including entries without coordinates."""
    entries = tours.selectExpr("tour_id", "explode(locations) AS (place, point)")
    return entries.select("tour_id", "place", "point.x", "point.y")


def with_sorted_places(tours: DataFrame) -> DataFrame:
    """Add a `points` column of all `locations` that have coordinates, sorted by name."""
    points = "transform(map_entries(locations), e -> (e.key AS name, e.value.x AS x, e.value.y AS y))"
    return _with_points(tours, f"sort_array({points})")


def with_planned_stops(tours: DataFrame) -> DataFrame:
    """Add a `points` column of the `stops` with coordinates in `locations`, keeping each stop's first occurrence.

    Map lookups in Spark are linear scans, so stops and locations are merged with a single sort instead. It
    places each location immediately before the first stop with the same name.
    """
    places = "transform(map_entries(locations), e -> (e.key AS name, -1 AS seq, e.value.x AS x, e.value.y AS y))"
    stops = "transform(stops, (stop, at) -> (stop AS name, at AS seq, bigint(NULL) AS x, bigint(NULL) AS y))"
    merged = tours.selectExpr(
        "*", pushdown_barrier(f"sort_array(concat({places}, {stops})) AS merged")
    )
    pairs = "transform(merged, (entry, at) -> (get(merged, at + 1) AS stop, entry AS place))"
    matched = f"filter({pairs}, p -> p.place.seq < 0 AND p.stop.name = p.place.name)"
    point = "(p.place.name AS name, p.place.x AS x, p.place.y AS y)"
    ordered_points = f"sort_array(transform({matched}, p -> (p.stop.seq AS seq, {point} AS point))).point"
    return _with_points(merged, ordered_points).drop("merged")


def tour_length(resolution: int | None = None) -> str:
    """Return SQL for the closed tour length of `points`. With `resolution`, each leg is scaled by it and rounded."""
    next_point = "points[(at + 1) % size(points)]"
    leg_length = straight_line("here.x", "here.y", f"{next_point}.x", f"{next_point}.y")
    leg_length, zero = (
        (f"bigint(rint({leg_length} * {resolution}))", "0L")
        if resolution
        else (leg_length, "0D")
    )
    total = f"aggregate(transform(points, (here, at) -> {leg_length}), {zero}, (so_far, leg) -> so_far + leg)"
    return f"IF(size(points) > 0, {total}, NULL)"


def reverse_segments(tours: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return each stop's `old_seq` and its `new_seq` after reversing the segment from `start_col` to `end_col`.

    The bounds are inclusive and may be in either order. A reversal is `applied` only if both are valid indices.
    """
    low = f"least({start_col}, {end_col})"
    high = f"greatest({start_col}, {end_col})"
    in_bounds = f"coalesce({start_col} >= 0 AND {end_col} >= 0 AND {high} < size(points), false)"
    stops = tours.selectExpr(
        "tour_id", start_col, end_col, f"{in_bounds} AS applied", "points.name AS names"
    )
    return stops.selectExpr("*", "posexplode(names) AS (old_seq, stop)").selectExpr(
        *("tour_id", "old_seq", "stop"),
        f"IF(applied AND old_seq BETWEEN {low} AND {high}, {high} - old_seq + {low}, old_seq) AS new_seq",
        "applied",
    )


def distance_matrix(tours: DataFrame) -> DataFrame:
    """Compute the pairwise `distance` between all places in each tour.

    The output is inherently quadratic, but the shuffle is not: each tour is replicated once per block of about
    sqrt(size) matrix rows, and the blocks are repartitioned before they are exploded.
    """
    blocks = tours.where("size(points) > 0").selectExpr(
        "tour_id", "points", "int(greatest(64, sqrt(size(points)))) AS height"
    )
    blocks = repartition_by_keys(
        blocks.selectExpr("*", "explode(sequence(1, size(points), height)) AS band"),
        "tour_id",
        "band",
    )
    matrix_rows = blocks.selectExpr(
        "tour_id", "points", "explode(slice(points, band, height)) AS a"
    )
    return matrix_rows.selectExpr("tour_id", "a", "explode(points) AS b").selectExpr(
        "tour_id",
        "a.name AS place_a",
        "b.name AS place_b",
        f"{straight_line('a.x', 'a.y', 'b.x', 'b.y')} AS distance",
    )


def compare_places_with_map(tours: DataFrame, towns: DataFrame) -> DataFrame:
    """Count tours per distinct place and non-null coordinates, and check those coordinates against `towns`."""
    valid_locations = explode_locations(tours).where("x IS NOT NULL AND y IS NOT NULL")
    places = valid_locations.groupBy("place", "x", "y").agg(
        *named_exprs(n_tours="count(*)")
    )
    match_status = first_match(
        {"unknown": "place_x IS NULL", "same": "x = place_x AND y = place_y"},
        otherwise="moved",
    )
    return join_town_attributes(places, towns, "place", how="left").selectExpr(
        "place", "x", "y", "n_tours", f"{match_status} AS on_map"
    )


def build_road_legs(tours: DataFrame, towns: DataFrame) -> DataFrame:
    """Return the `origin` and `goal` of each leg between `stops` that are known towns, including the return leg."""
    stops = tours.selectExpr(
        "tour_id", "posexplode(array_distinct(stops)) AS (seq, origin)"
    )
    window = "OVER (PARTITION BY tour_id ORDER BY seq)"
    legs = join_town_attributes(stops, towns, "origin", details=()).selectExpr(
        "tour_id",
        "origin",
        f"coalesce(lead(origin) {window}, first(origin) {window}) AS goal",
    )
    return legs.where("origin != goal")


def optimize_two_opt(
    tours: DataFrame, resolution: int = FINE_RESOLUTION, steepest: bool = False
) -> DataFrame:
    """Run 2-opt on `points` until no segment reversal shortens the tour, and add the number of `reversals`.

    With `steepest`, each step applies the reversal with the largest improvement. This uniquely determines the
    result, but takes cubic rather than quadratic time in the number of stops.
    """

    def optimize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, reversals = _optimize_batch(batch["points"], resolution, steepest)
            reordered = batch.set_column(
                batch.schema.get_field_index("points"), "points", points
            )
            yield reordered.append_column("reversals", pa.array(reversals))

    schema = StructType(
        [*tours.schema.toNullable(), StructField("reversals", IntegerType())]
    )
    return tours.mapInArrow(optimize_batches, schema)


def optimize_with_restarts(
    tours: DataFrame, n_restarts: int, seed: int = 0
) -> DataFrame:
    """Run 2-opt with random restarts, flagging each tour's first restart with minimum `tour_length` as `is_best`."""
    keyed_points = f"transform(points, p -> (xxhash64({seed}L, tour_id, restart, p.name) AS draw, p AS point))"
    restarts = tours.selectExpr(
        "tour_id", "points", f"explode(sequence(1, {n_restarts})) AS restart"
    )
    repartitioned = repartition_by_keys(restarts, "tour_id", "restart")
    permuted = repartitioned.selectExpr(
        "tour_id", "restart", f"sort_array({keyed_points}).point AS points"
    )
    optimized = optimize_two_opt(permuted).selectExpr(
        "*", f"{tour_length()} AS tour_length"
    )
    return optimized.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY tour_id ORDER BY tour_length, restart) = 1 AS is_best",
    )


def _with_points(tours: DataFrame, points_expr: str) -> DataFrame:
    valid_points = f"filter({points_expr}, p -> p.x IS NOT NULL AND p.y IS NOT NULL)"
    return tours.selectExpr(
        "*", pushdown_barrier(f"coalesce({valid_points}, array()) AS points")
    )


def _optimize_batch(
    tours: pa.ListArray, resolution: int, steepest: bool
) -> tuple[pa.ListArray, np.ndarray]:
    points = pc.list_flatten(tours)
    sizes = list_sizes(tours)
    coordinates = np.array([to_numpy(points.field("x")), to_numpy(points.field("y"))])
    order = np.arange(len(points))
    reversals = np.zeros(len(sizes), np.int32)
    for size in np.unique(sizes[sizes > 0]):
        tour_indices = np.flatnonzero(sizes == size)
        offsets = sizes_to_offsets(sizes)[tour_indices, None]
        point_indices = offsets + np.arange(size)
        relative_coords = (
            coordinates[:, point_indices] - coordinates[:, offsets]
        ).astype(float)
        orders, reversals[tour_indices] = (
            descend_steepest if steepest else sweep_legs
        )(relative_coords, resolution)
        order[point_indices] = offsets + orders
    return to_list_array(points.take(order), sizes), reversals
