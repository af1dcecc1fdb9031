"""Queries on planned closed tours."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets.road_map import RoadMap
from ridgeway.functions.sql import named_exprs
from ridgeway.functions.text import route_text
from ridgeway.jobs.local_search import plan_tours
from ridgeway.operators import tours
from ridgeway.operators.routing.router import with_least_costs
from ridgeway.runtime.parallel import repartition_scan, run_concurrently
from ridgeway.runtime.scratch import scratch_path, write_snapshot
from ridgeway.sources.tables import TOURS, TOWNS

THOUSANDTHS = 1000
RESTARTS = 10

_ROUTE = f"{route_text('points.name')} AS route"


def vertices_from_coords(spark: SparkSession, folder: str) -> DataFrame:
    """List the locations across all tours and validate them against the map."""
    return tours.compare_places_with_map(
        TOURS.read(spark, folder), TOWNS.read(spark, folder)
    )


def distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Euclidean distances between the locations of each tour."""
    return tours.distance_matrix(tours.with_sorted_places(TOURS.read(spark, folder)))


def tour_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the length of each planned tour, including the return leg."""
    return tours.with_planned_stops(TOURS.read(spark, folder)).selectExpr(
        "tour_id",
        "size(points) AS n_stops",
        "coalesce(array_size(stops), 0) - n_stops AS n_skipped",
        f"{tours.tour_length()} AS tour_length",
    )


def reverse_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tour's stop order before and after its proposed segment reversal."""
    return tours.reverse_segments(
        tours.with_planned_stops(TOURS.read(spark, folder)), "cut_a", "cut_b"
    )


def improve_tours(spark: SparkSession, folder: str) -> DataFrame:
    """Optimize each planned tour with steepest-descent 2-opt and report its initial and final length."""
    length_expr = tours.tour_length(THOUSANDTHS)
    planned_df = _get_nonempty_tours(
        repartition_scan(TOURS.read(spark, folder))
    ).selectExpr("*", f"{length_expr} AS start_thousandths")
    return tours.optimize_two_opt(planned_df, THOUSANDTHS, steepest=True).selectExpr(
        "tour_id",
        "start_thousandths",
        f"{length_expr} AS final_thousandths",
        "reversals",
        _ROUTE,
    )


def tour_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Optimize each tour with ten random restarts and flag the best result."""
    return tours.optimize_with_restarts(
        _get_nonempty_tours(TOURS.read(spark, folder)), RESTARTS
    ).selectExpr(
        "tour_id",
        "restart",
        "size(points) AS n_stops",
        _ROUTE,
        "tour_length",
        "is_best",
    )


def tour_planning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a short closed tour through each set of named locations."""
    return plan_tours(spark, TOURS.path(folder), scratch_path(spark, "tours")).read(
        "tours"
    )


def tour_road_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each planned tour's road cost, using the shortest path for every leg."""
    road_map = RoadMap.in_folder(spark, folder)
    planned_legs_df = tours.build_road_legs(TOURS.read(spark, folder), road_map.towns)
    network, legs_df = run_concurrently(
        spark, road_map.network, lambda: write_snapshot(planned_legs_df).rows
    )
    agg_exprs = named_exprs(
        legs="int(count(*))",
        unreachable_legs="int(count(*) - count(least_cost))",
        road_cost="IF(count(*) = count(least_cost), sum(least_cost), NULL)",
    )
    return with_least_costs(network, legs_df).groupBy("tour_id").agg(*agg_exprs)


def _get_nonempty_tours(tours_df: DataFrame) -> DataFrame:
    return (
        tours.with_planned_stops(tours_df)
        .where("size(points) > 0")
        .select("tour_id", "points")
    )
