"""Queries on the paths of reported trips. Duplicate trip records are counted once."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets.road_map import RoadMap, read_requests
from ridgeway.operators import paths
from ridgeway.operators.routing.router import with_least_costs
from ridgeway.runtime.scratch import scratch_path, write_snapshot
from ridgeway.sources.tables import ROAD_LISTS, TOWNS, TRIPS
from ridgeway.streaming.traffic import RoadUsage


def path_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's total road distance, or null if any leg has no matching road."""
    return paths.compute_path_costs(_read_trips(spark, folder), _roads(spark, folder))


def route_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Join each trip's legs to the roads and compute the cumulative distance."""
    return paths.legs_with_running_cost(
        _read_trips(spark, folder), _roads(spark, folder), "trip_id"
    )


def format_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Format each trip's path as a single human-readable line."""
    return paths.format_paths(_read_trips(spark, folder))


def expand_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """List all one-hop extensions of each trip to an unvisited town."""
    roads_df = write_snapshot(
        _roads(spark, folder).select("town_a", "town_b", "distance")
    ).rows
    return paths.expand_frontier(_read_trips(spark, folder), roads_df, "trip_id")


def trip_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each trip against its request: matching endpoints, existing roads and no repeated towns."""
    trips_df = _read_trips(spark, folder, "request_id")
    return paths.validate_paths_against_requests(
        trips_df, read_requests(spark, folder), _roads(spark, folder), "trip_id"
    )


def trip_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trip's excess distance over the shortest path between its endpoints."""
    network = RoadMap.in_folder(spark, folder).network()
    trip_costs_df = paths.compute_valid_path_costs(
        _read_trips(spark, folder), network.undirected()
    ).where("origin != goal")
    return with_least_costs(network, write_snapshot(trip_costs_df).rows).selectExpr(
        *("trip_id", "driven_cost", "least_cost"),
        "driven_cost - least_cost AS excess",
        "driven_cost / least_cost AS ratio",
    )


def stream_road_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Process the full trip stream and return traffic per road and week."""
    job = RoadUsage(
        spark,
        scratch_path(spark, "road-usage"),
        TOWNS.path(folder),
        ROAD_LISTS.path(folder),
    )
    job.catch_up(TRIPS.path(folder))
    return job.read(job.WEEKS)


def _read_trips(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    return (
        TRIPS.read(spark, folder)
        .selectExpr("trip_id", *extra_cols, "visited AS path")
        .distinct()
    )


def _roads(spark: SparkSession, folder: str) -> DataFrame:
    return RoadMap.in_folder(spark, folder).roads()
