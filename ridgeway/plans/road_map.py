"""Queries on the road map."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets.road_map import RoadMap
from ridgeway.functions.sql import named_exprs
from ridgeway.functions.text import route_text
from ridgeway.jobs.intake import build_road_map
from ridgeway.operators.combine import join_per_group
from ridgeway.operators.forest import trace_to_roots
from ridgeway.operators.roads import (
    validate_entries,
    list_places,
    find_heuristic_violations,
)
from ridgeway.operators.routing.components import with_components
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.tables import ROAD_LISTS, TOWNS


def edges_from_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each adjacency entry to a directed edge with a validation status."""
    road_map = RoadMap.in_folder(spark, folder)
    return validate_entries(road_map.entries(), road_map.towns)


def undirected_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per road, showing whether it is listed in only one direction or has conflicting distances."""
    roads_df = RoadMap.in_folder(spark, folder).roads()
    return roads_df.select(
        "town_a", "town_b", "distance", "max_distance", "entries", "both_ends"
    )


def road_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the validated road map: each road in both directions, with endpoint coordinates."""
    output_path = scratch_path(spark, "road-map")
    return build_road_map(
        spark, TOWNS.path(folder), ROAD_LISTS.path(folder), output_path
    ).read("roads")


def vertex_list(spark: SparkSession, folder: str) -> DataFrame:
    """List all vertices referenced in the map, numbered in name order."""
    return list_places(ROAD_LISTS.read(spark, folder), TOWNS.read(spark, folder))


def heuristic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find roads shorter than their Euclidean distance, which can make standard A* miss the shortest path."""
    return find_heuristic_violations(RoadMap.in_folder(spark, folder).roads())


def road_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each town's connected component and the size of that component."""
    towns_df = with_components(RoadMap.in_folder(spark, folder).network()).select(
        "town", "component"
    )
    component_sizes_df = towns_df.groupBy("component").agg(
        *named_exprs(n_towns="count(*)")
    )
    return join_per_group(towns_df, component_sizes_df, ["component"]).select(
        "town", "component", "n_towns"
    )


def reconstruct_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each town's path from its root, using `feeder` as the parent pointer."""
    paths_df = trace_to_roots(TOWNS.read(spark, folder), "town", "feeder")
    return paths_df.selectExpr("* EXCEPT (path)", f"{route_text('path')} AS path")
