"""Queries that validate route requests against the map without graph search. Duplicates are counted once."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets.road_map import RoadMap, read_requests
from ridgeway.jobs.intake import screen_requests
from ridgeway.operators import requests
from ridgeway.operators.roads import to_directed_edges, with_road_distance
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.tables import ROUTE_REQUESTS, TOWNS
from ridgeway.streaming.traffic import RequestValidation


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and title-case each request's origin and goal, and flag whether they match a known town."""
    normalized_df = requests.normalize_names(
        read_requests(spark, folder), TOWNS.read(spark, folder)
    )
    return normalized_df.withColumnsRenamed(
        {"origin": "clean_origin", "goal": "clean_goal"}
    )


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request with status 'ok' or its first validation failure."""
    output = screen_requests(
        spark,
        ROUTE_REQUESTS.path(folder),
        TOWNS.path(folder),
        scratch_path(spark, "requests"),
    )
    rejected_df = output.read("quarantine").withColumnRenamed("reason", "status")
    return (
        output.read("accepted")
        .selectExpr("*", "'ok' AS status")
        .unionByName(rejected_df)
    )


def session_refusals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's rejected request counts and the status of its last request."""
    requests_df = ROUTE_REQUESTS.read(spark, folder).drop("received_at").distinct()
    return requests.summarize_sessions(
        requests.validate(requests.strip_names(requests_df), TOWNS.read(spark, folder))
    )


def edge_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the direct road, if any, between each request's origin and goal."""
    roads_df = RoadMap.in_folder(spark, folder).roads()
    joined_df = with_road_distance(
        read_requests(spark, folder), roads_df, "origin", "goal"
    )
    return joined_df.selectExpr(
        "request_id", "distance", "distance IS NOT NULL AS is_direct"
    )


def straight_line_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Euclidean distance for each request whose origin and goal are both known towns."""
    return requests.with_straight_line_distance(
        read_requests(spark, folder), TOWNS.read(spark, folder)
    )


def best_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid request, find the origin's neighbour closest to the goal."""
    road_map = RoadMap.in_folder(spark, folder)
    edges_df = to_directed_edges(road_map.roads())
    return requests.find_best_candidates(
        read_requests(spark, folder), road_map.towns, edges_df
    ).drop("rank")


def stream_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Process the full request stream and return daily counts of accepted and rejected requests."""
    job = RequestValidation(
        spark, scratch_path(spark, "request-counts"), TOWNS.path(folder)
    )
    job.catch_up(ROUTE_REQUESTS.path(folder))
    return job.read(job.DAYS)
