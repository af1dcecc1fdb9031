"""Ingestion jobs that validate raw input and write valid and rejected records separately."""

from pyspark.sql import SparkSession

from ridgeway.datasets import economy
from ridgeway.datasets.road_map import RoadMap
from ridgeway.operators.requests import (
    accepted,
    deduplicate_requests,
    get_rejected_requests,
    validate,
)
from ridgeway.operators.roads import to_directed_edges, validate_entries
from ridgeway.runtime.parallel import once
from ridgeway.runtime.scratch import checkpoint
from ridgeway.sources.deliveries import read_deliveries
from ridgeway.sources.inputs import Input, read_parquet
from ridgeway.sources.outputs import JobOutput
from ridgeway.sources.tables import ROUTE_REQUESTS, TOWNS


def scan_deliveries(spark: SparkSession, source: Input, output: str) -> JobOutput:
    """Ingest CSV deliveries of economic data into a single typed table.

    Writes `records` and `quarantine`.
    """
    records_df = economy.parse_deliveries(
        read_deliveries(spark, source), source.headers
    )
    out = JobOutput(spark, output, "scan_deliveries", [source.path], source=source)
    out.tables(
        records=lambda: records_df.where("reason IS NULL").select(
            "file_id", "line_no", "row_key", *economy.HEADERS
        ),
        quarantine=lambda: economy.get_rejected_records(records_df),
    )
    return out


def build_road_map(
    spark: SparkSession, towns: str, road_lists: str, output: str
) -> JobOutput:
    """Build a validated bidirectional road graph from adjacency lists and coordinates.

    Writes `towns`, `roads` (both directions, with coordinates) and `quarantine`.
    """
    road_map = RoadMap.at(spark, towns, road_lists)
    out = JobOutput(spark, output, "build_road_map", [towns, road_lists])
    out.tables(
        towns=lambda: road_map.towns.select("town", "x", "y"),
        roads=lambda: to_directed_edges(road_map.roads()),
        quarantine=lambda: get_rejected_requests(
            validate_entries(road_map.entries(), road_map.towns)
        ),
    )
    return out


def screen_requests(
    spark: SparkSession, requests: str, towns: str, output: str
) -> JobOutput:
    """Deduplicate and validate route requests.

    Writes `accepted` and `quarantine`.
    """
    requests_df = deduplicate_requests(read_parquet(spark, requests, ROUTE_REQUESTS))
    towns_df = read_parquet(spark, towns, TOWNS)
    get_validated = once(lambda: checkpoint(validate(requests_df, towns_df)))
    out = JobOutput(spark, output, "screen_requests", [requests, towns])
    out.tables(
        accepted=lambda: accepted(get_validated()),
        quarantine=lambda: get_rejected_requests(get_validated()),
    )
    return out
