"""The input tables and their declared schemas.

IDs, event times, and town names and coordinates are never null; all other columns are nullable. In tables with
at-least-once delivery, rows with the same first column are exact duplicates. In the others, that column is unique.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored at `<folder>/<name>.parquet` as one or more files.

    `optional` lists the columns that may be missing from a job's input.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(folder))

    def check_columns(self, actual_columns: Iterable[str], path: str) -> None:
        """Raise `ValueError` for missing required columns, which Spark would otherwise fill with nulls."""
        optional_or_present = {
            *self.optional,
            *(column.lower() for column in actual_columns),
        }
        missing = [
            column for column in self.columns if column not in optional_or_present
        ]
        if missing:
            raise ValueError(
                f"{path} lacks required columns of {self.name}: {', '.join(missing)}"
            )


# Spend per advertising channel and subsequent sales, with booking and arrival times. At-least-once delivery.
AD_RESULTS = Table(
    "ad_results",
    {
        "result_id": "bigint",
        "brand_id": "bigint",
        "tv": "double",
        "radio": "double",
        "newspaper": "double",
        "units_sold": "double",
        "booked_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)
# Raw CSV files of yearly figures, one per row. Later files revise earlier ones for the same area.
ECONOMY_FILES = Table(
    "economy_files",
    {
        "file_id": "bigint",
        "area_id": "bigint",
        "issued_at": "timestamp_ntz",
        "csv_text": "string",
    },
)
# Observations from multiple series. There is no primary key: identical rows are separate observations.
XY_POINTS = Table("xy_points", {"series_id": "bigint", "x": "int", "y": "int"})
# Passengers per shipping line; `survived` is null if not yet known. At-least-once delivery.
PASSENGERS = Table(
    "passengers",
    {
        "passenger_id": "bigint",
        "line_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "full_name": "string",
        "sex": "string",
        "age": "double",
        "sib_sp": "int",
        "parch": "int",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
)
# Each classifier's predicted probability of class 1, with the true label. At-least-once delivery.
SCORE_LOG = Table(
    "score_log",
    {
        "score_id": "bigint",
        "model_id": "bigint",
        "score": "double",
        "actual": "int",
        "scored_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)
# Labelled vectors.
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
)
# Nodes of the road network. `feeder` is a parent pointer to the town that deliveries are routed through.
TOWNS = Table(
    "towns",
    {"town": "string", "x": "bigint", "y": "bigint", "feeder": "string"},
    optional=("feeder",),
)
# Adjacency lists: each town's outgoing roads as a map, an array of structs, or both.
ROAD_LISTS = Table(
    "road_lists",
    {
        "town": "string",
        "neighbour_map": "map<string, bigint>",
        "neighbour_list": "array<struct<neighbour: string, distance: bigint>>",
    },
)
# Origins and destinations as raw user input. At-least-once delivery.
ROUTE_REQUESTS = Table(
    "route_requests",
    {
        "request_id": "bigint",
        "session_id": "bigint",
        "origin": "string",
        "goal": "string",
        "asked_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    optional=("session_id", "asked_at", "received_at"),
)
# Reported trips, with the towns visited in order and the associated request. At-least-once delivery.
TRIPS = Table(
    "trips",
    {
        "trip_id": "bigint",
        "request_id": "bigint",
        "started_at": "timestamp_ntz",
        "visited": "array<string>",
    },
)
# Closed tours: stops in planned order, their coordinates, and the endpoints of a segment to reverse.
TOURS = Table(
    "tours",
    {
        "tour_id": "bigint",
        "stops": "array<string>",
        "locations": "map<string, struct<x: bigint, y: bigint>>",
        "cut_a": "int",
        "cut_b": "int",
    },
    optional=("stops", "cut_a", "cut_b"),
)
# Terrain height grids in row-major order, with the start cell for a search.
HEIGHT_GRIDS = Table(
    "height_grids",
    {
        "grid_id": "bigint",
        "start_i": "int",
        "start_j": "int",
        "heights": "array<array<int>>",
    },
)
# Date ranges with ordered tasks, each assigned a fraction of the range.
WORK_PLANS = Table(
    "work_plans",
    {
        "plan_id": "bigint",
        "start_at": "timestamp_ntz",
        "end_at": "timestamp_ntz",
        "phases": "array<struct<task: string, fraction: double>>",
    },
)
