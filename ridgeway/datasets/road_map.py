"""Road map dataset: towns with coordinates, one adjacency list per location, and route requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridgeway.operators.requests import deduplicate_requests
from ridgeway.operators.roads import explode_adjacency_lists, build_undirected_roads
from ridgeway.operators.routing.landmarks import with_landmarks
from ridgeway.operators.routing.network import REGION_ROADS, RoadNetwork
from ridgeway.sources.inputs import read_parquet
from ridgeway.sources.tables import ROAD_LISTS, ROUTE_REQUESTS, TOWNS


@dataclass(frozen=True)
class RoadMap:
    towns: DataFrame
    road_lists: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, input_dir: str) -> "RoadMap":
        return cls(TOWNS.read(spark, input_dir), ROAD_LISTS.read(spark, input_dir))

    @classmethod
    def at(
        cls, spark: SparkSession, towns_path: str, road_lists_path: str
    ) -> "RoadMap":
        return cls(
            read_parquet(spark, towns_path, TOWNS),
            read_parquet(spark, road_lists_path, ROAD_LISTS),
        )

    def entries(self) -> DataFrame:
        return explode_adjacency_lists(self.road_lists)

    def roads(self) -> DataFrame:
        """Return one row per undirected road."""
        return build_undirected_roads(self.entries(), self.towns)

    def network(
        self, region_roads: int = REGION_ROADS, landmarks: int = 0
    ) -> RoadNetwork:
        """Build the road network for routing. This triggers Spark jobs."""
        return with_landmarks(
            RoadNetwork(self.entries(), self.towns, region_roads), landmarks
        )


def read_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and deduplicate the route requests, stripping whitespace from town names."""
    return deduplicate_requests(ROUTE_REQUESTS.read(spark, input_dir))
