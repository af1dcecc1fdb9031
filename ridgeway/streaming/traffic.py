"""Incremental jobs that validate route requests, compute routes and aggregate trips over a static road map."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.datasets.road_map import RoadMap
from ridgeway.functions.sql import named_exprs
from ridgeway.functions.text import route_text
from ridgeway.operators.paths import legs_with_distances
from ridgeway.operators.requests import (
    ENDS,
    accepted,
    get_rejected_requests,
    strip_names,
    validate,
)
from ridgeway.operators.routing.cheapest import find_cheapest_routes
from ridgeway.operators.routing.components import with_components
from ridgeway.operators.routing.router import locate_pairs
from ridgeway.runtime.parallel import parallelism, run_concurrently
from ridgeway.runtime.scratch import write_snapshot
from ridgeway.sources.inputs import read_parquet
from ridgeway.sources.tables import ROUTE_REQUESTS, TOWNS, TRIPS
from ridgeway.streaming.incremental import IncrementalJob, OutputTable

REFUSED_REQUESTS = OutputTable("quarantine", f"{ROUTE_REQUESTS.schema}, reason string")
# A request is late if it arrives more than this interval after its event time (asked_at).
LATE_AFTER = "INTERVAL '1' HOUR"
# Approximate maximum number of legs aggregated per task.
TASK_LEGS = 250_000


class RequestValidation(IncrementalJob):
    """Accept or reject incoming requests and maintain counts per status and request date."""

    source, arrival = ROUTE_REQUESTS, "received_at"

    ACCEPTED = OutputTable("accepted", ROUTE_REQUESTS.schema)
    QUARANTINE = REFUSED_REQUESTS
    DAYS = OutputTable(
        "days",
        "day date, status string, requests bigint, late_requests bigint",
        key=("day", "status"),
    )

    def __init__(self, spark: SparkSession, output: str, towns: str):
        super().__init__(spark, output)
        self._towns = read_parquet(spark, towns, TOWNS)

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        validated = validate(strip_names(rows), self._towns)
        with_day = validated.selectExpr("*", "date(asked_at) AS day")
        counts = with_day.groupBy(*self.DAYS.key).agg(
            *named_exprs(
                requests="count(*)",
                late_requests=f"count_if(received_at - asked_at > {LATE_AFTER})",
            )
        )
        return {
            self.ACCEPTED: accepted(validated),
            self.QUARANTINE: get_rejected_requests(validated),
            self.DAYS: self.accumulate(self.DAYS, counts),
        }


class RouteAnswers(IncrementalJob):
    """Maintain the cheapest route and request count per (origin, goal) pair. Each pair is routed only once."""

    source, arrival = ROUTE_REQUESTS, "received_at"

    ANSWERS = OutputTable(
        "answers",
        "origin string, goal string, requests bigint, last_asked_at timestamp_ntz, path string, cost bigint",
        key=ENDS,
    )
    QUARANTINE = REFUSED_REQUESTS

    def __init__(self, spark: SparkSession, output: str, towns: str, road_lists: str):
        super().__init__(spark, output)
        self._network = RoadMap.at(spark, towns, road_lists).network()
        self._towns, _ = run_concurrently(
            spark, lambda: with_components(self._network), self._network.areas
        )

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        validated = write_snapshot(validate(strip_names(rows), self._towns)).rows
        demand = (
            accepted(validated)
            .groupBy(*ENDS)
            .agg(*named_exprs(requests="count(*)", last_asked_at="max(asked_at)"))
        )
        new_pairs = demand.join(
            self.read(self.ANSWERS, demand.select(*ENDS)), list(ENDS), "left_anti"
        )
        reachable_pairs = locate_pairs(new_pairs, self._towns).rows.where("reachable")
        routes = find_cheapest_routes(self._network, reachable_pairs).selectExpr(
            *ENDS, f"{route_text('path')} AS path", "cost"
        )
        answers = self.accumulate(
            self.ANSWERS,
            demand.join(routes, list(ENDS), "left"),
            last_asked_at="max(last_asked_at)",
            path="max(path)",
            cost="max(cost)",
        )
        return {
            self.ANSWERS: answers,
            self.QUARANTINE: get_rejected_requests(validated),
        }


class RoadUsage(IncrementalJob):
    """Maintain traversal and distinct trip counts per road and week."""

    source, arrival = TRIPS, "started_at"

    WEEKS = OutputTable(
        "weeks",
        "week_start date, town_a string, town_b string, passages bigint, n_trips bigint",
        key=("week_start", "town_a", "town_b"),
    )
    QUARANTINE = OutputTable(
        "quarantine",
        "trip_id bigint, leg int, from_town string, to_town string, reason string",
    )

    def __init__(self, spark: SparkSession, output: str, towns: str, road_lists: str):
        super().__init__(spark, output)
        roads = RoadMap.at(spark, towns, road_lists).roads()
        self._roads = write_snapshot(roads.select("town_a", "town_b", "distance")).rows

    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        trips = rows.selectExpr(
            "trip_id",
            "trunc(date(started_at), 'week') AS week_start",
            "visited AS path",
        )
        legs = write_snapshot(
            legs_with_distances(trips, self._roads), driven="count(distance)"
        )
        num_partitions = max(
            math.ceil(legs.measured["driven"] / TASK_LEGS), parallelism(self.spark)
        )
        key = self.WEEKS.key
        # Each trip belongs to one batch and one hash bucket (`share`), so distinct trip counts are additive across both.
        matched_legs = legs.rows.where("distance IS NOT NULL").selectExpr(
            "*", f"pmod(hash(trip_id), {num_partitions}) AS share"
        )
        by_bucket = (
            matched_legs.select("share", "trip_id", *key)
            .repartitionById(num_partitions, F.col("share"))
            .groupBy("share", *key)
        )
        partial_counts = by_bucket.agg(
            *named_exprs(passages="count(*)", n_trips="count(DISTINCT trip_id)")
        ).repartition(num_partitions, *key)
        counts = partial_counts.groupBy(*key).agg(
            *named_exprs(passages="sum(passages)", n_trips="sum(n_trips)")
        )
        unmatched_legs = legs.rows.where("distance IS NULL")
        return {
            self.WEEKS: self.accumulate(self.WEEKS, counts),
            self.QUARANTINE: unmatched_legs.selectExpr(
                "trip_id", "leg", "from_town", "to_town", "'no_road' AS reason"
            ),
        }
