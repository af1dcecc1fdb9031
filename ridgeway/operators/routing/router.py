"""Route a table of requests using any of the search strategies."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ridgeway.functions.sql import named_exprs, literal
from ridgeway.operators.combine import union_by_name
from ridgeway.operators.requests import ENDS
from ridgeway.operators.roads import join_town_attributes
from ridgeway.operators.routing.best_first import (
    Priority,
    best_first_routes,
    nearest_to_goal,
)
from ridgeway.operators.routing.cheapest import (
    find_cheapest_routes,
    compute_least_costs_to,
)
from ridgeway.operators.routing.components import with_components
from ridgeway.operators.routing.network import RoadNetwork
from ridgeway.operators.routing.walks import Annealing, annealed_walks, hill_climbs
from ridgeway.runtime.parallel import once, run_concurrently
from ridgeway.runtime.scratch import Snapshot, write_snapshot

DEFAULT_SEED = 42

# Endpoint attributes required to initialise an iterative search.
_START_COLUMNS = ("origin_region", "goal_x", "goal_y")


class Router:
    """Routes `requests(request_id, origin, goal)`, dropping those whose origin or goal is not a known town.

    Strategies return `request_id`, `status`, `path` (an array of town names) and `cost`. Requests are
    deduplicated by origin and goal before searching, except in simulated annealing, where each request gets
    its own random walk. `requests` is scanned more than once, so it should be materialised.

    Hill climbing does not need connected components, so by default it builds its own origin-goal pairs. Set
    `side_by_side` when it runs alongside other strategies to reuse their pairs instead.
    """

    def __init__(
        self, network: RoadNetwork, requests: DataFrame, side_by_side: bool = False
    ):
        self._network = network
        self._side_by_side = side_by_side
        self._requests = requests.select("request_id", *ENDS)
        self._pairs = once(lambda: locate_pairs(requests, with_components(network)))

    def cheapest(self, slack: float = 1.0, with_paths: bool = True) -> DataFrame:
        """Return the least-cost route, or 'unreachable'. A `slack` above 1 sparsifies the network by that factor."""
        if slack < 1:
            raise ValueError(
                "no route is cheaper than the cheapest: slack must be at least 1"
            )
        network = self._network.thinned(slack) if slack > 1 else self._network
        return self._answer(
            find_cheapest_routes(network, self._connected(network.areas), with_paths)
        )

    def best_first(self, priority: Priority) -> DataFrame:
        """Return the first route found by a best-first search ordered by `priority`, or 'unreachable'."""
        pairs = self._connected(self._network.regions)
        n_pairs = self._pairs().measured["rows"]
        return self._answer(best_first_routes(self._network, pairs, n_pairs, priority))

    def greedy(self) -> DataFrame:
        """Run greedy best-first search, using only the Euclidean distance to the goal as the priority."""
        return self.best_first(nearest_to_goal)

    def hill_climb(self) -> DataFrame:
        """Run hill climbing towards the goal. Climbs that stop short return their partial path as 'stuck'."""
        pairs = (
            self._pairs()
            if self._side_by_side
            else self._located(self._requests.select(*ENDS).distinct())
        )
        climbs = hill_climbs(self._network, pairs.rows, pairs.measured["rows"])
        return self._requests.join(climbs, list(ENDS)).selectExpr(
            "request_id", "IF(arrived, 'ok', 'stuck') AS status", "path", "cost"
        )

    def walks(
        self, variants: Mapping[str, Annealing], seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return one annealed walk per request and `variant`, complete or not, with `arrived` instead of `status`."""
        requests = self._located(self._requests)
        return annealed_walks(
            self._network, requests.rows, requests.measured["rows"], variants, seed
        )

    def annealed(
        self,
        config: Annealing | None = None,
        seed: int = DEFAULT_SEED,
        get_greedy_routes: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Route by simulated annealing, returning the greedy route as 'fallback' if a walk misses its goal.

        `get_greedy_routes` may supply the greedy routes for all requests; otherwise greedy search runs only
        for the requests that need a fallback.
        """
        pairs, _ = run_concurrently(
            self._requests.sparkSession, self._pairs, self._network.regions
        )
        requests = write_snapshot(
            self._requests.join(
                pairs.rows.select(*ENDS, *_START_COLUMNS, "reachable"), list(ENDS)
            )
        ).rows
        variants = {"annealed": config or Annealing()}
        walks = annealed_walks(
            self._network,
            requests.where("reachable"),
            pairs.measured["requests"],
            variants,
            seed,
        )
        succeeded = walks.where("arrived").selectExpr(
            "request_id", "'ok' AS status", "path", "cost"
        )
        failed = walks.where("NOT arrived").select("request_id")
        if get_greedy_routes is None:
            failed = write_snapshot(
                requests.join(failed, "request_id"), rows="count(*)"
            )
            failed_pairs = write_snapshot(
                failed.rows.select(*ENDS, *_START_COLUMNS).distinct()
            ).rows
            routes = best_first_routes(
                self._network, failed_pairs, failed.measured["rows"], nearest_to_goal
            )
            fallbacks = failed.rows.join(routes, list(ENDS))
        else:
            fallbacks = get_greedy_routes().join(failed, "request_id")
        return union_by_name(
            [
                succeeded,
                fallbacks.selectExpr(
                    "request_id", "'fallback' AS status", "path", "cost"
                ),
                requests.where("NOT reachable").selectExpr(
                    "request_id", "'unreachable' AS status"
                ),
            ]
        )

    def _connected(self, build_subgraphs: Callable[[], DataFrame]) -> DataFrame:
        """Return the reachable pairs, concurrently building the subgraphs needed to search them."""
        pairs, _ = run_concurrently(
            self._requests.sparkSession, self._pairs, build_subgraphs
        )
        return pairs.rows.where("reachable")

    def _located(self, df: DataFrame) -> Snapshot:
        return write_snapshot(
            join_town_attributes(
                df, self._network.towns, *ENDS, details=("x", "y", "region")
            ),
            rows="count(*)",
        )

    def _answer(self, routes: DataFrame) -> DataFrame:
        results = union_by_name(
            [routes, self._pairs().rows.where("NOT reachable").select(*ENDS)]
        )
        return self._requests.join(results, list(ENDS)).selectExpr(
            "request_id",
            "IF(cost IS NULL, 'unreachable', 'ok') AS status",
            "path",
            "cost",
        )


def locate_pairs(requests: DataFrame, towns: DataFrame) -> Snapshot:
    """Materialise the distinct origin-goal pairs in `requests` with coordinates, regions and a `reachable` flag.

    `towns` must be the output of `with_components`.
    """
    request_counts = requests.groupBy(*ENDS).agg(*named_exprs(requests="count(*)"))
    enriched = join_town_attributes(
        request_counts, towns, *ENDS, details=("x", "y", "region", "component")
    )
    pairs = enriched.selectExpr(
        "* EXCEPT (origin_component, goal_component)",
        "origin_component = goal_component AS reachable",
    )
    return write_snapshot(pairs, rows="count(*)", requests="coalesce(sum(requests), 0)")


def with_least_costs(network: RoadNetwork, df: DataFrame) -> DataFrame:
    """Add the `least_cost` from each row's `origin` to its `goal`; null if unreachable."""
    pairs = locate_pairs(df, with_components(network)).rows.where("reachable")
    costs = find_cheapest_routes(network, pairs, with_paths=False).selectExpr(
        *ENDS, "cost AS least_cost"
    )
    return df.join(costs, list(ENDS), "left")


def with_cheapest_routes(network: RoadNetwork, df: DataFrame) -> DataFrame:
    """Add the least-cost `path` from each row's `origin` to its `goal`, and its `cost`; null if unreachable."""
    pairs = locate_pairs(df, with_components(network)).rows.where("reachable")
    return df.join(find_cheapest_routes(network, pairs), list(ENDS), "left")


def build_next_hop_table(network: RoadNetwork, goal: str) -> DataFrame:
    """Return each town's minimum `cost` to `goal` and its next hop, `next_town`, breaking ties by name."""
    towns = with_components(network)
    goal_row = towns.where(f"town = {literal(goal)}").first()
    if goal_row is None:
        raise ValueError(f"{goal} is no town of the map")
    costs = compute_least_costs_to(
        network, towns.where(f"component = {literal(goal_row.component)}"), [goal_row]
    ).drop("goal")
    optimal_edges = join_town_attributes(
        network.roads, costs, "src", "dst", details=["cost"]
    ).where("dst_cost + distance = src_cost")
    next_hops = (
        optimal_edges.withColumnRenamed("src", "town")
        .groupBy("town")
        .agg(*named_exprs(next_town="min(dst)"))
    )
    routing_table = towns.join(costs, "town", "left").join(next_hops, "town", "left")
    return routing_table.selectExpr(
        "town", f"{literal(goal)} AS goal", "cost", "next_town"
    )


def compare_with_cheapest(
    routes_by_method: Mapping[str, DataFrame], cheapest_routes: DataFrame
) -> DataFrame:
    """Summarise each `method` over the reachable requests: its success count and its cost versus the optimum."""
    least_costs = cheapest_routes.where("status = 'ok'").selectExpr(
        "request_id", "cost AS least_cost"
    )
    return union_by_name(
        least_costs.join(routes.where("status = 'ok'"), "request_id", "left").agg(
            *named_exprs(
                method=literal(name),
                requests="count(*)",
                arrived="count(cost)",
                optimal="count_if(cost = least_cost)",
                total_cost="coalesce(sum(cost), 0)",
                total_least_cost="coalesce(sum(least_cost) FILTER (WHERE cost IS NOT NULL), 0)",
                worst_ratio="max(try_divide(cost, least_cost))",
            )
        )
        for name, routes in routes_by_method.items()
    )
