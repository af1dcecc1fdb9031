"""Validate and cost paths, stored as arrays of town names in a `path` column, against the road network."""

from pyspark.sql import DataFrame

from ridgeway.functions.sql import named_exprs, first_match, literal
from ridgeway.functions.text import NO_ROUTE, route_text
from ridgeway.operators.combine import (
    join_per_group,
    deduplicate_within_key,
    union_by_name,
)
from ridgeway.operators.roads import to_directed_edges, with_road_distance

_LEGS = "IF(size(path) > 1, arrays_zip(slice(path, 1, size(path) - 1), slice(path, 2, size(path))), NULL)"


def explode_legs(paths: DataFrame, keep_legless: bool = False) -> DataFrame:
    """Explode `path` into one row per `leg`, numbered from 1, with `from_town` and `to_town`.

    With `keep_legless`, a path of fewer than two towns keeps one row in which all three columns are null.
    """
    other_cols = [name for name in paths.columns if name != "path"]
    explode_fn = "posexplode_outer" if keep_legless else "posexplode"
    return paths.selectExpr(
        *other_cols, f"{explode_fn}({_LEGS}) AS (offset, ends)"
    ).selectExpr(
        *other_cols, "offset + 1 AS leg", "ends.`0` AS from_town", "ends.`1` AS to_town"
    )


def legs_with_distances(
    paths: DataFrame, roads: DataFrame, keep_legless: bool = False
) -> DataFrame:
    """Return each leg with its road's `town_a`, `town_b` and `distance`; `distance` is null if no road matches."""
    return with_road_distance(
        explode_legs(paths, keep_legless), roads, "from_town", "to_town"
    )


def legs_with_running_cost(paths: DataFrame, roads: DataFrame, key: str) -> DataFrame:
    """Return each leg with `distance` and cumulative `cost_so_far`, which is null from the first unmatched leg on."""
    running_window = f"OVER (PARTITION BY {key} ORDER BY leg ROWS UNBOUNDED PRECEDING)"
    return legs_with_distances(paths, roads).selectExpr(
        "* EXCEPT (town_a, town_b)",
        f"IF(count(distance) {running_window} = leg, sum(distance) {running_window}, NULL) AS cost_so_far",
    )


def compute_path_costs(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Replace `path` with its `legs`, `missing_legs` and `cost`. The other columns must form a unique key.

    `cost` is null if the path is null or empty, or has a leg with no matching road.
    """
    key_cols = [name for name in paths.columns if name != "path"]
    # A single flag (null for a null or empty path) is cheaper to shuffle than the leg numbers.
    flagged = paths.selectExpr(
        "*", "IF(array_size(path) > 0, size(path) > 1, NULL) AS has_legs"
    )
    legs = legs_with_distances(flagged, roads, keep_legless=True)
    # The join spreads a path's legs across partitions, so map-side aggregation would use memory and merge few rows.
    repartitioned = legs.repartition(*key_cols) if key_cols else legs
    missing_count = "count_if(has_legs) - count(distance)"
    return repartitioned.groupBy(*key_cols).agg(
        *named_exprs(
            legs="int(count_if(has_legs))",
            missing_legs=f"int({missing_count})",
            cost=f"IF(count(has_legs) > 0 AND {missing_count} = 0, coalesce(sum(distance), 0), NULL)",
        )
    )


def compute_valid_path_costs(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Return non-empty paths whose legs all match roads, replacing `path` with `origin`, `goal` and `driven_cost`."""
    valid_costs = compute_path_costs(
        paths.selectExpr("*", *_ends("origin", "goal")), roads
    ).where("cost IS NOT NULL")
    return valid_costs.selectExpr(
        "* EXCEPT (legs, missing_legs, cost)", "cost AS driven_cost"
    )


def expand_frontier(paths: DataFrame, roads: DataFrame, key: str) -> DataFrame:
    """Return every one-road extension to an unvisited town, for each path whose legs all match roads."""
    # Path arrays stay in their partitions; only the legs are shuffled for the road join and then back by key.
    paths = deduplicate_within_key(paths.select(key, "path"), key)
    legs = (
        legs_with_distances(paths, roads)
        .repartition(key)
        .selectExpr(key, "distance", "true AS is_leg")
    )
    agg_exprs = named_exprs(
        path="max(path)",
        missing="count(is_leg) - count(distance)",
        driven="coalesce(sum(distance), 0)",
    )
    valid_paths = (
        union_by_name([legs, paths]).groupBy(key).agg(*agg_exprs).where("missing = 0")
    )
    candidates = valid_paths.selectExpr("*", "try_element_at(path, -1) AS src").join(
        to_directed_edges(roads, ()), "src"
    )
    return candidates.where("NOT array_contains(path, dst)").selectExpr(
        key,
        "dst AS next_town",
        "distance AS step_distance",
        "driven + distance AS cost",
    )


def validate_paths_against_requests(
    paths: DataFrame, requests: DataFrame, roads: DataFrame, key: str
) -> DataFrame:
    """Validate each path against the request with its `request_id`; `verdict` is the first failed check, or 'ok'."""
    precheck_error = first_match(
        {
            "no_request": "request_variant IS NULL",
            "empty": "n_towns = 0",
            "wrong_start": "(first_town = origin) IS NOT TRUE",
            "wrong_end": "(last_town = goal) IS NOT TRUE",
        }
    )
    route_status = first_match(
        {"missing_road": "missing_legs > 0", "repeated_town": "has_repeats"},
        otherwise="ok",
    )
    other_cols = [name for name in paths.columns if name != "path"]
    # A variant number distinguishes rows that share an id, so the legs don't need to carry the endpoint names.
    path_variants = _with_path_summary(deduplicate_within_key(paths, key)).selectExpr(
        *other_cols,
        f"dense_rank() OVER (PARTITION BY {key} ORDER BY first_town, last_town, n_towns, n_distinct) AS path_variant",
        "IF(request_id IS NULL, NULL, path) AS path",
    )
    unique_requests = deduplicate_within_key(
        requests.select("request_id", "origin", "goal"), "request_id"
    )
    joined = join_per_group(
        path_variants,
        unique_requests.withColumnRenamed("_variant", "request_variant"),
        ["request_id"],
    )
    # Only paths that pass the prechecks need a road lookup.
    prechecked = _with_path_summary(joined).selectExpr(
        *(*other_cols, "path_variant", "request_variant"),
        "n_distinct < n_towns AS has_repeats",
        f"{precheck_error} AS _fault",
        "IF(_fault IS NULL, path, NULL) AS path",
    )
    return compute_path_costs(prechecked, roads).selectExpr(
        key, "request_id", f"coalesce(_fault, {route_status}) AS verdict"
    )


def format_paths(paths: DataFrame) -> DataFrame:
    """Replace `path` with its `route_text` and `n_towns`."""
    return paths.selectExpr(
        "* EXCEPT (path)",
        f"IF(array_size(path) > 0, {route_text('path')}, {literal(NO_ROUTE)}) AS route_text",
        "coalesce(array_size(path), 0) AS n_towns",
    )


def _with_path_summary(paths: DataFrame) -> DataFrame:
    return paths.selectExpr(
        "*",
        *_ends("first_town", "last_town"),
        "coalesce(array_size(path), 0) AS n_towns",
        "array_size(array_distinct(path)) AS n_distinct",
    )


def _ends(first_alias: str, last_alias: str) -> list[str]:
    return [
        f"get(path, 0) AS {first_alias}",
        f"try_element_at(path, -1) AS {last_alias}",
    ]
