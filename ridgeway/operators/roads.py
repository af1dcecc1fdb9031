"""Build a road network from adjacency records and town coordinates.

An entry is a valid road if its distance is positive and it connects two different towns in `towns(town, x, y)`.
Roads are undirected even if only one endpoint lists them. If a pair has several distances, the minimum is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgeway.functions.numeric import (
    exact_product,
    exact_squared_distance,
    straight_line,
)
from ridgeway.functions.sql import named_exprs, first_match, quoted
from ridgeway.operators.combine import join_per_group, union_by_name
from ridgeway.operators.ordering import assign_range_slices


def explode_adjacency_lists(road_lists: DataFrame) -> DataFrame:
    """Explode neighbour maps and lists into unvalidated rows of `src`, `dst`, `distance` and `form`."""
    map_entries = "CAST(map_entries(neighbour_map) AS array<struct<neighbour: string, distance: bigint>>)"
    entries = road_lists.selectExpr(
        "town AS src",
        "array_size(map_keys(neighbour_map)) AS n_mapped",
        f"posexplode(concat(coalesce({map_entries}, array()), coalesce(neighbour_list, array()))) AS (place, entry)",
    )
    return entries.selectExpr(
        "src",
        "entry.neighbour AS dst",
        "entry.distance",
        "IF(place < n_mapped, 'map', 'list') AS form",
    )


def join_town_attributes(
    df: DataFrame,
    towns: DataFrame,
    *join_keys: str,
    details: Sequence[str] = ("x", "y"),
    how: str = "inner",
) -> DataFrame:
    """Join `towns` on each town name column in `join_keys`, adding its `details` as `<key>_<detail>`."""
    for key in join_keys:
        lookup = towns.selectExpr(
            f"town AS {key}", *(f"{name} AS {key}_{name}" for name in details)
        )
        df = df.join(lookup, key, how)
    return df


def validate_entries(entries: DataFrame, towns: DataFrame) -> DataFrame:
    """Add `status` to each entry: 'ok', or the first reason it is not a valid road."""
    status = first_match(
        {
            "unknown_src": "src_x IS NULL",
            "unknown_dst": "dst_x IS NULL",
            "loop": "src = dst",
            "bad_distance": "distance IS NULL OR distance <= 0",
        },
        otherwise="ok",
    )
    return join_town_attributes(entries, towns, "src", "dst", how="left").selectExpr(
        *entries.columns, f"{status} AS status"
    )


def build_undirected_roads(
    entries: DataFrame, towns: DataFrame, details: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Aggregate valid entries into one row per road, with `town_a` < `town_b`, and add both towns' `details`."""
    pairs = entries.where("distance > 0 AND src != dst").selectExpr(
        "least(src, dst) AS town_a",
        "greatest(src, dst) AS town_b",
        "distance",
        "src < dst AS forward",
    )
    roads = pairs.groupBy("town_a", "town_b").agg(
        *named_exprs(
            distance="min(distance)",
            max_distance="max(distance)",
            entries="count(*)",
            both_ends="min(forward) != max(forward)",
        )
    )
    return join_town_attributes(roads, towns, "town_b", "town_a", details=details)


def to_directed_edges(
    roads: DataFrame, details: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Expand each road into two directed edges with `src`, `dst`, `distance`, `src_<detail>` and `dst_<detail>`."""

    def build_edge_struct(src: str, dst: str) -> str:
        endpoints = {"src": src, "dst": dst}
        detail_exprs = (
            f"{town_col}_{name} AS {prefix}_{name}"
            for prefix, town_col in endpoints.items()
            for name in details
        )
        return f"struct({', '.join([f'{src} AS src', f'{dst} AS dst', 'distance', *detail_exprs])})"

    return roads.selectExpr(
        f"inline(array({build_edge_struct('town_a', 'town_b')}, {build_edge_struct('town_b', 'town_a')}))"
    )


def with_road_distance(
    pairs: DataFrame, roads: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Add `town_a`, `town_b` and the road `distance` for each pair of towns; `distance` is null if no road matches."""
    town_a = f"least({src_col}, {dst_col})"
    town_b = f"greatest({src_col}, {dst_col})"
    # Salt null join keys (both names null) with a hash to avoid skew. It has no colon, so it never matches a road key.
    salt_cols = ", ".join(
        quoted(name)
        for name, dtype in pairs.dtypes
        if dtype in ("int", "bigint", "string")
    )
    keyed = pairs.selectExpr(
        "*",
        f"coalesce({_road_key(town_a, town_b)}, string(hash({salt_cols}))) AS _road",
    )
    distances = roads.selectExpr(
        "distance", f"{_road_key('town_a', 'town_b')} AS _road"
    )
    joined = join_per_group(keyed, distances, ["_road"])
    return joined.selectExpr(
        f"{town_a} AS town_a", f"{town_b} AS town_b", "* EXCEPT (_road)"
    )


def find_heuristic_violations(roads: DataFrame) -> DataFrame:
    """Return roads that are shorter than the straight-line distance between their towns."""
    coord_cols = ("town_a_x", "town_a_y", "town_b_x", "town_b_y")
    return roads.where(
        f"{exact_product('distance', 'distance')} < {exact_squared_distance(*coord_cols)}"
    ).selectExpr(
        "town_a",
        "town_b",
        "distance",
        f"{straight_line(*coord_cols)} AS straight_line",
        "distance / straight_line AS ratio",
    )


def find_redundant_roads(edges: DataFrame, max_stretch: float) -> DataFrame:
    """Return roads that can all be removed without any route's cost growing by more than a factor of `max_stretch`.

    A road is redundant if it has a detour through one endpoint's nearest neighbour and is not part of another
    road's detour. Both `edges` and the result (`src`, `dst`) hold each road in both directions. Checking only one
    neighbour per town keeps the work linear for high-degree towns.
    """
    edges = edges.select("src", "dst", "distance")
    nearest = edges.groupBy("src").agg(
        *named_exprs(via="min(struct(distance, dst)).dst", first_leg="min(distance)")
    )
    second_legs = edges.toDF("via", "dst", "second_leg")
    detours = join_per_group(edges, nearest, ["src"]).join(second_legs, ["via", "dst"])
    valid_detours = detours.where(
        f"first_leg + second_leg <= {float(max_stretch)!r} * distance"
    )
    flagged_edges = valid_detours.selectExpr(
        "stack(3, src, dst, true, src, via, false, via, dst, false) AS (a, b, is_spare)"
    )
    grouped_edges = flagged_edges.selectExpr(
        "stack(2, a, b, b, a) AS (src, dst)", "is_spare"
    ).groupBy("src", "dst")
    return (
        grouped_edges.agg(*named_exprs(is_spare="every(is_spare)"))
        .where("is_spare")
        .drop("is_spare")
    )


def list_places(road_lists: DataFrame, towns: DataFrame) -> DataFrame:
    """Return every town name in either input, numbered in code point order, with its `degree` (road count)."""
    entries = explode_adjacency_lists(road_lists)
    name_sources = [
        towns.selectExpr("town", "true AS known", "0 AS roads"),
        road_lists.selectExpr("town", "false AS known", "0 AS roads"),
        entries.selectExpr("dst AS town", "false AS known", "0 AS roads"),
        build_undirected_roads(entries, towns).selectExpr(
            "explode(array(town_a, town_b)) AS town", "true AS known", "1 AS roads"
        ),
    ]
    all_names = union_by_name(name_sources).where("town IS NOT NULL")
    places = all_names.groupBy("town").agg(
        *named_exprs(known="max(known)", degree="int(sum(roads))")
    )
    return number_by_name(places).select("town", "position", "known", "degree")


def number_by_name(places: DataFrame) -> DataFrame:
    """Add `position`, a 1-based row number in the code point order of `town`."""
    return (
        assign_range_slices(places, ["town"])
        .with_running_sums(position="1")
        .rows.drop("total_position")
    )


def _road_key(town_a: str, town_b: str) -> str:
    """Return SQL that combines two town names into a single join key, which is cheaper to shuffle.

    The length suffix prevents collisions such as AB-C and A-BC.
    """
    return f"concat({town_a}, {town_b}, ':', octet_length({town_a}))"
