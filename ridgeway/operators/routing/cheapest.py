"""Batch computation of least-cost routes between pairs of towns.

Pairs with a common endpoint share one search tree rooted there, so a town that appears in a third of all requests
is searched only once. Most pairs are resolved in the first pass, within their root's area. Only the rest continue
across regions. Their tree is a table of labels: the best known cost and path of each border town, and the best known
cost (`answer`) of each target town. Target paths are stored separately until the end. Each pass

1. propagates new labels through the regions that received them, including their margins (`relaxation`),
2. joins the improved border labels with the cross-region roads, and
3. keeps the best label per tree and town.

As in A*, a tree expands only where the cost plus a lower bound on the remaining cost can still improve its results.
It is also limited to a search radius, which suffices for nearly all pairs. If a tree misses a target, its radius is
increased, and removed after several passes. With `landmarks`, the radius is close to the true cost.

A wide tree, whose targets are spread across the network, iterates on border labels only. Once these converge,
each region resolves its targets in a single pass.

The tree of a distant pair scans much of the network. If many such pairs share no endpoint, `far_pairs` handles them.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridgeway.functions.numeric import straight_line
from ridgeway.functions.sql import array, named_exprs, literal
from ridgeway.operators.combine import join_per_group, union_by_name
from ridgeway.operators.routing.far_pairs import far_routes
from ridgeway.operators.routing.network import RoadNetwork
from ridgeway.operators.routing.relaxation import (
    FOUND_SCHEMA,
    fill_region,
    grow_trees,
    settle_nearby,
)
from ridgeway.operators.routing.spelling import decode_path_expr, encode_name_expr
from ridgeway.runtime.parallel import once, run_concurrently
from ridgeway.runtime.scratch import Snapshot, write_snapshot

# Search radius: straight-line distance multiplier, slack in typical road lengths, and growth factor.
_DETOUR, _SPARE_ROADS, _WIDENING = 3, 32, 4
# Search radius with landmarks: lower bound multiplier, and slack in typical road lengths.
_GUIDED_DETOUR, _GUIDED_SPARE_ROADS = 1.15, 12
# A pair is far if its estimated share of its tree's scan exceeds FAR_ROADS roads. The hierarchy is worth building
# once the trees of far pairs would scan the whole network more than FAR_SWEEPS times.
FAR_ROADS, FAR_SWEEPS = 200, 50
# Maximum number of labels in a small tree.
_SMALL_TREE = 256
# A larger tree is wide if its farthest pair alone would scan at least this fraction of the roads.
_WIDE_SHARE = 1 / 16

_TREE = ["root", "outward"]


def find_cheapest_routes(
    network: RoadNetwork, pairs: DataFrame, with_paths: bool = True
) -> DataFrame:
    """Return `origin`, `goal`, `cost` and `path` for distinct, connected pairs with each endpoint's x, y and region.

    Ties are broken by the lexicographic order of the paths. If `with_paths` is false, `path` is empty.
    """
    distance = straight_line("origin_x", "origin_y", "goal_x", "goal_y")
    scan_estimate = f"least(pow({distance} / {literal(network.typical_line)}, 2), {network.n_roads}) AS sweep"
    n_pairs = "greatest(origin_pairs, goal_pairs)"
    max_scan = "IF(origin_pairs > goal_pairs, origin_sweep, goal_sweep)"
    pair_stats = write_snapshot(
        _with_endpoint_counts(pairs.selectExpr("*", scan_estimate)).selectExpr(
            "* EXCEPT (sweep, origin_sweep, goal_sweep)",
            f"sweep / {n_pairs} AS swept",
            f"{n_pairs} > {_SMALL_TREE} AND {max_scan} >= {literal(_WIDE_SHARE * network.n_roads)} AS is_wide",
        ),
        far=f"count_if(swept > {FAR_ROADS})",
        far_sweep=f"coalesce(sum(IF(swept > {FAR_ROADS}, swept, 0)), 0)",
        wide="count_if(is_wide)",
    )
    near, routes = pair_stats.rows, []
    if (
        pair_stats.measured["far_sweep"] > FAR_SWEEPS * network.n_roads
        and network.hierarchy()
    ):
        near, far = near.where(f"swept <= {FAR_ROADS}"), near.where(
            f"swept > {FAR_ROADS}"
        )
        routes.append(
            far_routes(network.hierarchy(), far, pair_stats.measured["far"], with_paths)
        )
    searches = [
        partial(
            _reach_all,
            network,
            _root_at_busier_end(near.where("NOT is_wide")),
            with_paths,
        )
    ]
    if pair_stats.measured["wide"]:
        searches.append(
            partial(
                _search_wide_trees,
                network,
                _root_at_busier_end(near.where("is_wide")),
                with_paths,
            )
        )
    results = union_by_name(
        run_concurrently(pairs.sparkSession, *map(once, searches))
    ).selectExpr(
        "IF(outward, root, town) AS origin",
        "IF(outward, town, root) AS goal",
        "path",
        "cost",
    )
    return union_by_name([results, *routes]).selectExpr(
        "origin", "goal", f"{decode_path_expr('path')} AS path", "cost"
    )


def compute_least_costs_to(
    network: RoadNetwork, towns: DataFrame, goals: Sequence[Row]
) -> DataFrame:
    """Return the least `cost` from each `town` to each `goal`. `goals` are a few rows of `towns`, connected to all."""
    roots = array(f"({literal(goal.town)}, {goal.region})" for goal in goals)
    wanted = towns.selectExpr(
        "town", "region", "false AS outward", f"inline({roots}) AS (root, root_region)"
    )
    return _search_wide_trees(network, wanted, with_paths=False).selectExpr(
        "town", "root AS goal", "cost"
    )


def _with_endpoint_counts(pairs: DataFrame) -> DataFrame:
    """Add the number of pairs sharing each endpoint (`origin_pairs`, `goal_pairs`) and their maximum `sweep`."""
    with_counts = pairs
    for end in ("origin", "goal"):
        stats = pairs.groupBy(end).agg(
            F.count("*").alias(f"{end}_pairs"), F.max("sweep").alias(f"{end}_sweep")
        )
        with_counts = join_per_group(with_counts, stats, [end])
    return with_counts


def _root_at_busier_end(pair_stats: DataFrame) -> DataFrame:
    """Orient each pair as a `root` (the more frequent endpoint) and target `town`; `outward` if root is the origin."""
    oriented = pair_stats.selectExpr("*", "origin_pairs > goal_pairs AS outward")
    return oriented.selectExpr(
        "outward",
        "IF(outward, origin, goal) AS root",
        "IF(outward, origin_region, goal_region) AS root_region",
        "IF(outward, goal, origin) AS town",
        *(
            f"IF(outward, goal_{name}, origin_{name}) AS {name}"
            for name in ("region", "x", "y")
        ),
        f"{straight_line('origin_x', 'origin_y', 'goal_x', 'goal_y')} AS line",
    )


def _make_search_task(
    step: Callable, network: RoadNetwork, with_paths: bool
) -> Callable:
    return partial(
        step,
        stretch=network.least_stretch,
        stride=network.typical_distance,
        with_paths=with_paths,
    )


def _reach_all(network: RoadNetwork, wanted: DataFrame, with_paths: bool) -> DataFrame:
    """Return the final labels of all target towns in `wanted`."""
    requests = _with_search_radius(network, wanted).selectExpr(
        *_TREE,
        "root_region",
        "town",
        "region",
        "radius",
        "concat(array(bigint(x), bigint(y)), town_marks) AS place",
    )
    missing_fields = (
        field
        for field in StructType.fromDDL(FOUND_SCHEMA)
        if field.name not in requests.columns
    )
    requests = requests.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    task_rows = requests.selectExpr(
        "*", "array(root_region) AS regions", "xxhash64(root) AS seed"
    )
    task = _make_search_task(settle_nearby, network, with_paths)
    schema = requests.schema.toNullable()
    first_pass = write_snapshot(
        network.in_regions(task_rows, wanted.count(), task, schema, with_margins=True),
        left="count_if(cost IS NULL)",
    )
    pairs = first_pass.rows.where("border IS NULL")
    relaxed = first_pass.rows.where("border IS NOT NULL")
    results = [pairs.where("cost IS NOT NULL").select(*_TREE, "town", "cost", "path")]
    if first_pass.measured["left"]:
        initial_labels = _first_labels(pairs.where("cost IS NULL"), with_paths)
        results.append(
            _search_across_regions(network, initial_labels, relaxed, with_paths)
        )
    return union_by_name(results)


def _search_across_regions(
    network: RoadNetwork, previous: DataFrame, relaxed: DataFrame, with_paths: bool
) -> DataFrame:
    """Return the final target labels, given the first pass's input (`previous`) and output (`relaxed`) labels."""
    task = _make_search_task(grow_trees, network, with_paths)
    schema = StructType.fromDDL(FOUND_SCHEMA)
    results = []
    while True:
        results.append(relaxed.where("wanted").select(*_TREE, "town", "cost", "path"))
        stale = previous.selectExpr(
            *_TREE,
            "town",
            "region",
            "cost",
            "path",
            "answer",
            "false AS fresh",
            "place",
            "radius",
        )
        target_costs = relaxed.where("wanted").selectExpr(
            *_TREE, "town", "region", "cost AS answer"
        )
        candidates = union_by_name(
            [
                stale,
                target_costs,
                _with_border_candidates(network, relaxed.where("border"), with_paths),
            ]
        )
        best = write_snapshot(_select_best_labels(candidates))
        # Keep the radius finite for more passes when an unbounded search would scan more regions.
        growth_factor = (
            _WIDENING
            if len(results) + 1 < 2 * math.log2(network.n_regions) - 2
            else "double('inf')"
        )
        labels = write_snapshot(
            _with_tree_bounds(best.rows, 2 + network.n_landmarks, growth_factor),
            active="count_if(is_active)",
            unreached="count_if(is_final)",
        )
        best.discard()
        if labels.measured["unreached"]:
            raise ValueError("some pairs are not connected")
        if not labels.measured["active"]:
            cheapest = (
                union_by_name(results)
                .groupBy(*_TREE, "town")
                .agg(*named_exprs(best="min(struct(cost, path))"))
            )
            return cheapest.select(*_TREE, "town", "best.*")
        active = labels.rows.where("is_active").selectExpr(
            *(
                *_TREE,
                "town",
                "cost",
                "path",
                "answer",
                "fresh",
                "bound",
                "holds_all",
                "low",
                "high",
            ),
            *(
                "radius IS NOT NULL AS wanted",
                "array(area) AS regions",
                "xxhash64(root) AS seed",
            ),
        )
        relaxed = write_snapshot(
            network.in_regions(
                active, labels.measured["active"], task, schema, with_margins=True
            )
        ).rows
        previous = labels.rows


def _search_wide_trees(
    network: RoadNetwork, wanted: DataFrame, with_paths: bool
) -> DataFrame:
    """Return the final target labels of wide trees."""
    borders = _settle_borders(
        network, wanted.select(*_TREE, "root_region").distinct(), with_paths
    )
    targets = wanted.select(*_TREE, "town", "region")
    n_targets = wanted.count()
    labels = union_by_name([borders.rows.withColumn("fresh", F.lit(True)), targets])
    relaxed = _sweep(
        network,
        labels,
        borders.measured["labels"] + n_targets,
        _make_search_task(fill_region, network, with_paths),
    )
    borders.discard()
    if (
        relaxed.measured["labels"] < n_targets
        and not targets.join(relaxed.rows, [*_TREE, "town"], "anti").isEmpty()
    ):
        raise ValueError("some pairs are not connected")
    return relaxed.rows.select(*_TREE, "town", "cost", "path")


def _settle_borders(
    network: RoadNetwork, trees: DataFrame, with_paths: bool
) -> Snapshot:
    """Return the final labels of the roots of `trees` and of all border towns reachable from them."""
    path = encode_name_expr("root") if with_paths else "''"
    old_snapshots = []
    candidates = trees.selectExpr(
        *_TREE,
        "root AS town",
        "root_region AS region",
        "0L AS cost",
        f"{path} AS path",
        "true AS fresh",
    )
    while True:
        by_town = candidates.repartition(*_TREE, "region").groupBy(
            *_TREE, "region", "town"
        )
        best = by_town.agg(*named_exprs(best="min(struct(cost, path, fresh))")).select(
            *_TREE, "town", "region", "best.*"
        )
        labels = write_snapshot(
            best.selectExpr(
                "*",
                f"max(fresh) OVER (PARTITION BY {', '.join(_TREE)}, region) AS is_active",
            ),
            labels="count(*)",
            active="count_if(is_active)",
        )
        for snapshot in old_snapshots:
            snapshot.discard()
        if not labels.measured["active"]:
            return labels
        active = labels.rows.where("is_active")
        relaxed = _sweep(
            network,
            active,
            labels.measured["active"],
            _make_search_task(grow_trees, network, with_paths),
        )
        stale = labels.rows.selectExpr("* EXCEPT (fresh, is_active)", "false AS fresh")
        candidates = union_by_name(
            [stale, _with_border_candidates(network, relaxed.rows, with_paths)]
        )
        old_snapshots = [labels, relaxed]


def _sweep(
    network: RoadNetwork, labels: DataFrame, n_labels: int, task: Callable
) -> Snapshot:
    """Run `task` on `labels` in their own regions, with no cost bound. Labels with a null cost are targets."""
    low, high = (
        array([f"{sign * 2**62}L"] * (2 + network.n_landmarks)) for sign in (-1, 1)
    )
    task_rows = labels.selectExpr(
        *(
            *_TREE,
            "town",
            "cost",
            "path",
            "bigint(NULL) AS answer",
            "fresh",
            "cost IS NULL AS wanted",
        ),
        *(
            "double('inf') AS bound",
            "false AS holds_all",
            f"{low} AS low",
            f"{high} AS high",
        ),
        *("array(region) AS regions", "xxhash64(root) AS seed"),
    )
    relaxed = network.in_regions(
        task_rows, n_labels, task, StructType.fromDDL(FOUND_SCHEMA), with_margins=True
    )
    return write_snapshot(relaxed, labels="count(*)")


def _with_search_radius(network: RoadNetwork, wanted: DataFrame) -> DataFrame:
    detour_factor = literal(_DETOUR * max(network.least_stretch, 1.0))
    return network.with_marks(wanted, "town", "root").selectExpr(
        "*",
        "array_max(zip_with(town_marks, root_marks, (a, b) -> abs(a - b))) AS least_cost",
        f"""IF(least_cost > 0,
               {literal(_GUIDED_DETOUR)} * least_cost + {literal(_GUIDED_SPARE_ROADS * network.typical_distance)},
               {detour_factor} * line + {literal(_SPARE_ROADS * network.typical_distance)}) AS radius""",
    )


def _first_labels(wanted: DataFrame, with_paths: bool) -> DataFrame:
    """Create a zero-cost label for each root, `fresh` until propagated, and a null-cost label for each target.

    Targets are identified by a non-null `radius` and `place` (their x, y and landmark costs).
    """
    endpoints = """stack(2, root, root_region, 0L, true, NULL, NULL, town, region, NULL, NULL, place, radius)
                   AS (town, region, cost, fresh, place, radius)"""
    path = encode_name_expr("root") if with_paths else "''"
    labels = wanted.selectExpr(*_TREE, endpoints)
    return labels.selectExpr(
        "*", f"IF(fresh, {path}, NULL) AS path", "bigint(NULL) AS answer"
    )


def _with_border_candidates(
    network: RoadNetwork, border_labels: DataFrame, with_paths: bool
) -> DataFrame:
    """Return `border_labels` plus the fresh candidate labels from relaxing their cross-region roads."""
    crossings = network.crossings.select("src", "dst", "dst_region", "distance")
    outgoing = border_labels.join(
        crossings, F.expr("town = src AND cost + distance <= bound"), "left"
    )
    path = (
        f"IF(outward, path || {encode_name_expr('dst')}, {encode_name_expr('dst')} || path)"
        if with_paths
        else "path"
    )
    endpoints = f"""stack(2, town, region, cost, path, false, dst, dst_region, cost + distance, {path}, true)
               AS (town, region, cost, path, fresh)"""
    return outgoing.selectExpr(*_TREE, endpoints).where("town IS NOT NULL")


def _select_best_labels(candidates: DataFrame) -> DataFrame:
    """Select the `best` label per tree and town. A candidate that only ties with an existing label is not fresh."""
    best = "min(struct(cost, path, fresh)) FILTER (WHERE cost IS NOT NULL)"
    by_town = candidates.groupBy(*_TREE, "town", "region")
    return by_town.agg(
        *named_exprs(
            best=best, answer="min(answer)", place="max(place)", radius="max(radius)"
        )
    )


def _with_tree_bounds(
    labels: DataFrame, n_axes: int, growth_factor: int | str
) -> DataFrame:
    """Join each label with the tree-level state that its region needs for pruning.

    `low` and `high` are the bounding box of the targets' `place` vectors, and `bound` is the highest useful cost.
    `holds_all` is true if the label's `area` contains every target and can therefore tighten the bound locally.
    The area is the label's region, but a small tree starts with all labels in its root's region, whose margins often
    contain them. A label `is_active` if its tree has a fresh label in the same area.

    A tree with an unreached target and no fresh labels multiplies its radius by `growth_factor` and propagates all its
    labels again. If the radius is already infinite, the tree `is_final` and keeps only its unreached targets' labels.
    """
    labels = labels.selectExpr("*", "least(best.cost, answer) AS known")
    tree_stats = labels.groupBy(*_TREE).agg(
        *named_exprs(
            low=array(f"min(place[{axis}])" for axis in range(n_axes)),
            high=array(f"max(place[{axis}])" for axis in range(n_axes)),
            grows="max(best.fresh)",
            widens="max(known IS NULL AND radius < double('inf')) AND NOT max(best.fresh)",
            reach="least(max(radius), max(IF(radius IS NULL, NULL, coalesce(known, double('inf')))))",
            first_region="min(IF(radius IS NULL, NULL, region))",
            last_region="max(IF(radius IS NULL, NULL, region))",
            start=f"IF(count(*) <= {_SMALL_TREE} AND count(best) = 1, max(IF(best.fresh, region, NULL)), NULL)",
        )
    )
    enriched = (
        join_per_group(labels, tree_stats, _TREE)
        .where("grows OR widens OR known IS NULL")
        .selectExpr(
            *(
                *_TREE,
                "town",
                "region",
                "best.cost",
                "best.path",
                "answer",
                "place",
                "low",
                "high",
            ),
            "nvl(start, region) AS area",
            "IF(widens, best IS NOT NULL, best.fresh) AS fresh",
            f"IF(widens, radius * {growth_factor}, radius) AS radius",
            f"IF(widens, reach * {growth_factor}, reach) AS bound",
            "start IS NOT NULL OR region = first_region AND region = last_region AS holds_all",
            "NOT (grows OR widens) AS is_final",
        )
    )
    return enriched.selectExpr(
        "*", f"max(fresh) OVER (PARTITION BY {', '.join(_TREE)}, area) AS is_active"
    )
