"""Skew handling for hubs, towns with too many roads for one task. Their roads are split into blocks outside any region.

A stepwise search pauses when it reaches a hub. Each block then computes its best candidate, and Spark merges the
candidates. The results are the same as if a single task had processed all of the hub's roads.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.sql import named_exprs
from ridgeway.operators.combine import join_per_group, union_by_name
from ridgeway.operators.ordering import assign_range_slices
from ridgeway.operators.roads import join_town_attributes
from ridgeway.operators.routing.region import AT_HUB
from ridgeway.runtime.scratch import write_snapshot

# Ratio of the hub degree threshold to the average number of roads per hash bucket.
_BUCKETS_PER_HUB = 4


@dataclass(frozen=True)
class Hubs:
    """A road network with its hubs' roads split into blocks.

    - `areas`: the rows of all regions and blocks. Outside its own blocks, a hub's region is `AT_HUB`;
    - `blocks`: each block's `area`, its hub (`town`), the hub's `degree`, and the offset of its first road (`skipped`);
    - `most_blocks`: the number of blocks in the largest hub.
    """

    areas: DataFrame
    blocks: DataFrame
    most_blocks: int

    def exits(self) -> DataFrame:
        """Return the roads from each hub (`town`) to `dst`, with their zero-based index in name order (`nth`)."""
        return self.areas.where("nth IS NOT NULL").selectExpr(
            "src AS town", "dst", "nth"
        )


def may_have_hubs(two_way: DataFrame, n_roads: int, max_degree: int) -> bool:
    """Check whether any hash bucket of towns has more than `max_degree` roads. If none does, there are no hubs.

    Counting per bucket avoids shuffling one row per town.
    """
    if n_roads <= max_degree:
        return False
    endpoints = two_way.selectExpr(
        "explode(array(xxhash64(town_a), xxhash64(town_b))) AS town"
    )
    buckets = endpoints.groupBy(
        *named_exprs(bucket=f"pmod(town, {_BUCKETS_PER_HUB * n_roads // max_degree})")
    ).count()
    return buckets.where(f"count > {max_degree}").count() > 0


def cut_hubs(areas: DataFrame, n_regions: int, max_degree: int) -> Hubs | None:
    """Split the roads of towns exceeding `max_degree` into blocks of that size. Return None if there are no hubs."""
    degrees = areas.groupBy(*named_exprs(town="src")).agg(
        *named_exprs(degree="count(dst)")
    )
    hubs = write_snapshot(
        degrees.where(f"degree > {max_degree}"),
        blocks=f"max(ceil(degree / {max_degree}))",
    )
    if not hubs.measured["blocks"]:
        hubs.discard()
        return None
    joined = join_town_attributes(
        areas, hubs.rows, "src", "dst", details=["degree"], how="left"
    ).withColumns(_mask_hub_region("dst"))
    is_hub_exit = F.expr("src_degree IS NOT NULL AND dst IS NOT NULL")
    ranked = write_snapshot(
        assign_range_slices(joined.where(is_hub_exit), ["src", "dst"])
        .with_running_sums(place="1")
        .rows
    )
    # A hub's block count is at most twice its number of full blocks, so block IDs never collide.
    exits = join_per_group(
        ranked.rows,
        ranked.rows.groupBy("src").agg(*named_exprs(start="min(place)")),
        ["src"],
    ).selectExpr(
        *(name for name in joined.columns if name != "area"),
        "bigint(place - start) AS nth",
        f"int({n_regions} + 2 * (start div {max_degree}) + nth div {max_degree}) AS area",
    )
    all_areas = write_snapshot(
        union_by_name(
            [joined.where(~is_hub_exit).withColumns(_mask_hub_region("src")), exits]
        ).repartition("area")
    ).rows
    blocks = all_areas.where("nth IS NOT NULL").groupBy(
        "area", *named_exprs(town="src", degree="src_degree")
    )
    ranked.discard()
    hubs.discard()
    return Hubs(
        all_areas.drop("src_degree", "dst_degree"),
        write_snapshot(blocks.agg(*named_exprs(skipped="min(nth)"))).rows,
        hubs.measured["blocks"],
    )


def _mask_hub_region(endpoint: str) -> dict:
    return {
        f"{endpoint}_region": F.expr(
            f"IF({endpoint}_degree IS NULL, {endpoint}_region, {AT_HUB})"
        )
    }
