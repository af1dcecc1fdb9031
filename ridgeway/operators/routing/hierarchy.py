"""A contraction hierarchy (Geisberger, Sanders, Schultes and Delling, 2008), built bottom-up from the regions.

At the first level, each region is a zone. Each zone contracts its interior towns, leaving shortcuts between its border
towns. Spark groups the remaining roads of several zones, and the roads between them, into a zone of the next level.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.operators.combine import union_by_name
from ridgeway.operators.routing.contraction import contract
from ridgeway.operators.routing.spelling import encode_name_expr
from ridgeway.runtime.scratch import write_snapshot

# Number of zones merged into one at the next level, and the maximum number of roads per zone.
MERGED_ZONES, ZONE_ROADS = 12, 1_000_000

_CONTRACTED = (
    "zone int, pack binary, src string, dst string, distance bigint, stops string"
)


@dataclass(frozen=True)
class HierarchyLevel:
    """One level's serialized zones (`pack`), keyed by zone ID (`area`). A town's zone is `region // span`."""

    packs: DataFrame
    span: int
    n_zones: int


def build_hierarchy(
    roads: DataFrame, crossings: DataFrame, n_regions: int
) -> list[HierarchyLevel]:
    """Return the levels, lowest first, or an empty list if too many roads cross borders for the zones to shrink."""
    levels, span = [], 1
    rows = _to_zone_edges(roads.where("src_region = dst_region"), span)
    while True:
        n_zones = math.ceil(n_regions / span)
        cut_edges = crossings.where(f"src_region div {span} != dst_region div {span}")
        rows = union_by_name(
            [
                rows,
                cut_edges.selectExpr(
                    f"int(src_region div {span}) AS zone", "src"
                ).distinct(),
            ]
        )
        if not rows.groupBy("zone").count().where(f"count > {ZONE_ROADS}").isEmpty():
            return []
        zones = rows.repartitionById(n_zones, F.col("zone")).groupBy("zone")
        level = write_snapshot(
            zones.applyInArrow(_contract_zone, _CONTRACTED), left="count(src)"
        )
        levels.append(
            HierarchyLevel(
                level.rows.where("src IS NULL").selectExpr("zone AS area", "pack"),
                span,
                n_zones,
            )
        )
        if n_zones == 1:
            return [] if level.measured["left"] else levels
        span *= MERGED_ZONES
        remaining = level.rows.where("src IS NOT NULL").withColumn(
            "zone", F.expr(f"int(zone div {MERGED_ZONES})")
        )
        rows = union_by_name(
            [
                remaining.drop("pack"),
                _to_zone_edges(
                    cut_edges.where(f"src_region div {span} = dst_region div {span}"),
                    span,
                ),
            ]
        )


def _to_zone_edges(roads: DataFrame, span: int) -> DataFrame:
    zone = f"int(src_region div {span}) AS zone"
    return roads.selectExpr(
        zone,
        "src",
        "dst",
        "bigint(distance) AS distance",
        f"{encode_name_expr('dst')} AS stops",
    )


def _contract_zone(rows: pa.Table) -> pa.Table:
    serialized, remaining = contract(rows, ZONE_ROADS)
    combined = pa.concat_tables(
        [pa.table({"pack": [serialized]}), remaining], promote_options="default"
    )
    return combined.add_column(0, "zone", pa.repeat(rows["zone"][0], len(combined)))
