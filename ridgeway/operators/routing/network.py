"""Partition the road network into regions and distribute search tasks across them."""

import copy
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgeway.functions.arrow import to_numpy
from ridgeway.functions.numeric import straight_line
from ridgeway.functions.sql import named_exprs
from ridgeway.operators.combine import join_per_group, union_by_name
from ridgeway.operators.roads import (
    to_directed_edges,
    find_redundant_roads,
    join_town_attributes,
    build_undirected_roads,
)
from ridgeway.operators.routing.bands import build_band_partitioner
from ridgeway.operators.routing.hierarchy import build_hierarchy
from ridgeway.operators.routing.hubs import Hubs, cut_hubs, may_have_hubs
from ridgeway.operators.routing.region import (
    HIGH_DEGREE_THRESHOLD,
    PACKED_COLUMNS,
    RegionRoads,
    merge_packs,
    pack_region,
)
from ridgeway.runtime.parallel import once, parallelism, run_concurrently
from ridgeway.runtime.scratch import write_snapshot

# Target directed edges per region, and a minimum region count so that no task receives the entire network.
REGION_ROADS, MIN_REGIONS = 250_000, 3
# Towns above this degree are hubs. A search task receives at most this many of a hub's roads.
HUB_ROADS = 50_000
# Each region is split into bands. Its margins (halo) are the bands of other regions it has the most roads to.
BANDS, MAX_MARGINS = 4, 8
# Bounds on search rows per task. Each task gets a replica of the region's roads, which isn't worth the cost
# below the minimum or below 1/16 of the region's road count. The maximum limits how much data a single
# task holds.
MIN_TASK_SEARCHES = 1_000
MAX_TASK_SEARCHES = 100_000
# A single search tree label may traverse an entire area, so fewer rows are needed to justify a replica.
MIN_TASK_LABELS = 100
# Approximate chunk size in search rows or bytes. A task emits each chunk's results before reading the next.
PIECE_SEARCHES, PIECE_BYTES = 20_000, 32_000_000
# Batches are sized so that their searches can visit this many roads in total.
BATCH_ROADS = 8_000_000
# Search count limit for collecting region IDs to the driver.
FEW_SEARCHES = 10_000
# Maximum number of replicas written directly by the task that reads a region.
DIRECT_COPIES = 64

_DETAILS = ("x", "y", "band", "region")

log = logging.getLogger(__name__)

T = TypeVar("T")
# Task output for one chunk: a single table or a stream of tables.
Results = pa.Table | Iterator[pa.Table]


class RoadNetwork:
    """Routing graph built from `entries(src, dst, distance)` and `towns(town, x, y)`, in integer units.

    - `towns`: towns with their `region` and `band`;
    - `two_way`: undirected edges from `town_a` to `town_b`, with each endpoint's coordinates, region and band;
    - `roads`: the same edges in both directions, from `src` to `dst`;
    - `crossings`: cross-region edges;
    - `regions()`: one serialized subgraph (`pack`) per region and per hub block, materialized on first call;
    - `areas()`: one `pack` per region including its margins, materialized on first call;
    - `hierarchy()`: shortcut levels for long-distance pairs, if any, materialized on first call;
    - `hubs()`: the network with hubs split into blocks, materialized on first call; None if there are no hubs;
    - `least_stretch`: lower bound on the ratio of route length to straight-line distance;
    - `typical_distance`, `typical_line`: geometric means of road lengths and their straight-line distances;
    - `n_landmarks`: number of landmark towns with precomputed costs from all other towns.
    """

    def __init__(
        self,
        entries: DataFrame,
        towns: DataFrame,
        region_roads: int = REGION_ROADS,
        hub_roads: int = HUB_ROADS,
    ):
        if hub_roads < HIGH_DEGREE_THRESHOLD:
            raise ValueError(
                f"a block of a hub must hold at least {HIGH_DEGREE_THRESHOLD} roads"
            )
        euclidean_expr = straight_line("town_a_x", "town_a_y", "town_b_x", "town_b_y")
        snapshot = write_snapshot(
            build_undirected_roads(entries, towns).drop(
                "max_distance", "entries", "both_ends"
            ),
            roads="2 * count(*)",
            least_stretch=f"min(try_divide(distance, {euclidean_expr}))",
            typical_distance="exp(avg(ln(distance)))",
            typical_line=f"exp(avg(ln({euclidean_expr})))",
        )
        self.least_stretch = snapshot.measured["least_stretch"] or 0.0
        self.typical_distance = snapshot.measured["typical_distance"] or 1.0
        self.typical_line = snapshot.measured["typical_line"] or 1.0
        self.n_roads = snapshot.measured["roads"]
        self.n_regions = max(math.ceil(self.n_roads / region_roads), MIN_REGIONS)
        self._min_task_searches = max(
            self.n_roads // self.n_regions // 16, MIN_TASK_SEARCHES
        )
        partitioner = build_band_partitioner(
            towns,
            to_directed_edges(snapshot.rows),
            math.isqrt(self.n_regions),
            self.n_regions * BANDS,
        )
        self._marks = None
        self.n_landmarks = 0
        self._hub_roads = hub_roads
        self.towns, _ = run_concurrently(
            towns.sparkSession,
            once(
                lambda: write_snapshot(
                    _with_regions(
                        towns.select("town", "x", "y").distinct(), partitioner, town=""
                    )
                ).rows
            ),
            once(
                lambda: self._store(
                    _with_regions(
                        snapshot.rows, partitioner, town_a="town_a_", town_b="town_b_"
                    )
                )
            ),
        )
        snapshot.discard()

    def thinned(self, tolerance: float) -> "RoadNetwork":
        """Return a copy without redundant roads, increasing no shortest-path cost by more than `tolerance`."""
        network = copy.copy(self)
        redundant_df = find_redundant_roads(self.roads, tolerance).toDF(
            "town_a", "town_b"
        )
        network._store(
            self.two_way.join(redundant_df, redundant_df.columns, "left_anti")
        )
        return network

    def marked(self, marks: DataFrame, n_landmarks: int) -> "RoadNetwork":
        """Return a copy that uses the landmark costs in `marks(town, marks)`."""
        network = copy.copy(self)
        network._marks, network.n_landmarks = marks, n_landmarks
        network._bands, network.areas = once(network._pack_bands), once(
            network._with_margins
        )
        return network

    def with_marks(self, rows: DataFrame, *town_cols: str) -> DataFrame:
        """Add landmark costs as `<col>_marks` for each of `town_cols`, or empty arrays if there are no landmarks."""
        if self._marks is None:
            return rows.selectExpr(
                "*",
                *(
                    f"CAST(array() AS array<bigint>) AS {col}_marks"
                    for col in town_cols
                ),
            )
        return join_town_attributes(rows, self._marks, *town_cols, details=["marks"])

    def undirected(self) -> DataFrame:
        """Return one row per road with `town_a`, `town_b`, `distance` and both towns' coordinates."""
        return self.two_way.select(
            "town_a",
            "town_b",
            "distance",
            "town_a_x",
            "town_a_y",
            "town_b_x",
            "town_b_y",
        )

    def in_regions(
        self,
        searches: DataFrame,
        n_searches: int,
        task_fn: Callable[[RegionRoads, pa.Table], Results],
        schema: StructType,
        with_margins: bool = False,
    ) -> DataFrame:
        """Apply `task_fn` to chunks of `searches`, passing the subgraph for each chunk's `regions`.

        Skewed regions are salted on `seed` into lanes (salt buckets), sized for at most `n_searches` rows.
        `with_margins` uses the subgraphs from `_with_margins` instead and requires a single region per row.
        """
        min_task_rows = (
            min(self._min_task_searches, MIN_TASK_LABELS)
            if with_margins
            else self._min_task_searches
        )
        log.info(
            "advancing %d rows of searches on a map of %d regions",
            n_searches,
            self.n_regions,
        )
        packs_df = self._packs_for(searches, n_searches, with_margins)
        return run_in_lanes(
            searches,
            n_searches,
            min_task_rows,
            packs_df,
            self.n_regions,
            RegionRoads,
            task_fn,
            schema,
        )

    def at_hubs(
        self,
        pending_df: DataFrame,
        n_pending: int,
        task_fn: Callable[[RegionRoads, pa.Table], pa.Table],
    ) -> DataFrame:
        """Apply `task_fn` to each pending row once per block of the hub in `town`, preserving the input schema.

        Its input includes the block ID as `region`, the hub's `degree`, and the block's road offset as `skipped`.
        """
        hubs = self.hubs()
        schema = pending_df.schema.toNullable()
        replicated_df = pending_df.drop("region").join(
            hubs.blocks.withColumnRenamed("area", "region"), "town"
        )
        return self.in_regions(
            replicated_df.selectExpr("*", "array(region) AS regions"),
            n_pending * hubs.most_blocks,
            lambda block, rows: task_fn(block, rows).select(schema.names),
            schema,
        )

    def _store(self, roads: DataFrame) -> None:
        self.two_way = write_snapshot(roads).rows
        self.roads = to_directed_edges(self.two_way, _DETAILS)
        self.crossings = write_snapshot(
            to_directed_edges(
                self.two_way.where("town_a_region != town_b_region"), _DETAILS
            )
        ).rows
        self._bands, self.areas = once(self._pack_bands), once(self._with_margins)
        self.hierarchy = once(
            lambda: build_hierarchy(self.roads, self.crossings, self.n_regions)
        )
        self.hubs, self.regions = once(self._cut_hubs), once(self._with_blocks)

    def _cut_hubs(self) -> Hubs | None:
        if not may_have_hubs(self.two_way, self.n_roads, self._hub_roads):
            return None
        return cut_hubs(self._as_areas(self.roads), self.n_regions, self._hub_roads)

    def _pack_bands(self) -> DataFrame:
        """Serialize the intra-region roads of each `band`. Both regions and areas are merged from these packs."""
        intra_region_df = to_directed_edges(
            self.two_way.where("town_a_region = town_b_region"), _DETAILS
        )
        return write_snapshot(
            self._marked_packs(self._as_areas(intra_region_df, "band"))
        ).rows.toDF("band", "pack")

    def _with_margins(self) -> DataFrame:
        """Build one pack per region and its margins, keyed by `area`, so that a route that repeatedly crosses a
        boundary is found in a single pass rather than one pass per crossing.

        Each band is serialized once and replicated to every area containing it. Only the shortest crossing out of the
        area is kept for each town, which stops high-degree towns from inflating the area's size.
        """
        crossing_counts_df = self.crossings.groupBy("src_region", "dst_band").count()
        ranked_df = crossing_counts_df.selectExpr(
            "*",
            "rank() OVER (PARTITION BY src_region ORDER BY -count, dst_band) AS rank",
        )
        margins_df = ranked_df.where(
            f"rank <= {min(MAX_MARGINS, self.n_regions - 1)}"
        ).select("src_region", "dst_band")
        region_bands_df = self.towns.sparkSession.range(
            self.n_regions * BANDS
        ).selectExpr(f"int(id div {BANDS})", "int(id)")
        area_bands_df = region_bands_df.union(margins_df).toDF("area", "band")
        crossings_df = self.crossings.join(
            area_bands_df.toDF("area", "src_band"), "src_band"
        )
        internal_df, outbound_df = (
            crossings_df.join(
                area_bands_df.toDF("area", "dst_band"), ["area", "dst_band"], how
            )
            for how in ("semi", "anti")
        )
        exits_df = outbound_df.selectExpr(
            "area", "src", "struct(distance, * EXCEPT (distance)) AS road"
        )
        exits_df = (
            exits_df.groupBy("area", "src")
            .agg(*named_exprs(road="min(road)"))
            .select("road.*")
        )
        return self._merged(
            self._bands().join(F.broadcast(area_bands_df), "band"),
            union_by_name([internal_df, exits_df]),
        )

    def _merged(self, bands_df: DataFrame, crossings_df: DataFrame) -> DataFrame:
        """Merge band packs and crossings into one materialized pack per `area`."""
        packs_df = union_by_name(
            [
                bands_df.select("area", "pack"),
                self._marked_packs(crossings_df).toDF("area", "pack"),
            ]
        )
        return _materialize_packs(
            self._per_area(
                packs_df, lambda group: merge_packs(group["pack"].to_pylist())
            )
        )

    def _as_areas(self, roads: DataFrame, partition_col: str = "region") -> DataFrame:
        """Union `roads` with one row per town, using the source region or band as `area`."""
        towns_df = self.towns.selectExpr(
            "town AS src",
            "x AS src_x",
            "y AS src_y",
            "region AS src_region",
            f"{partition_col} AS area",
        )
        return union_by_name(
            [roads.selectExpr("*", f"src_{partition_col} AS area"), towns_df]
        )

    def _with_blocks(self) -> DataFrame:
        if self.hubs():
            return _materialize_packs(self._packs(self.hubs().areas))
        bands_df = self._bands().selectExpr("*", f"int(band div {BANDS}) AS area")
        return self._merged(
            bands_df, self.crossings.selectExpr("*", "src_region AS area")
        )

    def _marked_packs(self, rows: DataFrame) -> DataFrame:
        return (
            self._packs(rows)
            if self._marks is None
            else self._packs(self.with_marks(rows, "src"), "src_marks")
        )

    def _packs(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Serialize each `area` to one row, indexing towns once so that no pass shuffles or sorts individual roads."""
        return self._per_area(
            rows.select("area", *PACKED_COLUMNS, *extra_cols), pack_region
        )

    def _per_area(
        self, rows: DataFrame, pack: Callable[[pa.Table], bytes]
    ) -> DataFrame:
        def serialize_area(group: pa.Table) -> pa.Table:
            return pa.table({"src_region": group["area"][:1], "pack": [pack(group)]})

        grouped = rows.repartitionById(self.n_regions, F.col("area")).groupBy("area")
        return grouped.applyInArrow(serialize_area, "src_region int, pack binary")

    def _packs_for(
        self, searches: DataFrame, n_searches: int, with_margins: bool
    ) -> DataFrame:
        """Return the area packs. When few searches remain, filter on their regions for Parquet predicate pushdown."""
        packs_df = self.areas() if with_margins else self.regions()
        if n_searches >= min(self.n_regions, FEW_SEARCHES):
            return packs_df
        region_ids = {
            region
            for row in searches.select("regions").collect()
            for region in row.regions
        }
        return packs_df.where(F.col("area").isin(region_ids))


def _materialize_packs(packs_df: DataFrame) -> DataFrame:
    return write_snapshot(packs_df).rows.withColumnRenamed("src_region", "area")


def run_in_lanes(
    searches: DataFrame,
    n_searches: int,
    min_task_rows: int,
    packs_df: DataFrame,
    n_areas: int,
    deserialize: Callable[[Sequence[bytes]], T],
    task_fn: Callable[[T, pa.Table], Results],
    schema: StructType,
) -> DataFrame:
    """Apply `task_fn` to chunks of `searches`, co-located with the `packs_df(area, pack)` rows for their `regions`.

    Rows with the same `seed` stay in one chunk. Packs are not replicated for fewer than `min_task_rows` rows.
    """
    rows_per_core = math.ceil(n_searches / parallelism(searches.sparkSession))
    rows_per_task = min(max(rows_per_core, min_task_rows), MAX_TASK_SEARCHES)
    n_lanes = max(math.ceil(n_searches / rows_per_task), 1)
    lane_counts_df = searches.groupBy("regions").agg(
        *named_exprs(lanes=f"least(ceil(count(*) / {rows_per_task}), {n_lanes})")
    )
    required_packs_df = packs_df.join(
        F.broadcast(lane_counts_df.selectExpr("*", "explode_outer(regions) AS area")),
        "area",
    ).drop("area")
    salted_df = join_per_group(
        searches, F.broadcast(lane_counts_df), ["regions"]
    ).selectExpr("*", "pmod(seed, lanes) AS lane")

    # Assign a region's lanes (salt buckets) to consecutive partitions so that no task gets two of them.
    n_tasks = n_lanes + min(n_areas - 1, n_searches)
    base_partition_expr = (
        f"IF(size(regions) = 1, regions[0] * {n_tasks}L div {n_areas}, hash(regions))"
    )
    combined_df = union_by_name(
        [salted_df, _replicate_per_lane(required_packs_df, n_lanes, n_tasks)]
    ).selectExpr(
        "* EXCEPT (regions, lanes, lane)",
        "xxhash64(regions, lane) AS share",
        f"int(pmod({base_partition_expr} + lane, {n_tasks})) AS slot",
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(
            _split_by_share(batches), lambda part: part["share"][0].as_py()
        ):
            for graph, chunk in _iter_lane_chunks(parts, deserialize):
                tables = task_fn(graph, chunk)
                for table in [tables] if isinstance(tables, pa.Table) else tables:
                    yield from table.select(arrow_schema.names).cast(
                        arrow_schema
                    ).to_batches(PIECE_SEARCHES)

    partitioned_df = combined_df.repartitionById(n_tasks, F.col("slot")).drop("slot")
    return partitioned_df.sortWithinPartitions(
        "share", F.asc_nulls_first("seed")
    ).mapInArrow(process_partition, schema)


def _split_by_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in filter(len, batches):
        group_keys = to_numpy(batch["share"])
        offsets = [
            0,
            *np.flatnonzero(group_keys[1:] != group_keys[:-1]) + 1,
            len(batch),
        ]
        yield from (
            pa.table(batch[start:end]) for start, end in zip(offsets, offsets[1:])
        )


def _iter_lane_chunks(
    parts: Iterator[pa.Table], deserialize: Callable[[Sequence[bytes]], T]
) -> Iterator[tuple[T, pa.Table]]:
    """Yield (subgraph, search chunk) pairs for one lane. Pack rows must precede search rows."""
    packs, buffer = [], []
    get_graph = once(lambda: deserialize(packs))
    for part in parts:
        packs += part["pack"].drop_null().to_pylist()
        buffer.append(
            part.drop_columns(["pack", "share"]).filter(part["pack"].is_null())
        )
        if (
            sum(map(len, buffer)) >= PIECE_SEARCHES
            or sum(table.nbytes for table in buffer) >= PIECE_BYTES
        ):
            rows = pa.concat_tables(buffer)
            if split_idx := np.searchsorted(
                to_numpy(rows["seed"]), rows["seed"][-1].as_py()
            ):
                buffer = [rows[split_idx:]]
                yield get_graph(), rows[:split_idx].combine_chunks()
    if rows := pa.concat_tables(buffer):
        yield get_graph(), rows.combine_chunks()


def iter_search_batches(
    rows: pa.Table, search_ids: np.ndarray, region: RegionRoads
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of complete searches in ID order, with search IDs rebased to 0 in each batch."""
    batch_size = max(BATCH_ROADS // (len(region.target) + region.size), 1)
    order = np.argsort(search_ids)
    for row_idx in np.split(
        order, np.flatnonzero(np.diff(search_ids[order] // batch_size)) + 1
    ):
        yield rows.take(row_idx), search_ids[row_idx] % batch_size


def _replicate_per_lane(packs_df: DataFrame, n_lanes: int, n_tasks: int) -> DataFrame:
    """Replicate packs per lane. Large fan-outs use two stages so that no task writes every replica of a hot region."""
    if n_lanes <= DIRECT_COPIES:
        return packs_df.selectExpr("*", "explode(sequence(0L, lanes - 1)) AS lane")
    stride = math.isqrt(n_lanes)
    first_stage_df = packs_df.selectExpr(
        "*", f"explode(sequence(0L, lanes - 1, {stride}L)) AS first"
    )
    return first_stage_df.repartition(n_tasks, "regions", "first").selectExpr(
        "* EXCEPT (first)",
        f"explode(sequence(first, least(first + {stride}, lanes) - 1)) AS lane",
    )


def _with_regions(
    rows: DataFrame, partitioner: Callable[..., Column], **prefixes: str
) -> DataFrame:
    """Add `band` and `region` for each town column, using the same prefix as its `x` and `y` columns."""
    banded_df = rows.withColumns(
        {
            f"{prefix}band": partitioner(town_col, f"{prefix}x", f"{prefix}y")
            for town_col, prefix in prefixes.items()
        }
    )
    return banded_df.selectExpr(
        "*",
        *(
            f"int({prefix}band div {BANDS}) AS {prefix}region"
            for prefix in prefixes.values()
        ),
    )
