"""Local search jobs: 2-opt for tours and simulated annealing for height grids."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.functions.sql import first_match
from ridgeway.functions.text import route_text
from ridgeway.operators.combine import union_by_name
from ridgeway.operators.grids import (
    START_HEIGHT,
    MAX_HEIGHT,
    run_simulated_annealing,
    summarize_restarts,
)
from ridgeway.operators.tours import (
    optimize_two_opt,
    explode_locations,
    with_sorted_places,
    tour_length,
)
from ridgeway.runtime.parallel import repartition_scan
from ridgeway.sources.inputs import read_parquet
from ridgeway.sources.outputs import JobOutput
from ridgeway.sources.tables import HEIGHT_GRIDS, TOURS


def plan_tours(spark: SparkSession, tours: str, output: str) -> JobOutput:
    """Find a short closed tour through each set of named locations.

    Writes `tours` and `quarantine`.
    """
    tours_df = read_parquet(spark, tours, TOURS).select("tour_id", "locations")

    def optimize_tours() -> DataFrame:
        initial_df = with_sorted_places(repartition_scan(tours_df)).where(
            "size(points) > 0"
        )
        return optimize_two_opt(
            initial_df.selectExpr(
                "tour_id", "points", f"{tour_length()} AS start_length"
            )
        ).selectExpr(
            "tour_id",
            "size(points) AS n_places",
            "start_length",
            f"{route_text('points.name')} AS route",
            f"least({tour_length()}, start_length) AS final_length",
        )

    def build_quarantine() -> DataFrame:
        missing_coords_df = explode_locations(tours_df).where("x IS NULL OR y IS NULL")
        empty_tours_df = with_sorted_places(tours_df).where("size(points) = 0")
        return union_by_name(
            [
                missing_coords_df.selectExpr(
                    "tour_id", "place", "'missing_coordinates' AS reason"
                ),
                empty_tours_df.selectExpr("tour_id", "'no_places' AS reason"),
            ]
        )

    out = JobOutput(spark, output, "plan_tours", [tours])
    out.tables(tours=optimize_tours, quarantine=build_quarantine)
    return out


def search_peaks(
    spark: SparkSession,
    grids: str,
    output: str,
    walkers: int = 100,
    steps: int = 100,
    seed: int = 0,
) -> JobOutput:
    """Search each height grid for peaks using simulated annealing from its start cell.

    Writes `walks` (the final cell of each walk), `outcomes` (the heights reached per grid) and `quarantine`.
    """
    grids_df = read_parquet(spark, grids, HEIGHT_GRIDS)
    reason = first_match(
        {
            "no_cells": f"{MAX_HEIGHT} IS NULL",
            "missing_start": "start_i IS NULL OR start_j IS NULL",
        },
        otherwise="start_is_no_cell",
    )
    rejected_df = grids_df.where(f"{START_HEIGHT} IS NULL").selectExpr(
        "* EXCEPT (heights)", f"{reason} AS reason"
    )
    out = JobOutput(
        spark, output, "search_peaks", [grids], walkers=walkers, steps=steps, seed=seed
    )
    walks_df, _ = out.tables(
        walks=lambda: run_simulated_annealing(
            repartition_scan(grids_df), walkers=walkers, steps=steps, seed=seed
        ),
        quarantine=lambda: rejected_df,
    )
    heights_df = grids_df.selectExpr(
        "grid_id", f"{START_HEIGHT} AS start_height", f"{MAX_HEIGHT} AS top_height"
    )
    outcomes_df = summarize_restarts(walks_df, "height", ["grid_id"]).join(
        heights_df, "grid_id"
    )
    columns = (
        "grid_id",
        "start_height",
        "runs AS walks",
        "outcomes",
        "best AS best_height",
        "top_height",
    )
    out.table("outcomes", lambda: outcomes_df.selectExpr(*columns))
    return out
