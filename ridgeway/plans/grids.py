"""Queries on height grids."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.jobs.local_search import search_peaks
from ridgeway.operators import grids
from ridgeway.runtime.parallel import repartition_scan
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.tables import HEIGHT_GRIDS


def grid_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each grid into one row per cell."""
    return grids.to_cells(HEIGHT_GRIDS.read(spark, folder))


def grid_local_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each grid's local maxima and flag those that are also global maxima."""
    return grids.find_local_peaks(HEIGHT_GRIDS.read(spark, folder))


def grid_basins(spark: SparkSession, folder: str) -> DataFrame:
    """Find each peak's basin of attraction, showing how sensitive hill climbing is to its starting cell."""
    return grids.find_basins(HEIGHT_GRIDS.read(spark, folder))


def grid_walkers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final cells of 100 simulated annealing runs per grid, allowing diagonal moves."""
    return grids.run_simulated_annealing(
        repartition_scan(HEIGHT_GRIDS.read(spark, folder)), grids.EIGHT_NEIGHBOURS
    )


def peak_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heights reached by 100 simulated annealing runs per grid, identifying the best."""
    return search_peaks(
        spark, HEIGHT_GRIDS.path(folder), scratch_path(spark, "peaks")
    ).read("outcomes")
