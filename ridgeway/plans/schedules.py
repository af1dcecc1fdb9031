"""Queries on work plans."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.jobs.schedules import even_schedule, weighted_schedule
from ridgeway.operators import periods
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.tables import WORK_PLANS


def even_schedule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split each plan's date range evenly among its tasks, in whole days."""
    return even_schedule(
        spark, WORK_PLANS.path(folder), scratch_path(spark, "schedule")
    ).read("schedule")


def weighted_schedule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule each plan's phases consecutively, each lasting its specified fraction of the date range."""
    return weighted_schedule(
        spark, WORK_PLANS.path(folder), scratch_path(spark, "schedule")
    ).read("schedule")


def normalized_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule each plan's phases with their fractions normalized to sum to 1, so that no plan overruns."""
    return periods.build_weighted_schedule(
        WORK_PLANS.read(spark, folder), normalize=True
    )


def schedule_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Find plans whose weighted schedule overruns the end date, and the first late phase of each."""
    return periods.find_schedule_overruns(WORK_PLANS.read(spark, folder))


def weekly_phase_load(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the workload of all weighted schedules by calendar week."""
    return periods.aggregate_weekly_load(WORK_PLANS.read(spark, folder))
