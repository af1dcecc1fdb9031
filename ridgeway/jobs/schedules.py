"""Jobs that build phase schedules from work plans."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.operators.periods import (
    split_into_equal_periods,
    plan_rejection_reason,
    build_weighted_schedule,
)
from ridgeway.sources.inputs import read_parquet
from ridgeway.sources.outputs import JobOutput
from ridgeway.sources.tables import WORK_PLANS


def even_schedule(spark: SparkSession, plans: str, output: str) -> JobOutput:
    """Divide every plan's date range evenly among its tasks, in whole days.

    Writes `schedule` and `quarantine`.
    """
    plans_df = read_parquet(spark, plans, WORK_PLANS)
    out = JobOutput(spark, output, "even_schedule", [plans])
    out.tables(
        schedule=lambda: split_into_equal_periods(plans_df),
        quarantine=lambda: _get_invalid_plans(plans_df, weighted=False),
    )
    return out


def weighted_schedule(
    spark: SparkSession, plans: str, output: str, normalize: bool = False
) -> JobOutput:
    """Schedule each plan's phases consecutively, allocating each phase its fraction of the date range.

    Writes `schedule` and `quarantine`.
    """
    plans_df = read_parquet(spark, plans, WORK_PLANS)
    out = JobOutput(spark, output, "weighted_schedule", [plans], normalize=normalize)
    out.tables(
        schedule=lambda: build_weighted_schedule(plans_df, normalize),
        quarantine=lambda: _get_invalid_plans(plans_df, weighted=True),
    )
    return out


def _get_invalid_plans(plans: DataFrame, weighted: bool) -> DataFrame:
    return plans.selectExpr("*", f"{plan_rejection_reason(weighted)} AS reason").where(
        "reason IS NOT NULL"
    )
