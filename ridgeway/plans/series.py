"""Queries that fit y = theta * x to every x-y series."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.jobs.descent import gradient_descent
from ridgeway.operators.descent import (
    run_descent_through_origin,
    expand_descent_steps,
    squared_error_costs,
)
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.inputs import Input
from ridgeway.sources.tables import XY_POINTS

CANDIDATE_THETAS = tuple(-5 + candidate / 2 for candidate in range(21))
SWEEP_LEARNING_RATES = (0.001, 0.003, 0.01, 0.03)


def squared_error_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the squared-error cost curve of each series for theta from -5 to 5."""
    return squared_error_costs(
        XY_POINTS.read(spark, folder), "x", "y", CANDIDATE_THETAS, ["series_id"]
    )


def gradient_descent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run batch gradient descent on each series and return the final model and convergence status."""
    source = Input(XY_POINTS.path(folder))
    return gradient_descent(spark, source, scratch_path(spark, "descent")).read(
        "models"
    )


def gradient_descent_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return theta and cost at every gradient descent step for each series."""
    runs_df = run_descent_through_origin(
        XY_POINTS.read(spark, folder), "x", "y", ["series_id"]
    )
    return expand_descent_steps(runs_df, ["series_id"])


def learning_rate_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare gradient descent at four learning rates with the exact least-squares solution for each series."""
    runs_df = run_descent_through_origin(
        XY_POINTS.read(spark, folder), "x", "y", ["series_id"], SWEEP_LEARNING_RATES
    )
    rate_expr = "int(rint(1000 * rate)) AS rate_thousandths"
    return runs_df.selectExpr(
        "series_id", rate_expr, "theta", "cost", "iterations", "status", "exact_theta"
    )
