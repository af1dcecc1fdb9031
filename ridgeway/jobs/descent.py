"""Jobs that fit one no-intercept model per group using batch gradient descent."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from ridgeway.functions.sql import first_match, literals, quoted
from ridgeway.operators.descent import (
    DEFAULT_RATE,
    DEFAULT_TOLERANCE,
    run_gradient_descent,
    run_descent_through_origin,
    expand_descent_steps,
)
from ridgeway.operators.preparation import incomplete_conditions
from ridgeway.operators.reports import summarize_descent_runs
from ridgeway.runtime.parallel import once
from ridgeway.runtime.scratch import checkpoint
from ridgeway.sources.inference import read_any, require_columns
from ridgeway.sources.inputs import Input, read_input, split_valid_and_rejected
from ridgeway.sources.outputs import JobOutput
from ridgeway.sources.tables import XY_POINTS

_MODEL_COLUMNS = ("series_id", "n", "theta", "cost", "iterations", "status")
_DIVERGED_COLUMNS = ("series_id", "n", "rate", "2 / curvature AS rate_limit")


def gradient_descent(
    spark: SparkSession,
    source: Input,
    output: str,
    rate: float = DEFAULT_RATE,
    tolerance: float = DEFAULT_TOLERANCE,
) -> JobOutput:
    """Fit y = theta * x to every series by batch gradient descent.

    Input without a `series_id` is treated as a single series. Writes `models`, `steps` (theta and cost per
    iteration), `diverged` (with the learning rate below which descent would have converged) and `quarantine`.
    """
    raw_df = read_input(spark, source, replace(XY_POINTS, optional=("series_id",)))
    valid_df, rejected_df = split_valid_and_rejected(
        raw_df, first_match(incomplete_conditions(raw_df, ["x", "y"]))
    )
    runs_df = run_descent_through_origin(
        valid_df, "x", "y", ["series_id"], [rate], tolerance
    )
    get_runs = once(lambda: checkpoint(runs_df))
    out = JobOutput(
        spark,
        output,
        "gradient_descent",
        [source.path],
        source=source,
        rate=rate,
        tolerance=tolerance,
    )
    out.tables(
        models=lambda: get_runs().select(*_MODEL_COLUMNS),
        steps=lambda: expand_descent_steps(get_runs(), ["series_id"]),
        diverged=lambda: get_runs()
        .where("status = 'diverged'")
        .selectExpr(*_DIVERGED_COLUMNS),
        quarantine=lambda: rejected_df,
    )
    return out


def multi_descent(
    spark: SparkSession,
    source: Input,
    output: str,
    target: str,
    predictors: Sequence[str],
    group: Sequence[str] = (),
    rate: float = DEFAULT_RATE,
    tolerance: float = DEFAULT_TOLERANCE,
) -> JobOutput:
    """Regress a target on any number of predictors by batch gradient descent, without feature scaling or an intercept.

    Writes `steps` (all thetas and the cost per iteration), `models` (one row per group and term), human-readable
    `reports` and `quarantine`.
    """
    raw_df = read_any(spark, source)
    group_cols = [quoted(name) for name in group]
    require_columns(raw_df, group, numeric=[*predictors, target])
    valid_df, rejected_df = split_valid_and_rejected(
        raw_df, first_match(incomplete_conditions(raw_df, [*predictors, target]))
    )
    history_df = run_gradient_descent(
        valid_df, predictors, target, group_cols, rate, tolerance, trace_every=1
    )
    params = {
        "target": target,
        "predictors": predictors,
        "group": group,
        "rate": rate,
        "tolerance": tolerance,
    }
    out = JobOutput(
        spark, output, "multi_descent", [source.path], source=source, **params
    )
    steps_df, _ = out.tables(steps=lambda: history_df, quarantine=lambda: rejected_df)
    final_steps_df = steps_df.where("status != 'running'")
    terms_expr = (
        f"inline(arrays_zip(array({literals(predictors)}), thetas)) AS (term, theta)"
    )
    out.tables(
        models=lambda: final_steps_df.selectExpr(
            *group_cols, terms_expr, "n", "cost", "iterations", "status"
        ),
        reports=lambda: summarize_descent_runs(
            final_steps_df, predictors, target, group_cols
        ),
    )
    return out
