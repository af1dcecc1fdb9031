"""Full-batch gradient descent on half the mean squared error.

The cost is quadratic, so a few sufficient statistics per group determine its gradient. The data is aggregated once,
regardless of the number of steps or learning rates, and the results match rescanning it at every step.

All coefficients start at 1. A step that increases the cost ends the run as 'diverged': its coefficients are kept, but
it does not count as an iteration. A step that changes the cost by at most the tolerance ends the run as 'converged'.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ridgeway.functions.arrow import to_matrix
from ridgeway.functions.numeric import all_finite
from ridgeway.functions.sql import array, named_exprs, literal, literals, quoted
from ridgeway.operators.moments import compute_moments

DEFAULT_RATE = 0.01
DEFAULT_TOLERANCE = 1e-4
# Cost increases up to this threshold are treated as floating-point noise, not divergence.
COST_NOISE = 1e-9

_STEP_SCHEMA = (
    StructType().add("step", "integer").add("thetas", ArrayType(DoubleType()))
)
_STEP_SCHEMA.add("cost", "double").add("status", "string")
_STEPS_PER_BATCH = 50_000


def squared_error_costs(
    points: DataFrame, x: str, y: str, thetas: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cost of `y = theta * x` for each of `thetas`, with its zero-based index as `candidate`."""
    x, y = quoted(x), quoted(y)
    costs = array(
        f"struct({theta} AS theta, avg(pow({theta} * {x} - {y}, 2)) / 2 AS cost)"
        for theta in (literal(float(value)) for value in thetas)
    )
    group_costs = (
        points.where(all_finite(x, y))
        .groupBy(*by)
        .agg(*named_exprs(n="count(*)", costs=costs))
    )
    return group_costs.selectExpr(
        *by, "n", "posexplode(costs) AS (candidate, tried)"
    ).selectExpr(*by, "candidate", "tried.theta", "n", "tried.cost")


def run_descent_through_origin(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    rates: Sequence[float] = (DEFAULT_RATE,),
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Fit `y = theta * x` once per group and `rate`.

    Every step multiplies the distance to the least-squares solution by a constant `shrink` factor, so the step
    count has a closed form and slow convergence adds no runtime. Returns `n`, `theta`, `cost`, `iterations`,
    `status` and `exact_theta`, plus the columns required by `expand_descent_steps`.
    """
    _validate_hyperparameters(rates, tolerance)
    runs = _compute_quadratic_costs(points, quoted(x), quoted(y), by).selectExpr(
        "*", f"explode(array({literals(map(float, rates))})) AS rate"
    )
    tolerance = literal(float(tolerance))
    log_decay = "2 * IF(pull < 1, log1p(-pull), ln(pull - 1))"
    runs_with_steps = runs.selectExpr(
        "*",
        "rate * curvature AS pull",
        "1 - pull AS shrink",
        "curvature / 2 * gap * gap * pull * (2 - pull) AS first_drop",
        f"first_drop < -{COST_NOISE} AS diverged",
        f"""CASE WHEN first_drop <= {tolerance} THEN 1 WHEN pull = 1 THEN 2
                 ELSE int(1 + ceil(ln({tolerance} / first_drop) / ({log_decay}))) END AS steps""",
    )
    return runs_with_steps.selectExpr(
        "* EXCEPT (pull, first_drop, diverged)",
        *_theta_and_cost_at_step("steps"),
        "IF(diverged, 0, steps) AS iterations",
        "IF(diverged, 'diverged', 'converged') AS status",
    )


def expand_descent_steps(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each run from `run_descent_through_origin` into its `theta` and `cost` at every `step`, starting at 0."""
    steps = runs.drop("theta", "cost").selectExpr(
        "*", "explode(sequence(0, steps)) AS step"
    )
    return steps.selectExpr(*keys, "step", *_theta_and_cost_at_step("step"))


def run_gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    rate: float = DEFAULT_RATE,
    tolerance: float = DEFAULT_TOLERANCE,
    standardize: bool = False,
    max_steps: int | None = None,
    trace_every: int | None = None,
) -> DataFrame:
    """Fit a linear model per group, returning `n`, `step`, the array `thetas`, `cost`, `status` and `iterations`.

    Features are unscaled by default. With `standardize`, they are scaled to zero mean and unit variance, and an
    intercept is prepended. Each group has one row with its final status ('step_limit' if `max_steps` ended the
    run). If `trace_every` is set, 'running' rows are also emitted at step 0 and every `trace_every` steps.
    """
    _validate_hyperparameters([rate], tolerance)
    n_cols = len(features) + 1
    hyperparams = (rate, tolerance, max_steps)
    moments = (
        compute_moments(df, [*features, target], by)
        .where("n > 0")
        .select(*by, "n", "means", "cov")
    )

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = enumerate(
                zip(
                    to_matrix(batch["means"]),
                    to_matrix(batch["cov"]).reshape(-1, n_cols, n_cols),
                )
            )
            output_rows = (
                (group_idx, step, thetas, cost, status)
                for group_idx, (means, cov) in groups
                for step, thetas, cost, status in _steps(
                    _second_moment_matrix(means, cov, standardize), *hyperparams
                )
                if status != "running" or (trace_every and step % trace_every == 0)
            )
            while chunk := list(itertools.islice(output_rows, _STEPS_PER_BATCH)):
                group_idx, *values = zip(*chunk)
                keys = batch.drop_columns(["means", "cov"]).take(list(group_idx))
                steps = pa.record_batch(
                    list(map(list, values)), to_arrow_schema(_STEP_SCHEMA)
                )
                yield pa.record_batch(
                    [*keys.columns, *steps.columns],
                    [*keys.schema.names, *_STEP_SCHEMA.names],
                )

    schema = StructType([*moments.drop("means", "cov").schema, *_STEP_SCHEMA])
    return moments.mapInArrow(fit_groups, schema).selectExpr(
        "*", "step - int(status = 'diverged') AS iterations"
    )


def _validate_hyperparameters(rates: Sequence[float], tolerance: float) -> None:
    if not all(0 < value < np.inf for value in [*rates, tolerance]):
        raise ValueError("the learning rate and the tolerance must be positive")


def _compute_quadratic_costs(
    points: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Compute each group's terms of cost = least_cost + curvature / 2 * (theta - exact_theta)^2.

    Also returns `gap` = 1 - exact_theta. Integers of up to 32 bits are summed exactly, to avoid catastrophic
    cancellation when the values are large and the residuals are small.
    """
    finite_points = points.where(all_finite(x, y))
    use_decimal = all(
        dtype in ("tinyint", "smallint", "int")
        for _, dtype in finite_points.selectExpr(x, y).dtypes
    )
    sum_expr = (
        "sum(CAST(bigint({}) * {} AS decimal(28, 0)))"
        if use_decimal
        else "sum(double({}) * {})"
    )
    sums = finite_points.groupBy(*by).agg(
        *named_exprs(
            n="count(*)",
            xx=sum_expr.format(x, x),
            xy=sum_expr.format(x, y),
            yy=sum_expr.format(y, y),
        )
    )
    determinant = "coalesce(try_multiply(xx, yy) - try_multiply(xy, xy), double(xx) * yy - double(xy) * xy)"
    return sums.where("n > 0").selectExpr(
        *by,
        "n",
        "double(xx) / n AS curvature",
        "try_divide(double(xy), xx) AS exact_theta",
        "IF(xx = 0, 0D, double(xx - xy) / xx) AS gap",
        f"IF(xx = 0, double(yy), greatest({determinant}, 0D) / xx) / (2 * n) AS least_cost",
    )


def _theta_and_cost_at_step(step: str) -> list[str]:
    theta_error = f"gap * pow(shrink, {step})"
    return [
        f"1 - gap * (1 - pow(shrink, {step})) AS theta",
        f"least_cost + curvature / 2 * pow({theta_error}, 2) AS cost",
    ]


def _second_moment_matrix(
    means: np.ndarray, cov: np.ndarray, standardize: bool
) -> np.ndarray:
    """Return the uncentered second moments of the design matrix, with the target as the last column."""
    if standardize:
        stddevs = np.sqrt(cov.diagonal()[:-1])
        scale = np.append(np.where(stddevs > 0, stddevs, np.inf), 1.0)
        cov = np.pad(cov / np.outer(scale, scale), (1, 0))
        means = np.array([1.0, *np.zeros_like(stddevs), means[-1]])
    return cov + np.outer(means, means)


def _steps(
    moments: np.ndarray, rate: float, tolerance: float, max_steps: int | None
) -> Iterator[tuple[int, np.ndarray, float, str]]:
    hessian = moments[:-1, :-1]
    cross_moments = moments[:-1, -1]
    thetas = np.ones(len(cross_moments))
    status = "running"
    for step in itertools.count():
        gradient = hessian @ thetas - cross_moments
        status = "step_limit" if status == "running" and step == max_steps else status
        yield step, thetas, max(
            (moments[-1, -1] + thetas @ (gradient - cross_moments)) / 2, 0.0
        ), status
        if status != "running":
            return
        # Derive the decrease from the gradient, since subtracting two large costs can show a spurious increase.
        cost_decrease = rate * gradient @ (gradient - rate / 2 * hessian @ gradient)
        thetas = thetas - rate * gradient
        if not cost_decrease > tolerance:
            status = "converged" if cost_decrease >= -COST_NOISE else "diverged"
