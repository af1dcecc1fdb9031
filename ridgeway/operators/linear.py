"""Single-pass ordinary least squares (OLS) with inference, for one model or one per group.

The data is aggregated to a covariance matrix per group, and each model is solved from it in Spark SQL.
For many or nearly collinear predictors, see `ridgeway.operators.qr`.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrays import diagonal, dot, sweep, total
from ridgeway.functions.distributions import (
    f_tail,
    apply_to_columns,
    p_value,
    t_critical,
    t_two_sided,
)
from ridgeway.functions.numeric import evenly_spaced
from ridgeway.functions.sql import array, pushdown_barrier, literal, literals, quoted
from ridgeway.operators.moments import compute_moments
from ridgeway.operators.preparation import INTERCEPT
from ridgeway.runtime.scratch import checkpoint

# A column is treated as collinear with others if they explain more than this fraction of its variance.
MAX_EXPLAINED = 0.999999
# Minimum determinant of the correlation matrix (predictors and target) required to compare feature subsets.
MIN_DETERMINANT = 1e-6

# SQL for the Pearson correlation of predictor and target, in a model with one predictor.
CORRELATION = "signum(slopes[0]) * sqrt(r2)"
# The target is the last column of the covariance matrix.
_TARGET_VARIANCE = "element_at(cov, -1)"


@dataclass(frozen=True)
class LinearModels:
    """Fitted linear models. `table` has one row per group, containing its moments and:

    - `intercept`, `slopes`: a least-squares solution; a redundant predictor gets slope 0;
    - `rss`, `r2`: the residual sum of squares and R-squared (null for a constant target);
    - `inverse`: the inverse covariance matrix of the predictors, in row-major order;
    - `is_unique`: the solution is unique;
    - `is_sound`: the solution is unique, there is at least one residual degree of freedom, the target is not
      constant, and the predictors are not collinear;
    - `has_errors`: the residuals are large enough to be distinguished from numerical noise;
    - `is_testable`: both `is_sound` and `has_errors` are true.
    """

    table: DataFrame
    features: Sequence[str]
    target: str
    by: Sequence[str] = ()

    def where(self, condition: str) -> "LinearModels":
        return replace(self, table=self.table.where(condition))

    def stored(self) -> "LinearModels":
        """Checkpoint the models eagerly so they are computed only once."""
        return replace(self, table=checkpoint(self.table))

    def coefficients(self) -> DataFrame:
        """Return `term` and `estimate` rows per group, the format used to store models for scoring."""
        terms = f"arrays_zip({self._terms}, concat(array(intercept), slopes))"
        return self.table.selectExpr(*self.by, f"inline({terms}) AS (term, estimate)")

    def coefficient_columns(self, condition: str = "true") -> list[str]:
        """Return SQL for `intercept` and each `coef_<feature>`, null for models that fail `condition`."""
        exprs = {
            INTERCEPT: "intercept",
            **{f"coef_{f}": f"slopes[{i}]" for i, f in enumerate(self.features)},
        }
        return [
            f"IF({condition}, {expr}, NULL) AS {quoted(name)}"
            for name, expr in exprs.items()
        ]

    def coefficient_tests(self, confidence: float = 0.95) -> DataFrame:
        """Return the classical standard error, two-sided t-test and confidence interval for each term."""
        p = len(self.features)
        leverage = total(
            f"transform(inverse, (v, at) -> v * means[int(at div {p})] * means[at % {p}])"
        )
        variance_factors = array(
            [f"1 + {leverage}", *(diagonal("inverse", p, i) for i in range(p))]
        )
        terms = f"arrays_zip({self._terms}, concat(array(intercept), slopes), {variance_factors})"
        per_term = self.table.selectExpr(
            *self.by,
            "n",
            "rss",
            f"{self._df_resid} AS df",
            f"inline({terms}) AS (term, estimate, factor)",
        )
        test_stats = per_term.selectExpr(
            "*",
            "sqrt(rss / df * factor / n) AS std_error",
            "try_divide(estimate, std_error) AS t_value",
        ).withColumns(
            {
                "p_value": p_value(t_two_sided, "t_value", "df"),
                "critical": apply_to_columns(t_critical, literal(confidence), "df"),
            }
        )
        return test_stats.selectExpr(
            *self.by,
            *("term", "estimate", "std_error", "t_value", "p_value"),
            "estimate - critical * std_error AS ci_low",
            "estimate + critical * std_error AS ci_high",
        )

    def fit_statistics(self) -> DataFrame:
        """Return each model's goodness of fit, F-test, information criteria and design matrix condition number."""
        p = len(self.features)
        fit_stats = self.table.selectExpr(
            "*",
            f"{self._df_resid} AS df_resid",
            f"try_divide(r2 * {_TARGET_VARIANCE} * n / {p}, rss / df_resid) AS f_value",
            f"{_log_likelihood('try_divide(rss, n)')} AS log_likelihood",
        ).withColumns(
            {
                "f_p_value": p_value(f_tail, "f_value", str(p), "df_resid"),
                "condition_number": _condition_number(p),
            }
        )
        return fit_stats.selectExpr(
            *self.by,
            *("n", "df_resid", "r2"),
            "1 - (1 - r2) * (n - 1) / df_resid AS adj_r2",
            *("f_value", "f_p_value", "log_likelihood"),
            f"{2 * (p + 1)} - 2 * log_likelihood AS aic",
            f"{p + 1} * ln(n) - 2 * log_likelihood AS bic",
            "condition_number",
        )

    def prediction_grid(
        self, index_cols: Sequence[str], n_points: int = 100
    ) -> DataFrame:
        """Compute `predicted` for each model at evenly spaced values over each feature's range.

        `index_cols` names one index column per feature. Existing model columns are preserved.
        """
        grid = self.table
        for i, (index_col, feature) in enumerate(
            zip(index_cols, self.features, strict=True)
        ):
            value = evenly_spaced(f"lows[{i}]", f"highs[{i}]", index_col, n_points)
            grid = grid.selectExpr(
                "*", f"explode(sequence(0, {n_points - 1})) AS {index_col}"
            )
            grid = grid.selectExpr("*", f"{value} AS {quoted(feature)}")
        terms = (
            f"slopes[{i}] * {quoted(feature)}"
            for i, feature in enumerate(self.features)
        )
        return grid.selectExpr("*", f"intercept + {' + '.join(terms)} AS predicted")

    @property
    def _terms(self) -> str:
        return f"array({literals([INTERCEPT, *self.features])})"

    @property
    def _df_resid(self) -> str:
        n_terms = len(self.features) + 1
        return f"IF(n > {n_terms}, n - {n_terms}, NULL)"


def fit_linear(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    **extra_aggs: str,
) -> LinearModels:
    """Regress `target` on `features` with an intercept, using rows where all of these columns are finite."""
    return fit_from_moments(
        compute_moments(rows, [*features, target], by, **extra_aggs),
        features,
        target,
        by,
    )


def fit_from_moments(
    moments: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> LinearModels:
    """Fit models from the output of `compute_moments` for the features followed by the target."""
    p, n_cols = len(features), len(features) + 1
    sweep_expr = sweep("cov", n_cols, pivots=f"sequence(0, {p - 1})")
    target_row_start = p * n_cols + 1
    inverse = array(
        f"-swept[{row * n_cols + column}]" for row in range(p) for column in range(p)
    )
    solutions = moments.selectExpr(
        "*", pushdown_barrier(f"{sweep_expr} AS swept")
    ).selectExpr(
        "* EXCEPT (swept)",
        f"slice(swept, {target_row_start}, {p}) AS slopes",
        f"{inverse} AS inverse",
        "n * greatest(element_at(swept, -1), 0D) AS rss",
    )

    slopes_dot_means = dot("slopes", f"slice(means, 1, {p})")
    explained_variance = dot("slopes", f"slice(cov, {target_row_start}, {p})")
    # Variance inflation factors: 1 / (1 - R-squared against the other predictors); 0 for a redundant predictor.
    vifs = array(
        f"{diagonal('inverse', p, i)} * {diagonal('cov', n_cols, i)}" for i in range(p)
    )
    are_independent = (
        f"IF(is_unique, 1 - 1 / array_max({vifs}) <= {MAX_EXPLAINED}, false)"
    )
    table = solutions.selectExpr(
        "*",
        f"means[{p}] - {slopes_dot_means} AS intercept",
        f"IF({_TARGET_VARIANCE} > 0, greatest(0D, least(1D, {explained_variance} / {_TARGET_VARIANCE})), NULL) AS r2",
        f"array_min({vifs}) > 0 AS is_unique",
        f"{are_independent} AND n > {n_cols} AND {_TARGET_VARIANCE} > 0 AS is_sound",
        f"coalesce(r2 <= {MAX_EXPLAINED}, false) AS has_errors",
        "is_sound AND has_errors AS is_testable",
    )
    return LinearModels(table, tuple(features), target, tuple(by))


def compare_feature_subsets(
    rows: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit every non-empty subset of a small feature set on the same rows, and flag the one with the lowest BIC.

    All subsets are fitted from one covariance matrix. Groups with too few rows or nearly collinear columns
    are excluded. Ties are broken by fewest features, then by subset name.
    """
    n_cols = len(features) + 1
    eligible_groups = compute_moments(rows, [*features, target], by).where(
        f"n > {n_cols} AND {_correlation_determinant(n_cols)} >= {MIN_DETERMINANT}"
    )
    candidates = [
        indexes
        for size in range(1, n_cols)
        for indexes in combinations(range(n_cols - 1), size)
    ]
    indexes_by_name = {
        "+".join(features[i] for i in indexes): indexes for indexes in candidates
    }
    subsets = array(
        f"({literal(name)} AS name, array({literals(indexes)}) AS pivots)"
        for name, indexes in indexes_by_name.items()
    )
    error_variance = f"element_at({sweep('cov', n_cols, 'subset.pivots')}, -1)"
    fit = f"(subset.name AS subset, size(subset.pivots) + 1 AS terms, {error_variance} AS variance)"
    bic = f"fit.terms * ln(n) - 2 * {_log_likelihood('fit.variance')}"
    scored = f"({bic} AS bic, fit.terms AS terms, fit.subset AS subset, 1 - fit.variance / {_TARGET_VARIANCE} AS r2)"
    ranked = (
        f"sort_array(transform(transform({subsets}, subset -> {fit}), fit -> {scored}))"
    )
    return eligible_groups.selectExpr(
        *by, "n", f"posexplode({ranked}) AS (rank, fit)"
    ).selectExpr(*by, "fit.subset", "n", "fit.r2", "fit.bic", "rank = 0 AS is_best")


def _correlation_determinant(n_cols: int) -> str:
    """Return SQL for the determinant of the correlation matrix, which is null if any column is constant.

    Computed as the product of each column's fraction of variance unexplained by the preceding columns.
    """
    matrices = [
        "cov",
        *(
            sweep("cov", n_cols, f"sequence(0, {last_pivot})")
            for last_pivot in range(n_cols - 1)
        ),
    ]
    return " * ".join(
        f"try_divide({diagonal(matrix, n_cols, k)}, {diagonal('cov', n_cols, k)})"
        for k, matrix in enumerate(matrices)
    )


def _log_likelihood(error_variance: str) -> str:
    return f"(-n / 2 * (ln(2 * pi() * {error_variance}) + 1))"


def _condition_number(p: int) -> Column:
    """Compute the 2-norm condition number of the unscaled design matrix from a square root of its Gram matrix."""

    @F.pandas_udf("double")
    def compute_condition_number(
        means: pd.Series, cov: pd.Series, is_valid: pd.Series
    ) -> pd.Series:
        result = pd.Series(np.nan, is_valid.index)
        if is_valid.any():
            covariances = np.stack(cov[is_valid]).reshape(-1, p + 1, p + 1)[:, :p, :p]
            gram_root = np.zeros((len(covariances), p + 1, p + 1))
            gram_root[:, 0, 0] = 1
            gram_root[:, 0, 1:] = np.stack(means[is_valid])[:, :p]
            gram_root[:, 1:, 1:] = np.linalg.cholesky(covariances, upper=True)
            result[is_valid] = np.linalg.cond(gram_root)
        return result

    return compute_condition_number(
        "means", "cov", F.expr("is_unique AND array_max(cov) < double('inf')")
    )
