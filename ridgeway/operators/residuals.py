"""Residual diagnostics for fitted linear models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgeway.functions.distributions import MIN_P_VALUE
from ridgeway.functions.numeric import all_finite
from ridgeway.functions.sql import named_exprs, literals, quoted
from ridgeway.operators.combine import join_per_group
from ridgeway.operators.linear import LinearModels
from ridgeway.operators.ordering import assign_range_slices
from ridgeway.operators.scoring import predict_linear, with_residuals

# Minimum sample size for the omnibus test's normal approximation.
MIN_OMNIBUS_ROWS = 8
# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY per group.
QUANTILE_ACCURACY = 1000

# Transform skewness (D'Agostino) and kurtosis (Anscombe and Glynn) to z-scores.
_NORMAL_SCORES = (
    f"IF(n >= {MIN_OMNIBUS_ROWS}, double(n), NULL) AS m",
    "skew * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS scaled_skew",
    "3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3) / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) AS beta",
    "sqrt(2 * (beta - 1)) - 1 AS w2",
    "asinh(abs(scaled_skew) * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2) AS z_skew",
    "24 * m * (m - 2) * (m - 3) / ((m + 1) * (m + 1) * (m + 3) * (m + 5)) AS kurtosis_variance",
    "(kurtosis - 3 * (m - 1) / (m + 1)) / sqrt(kurtosis_variance) AS scaled_kurtosis",
    """6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
       * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS lean""",
    "6 + 8 / lean * (2 / lean + sqrt(1 + 4 / (lean * lean))) AS shape",
    "cbrt(try_divide(1 - 2 / shape, 1 + scaled_kurtosis * sqrt(2 / (shape - 4)))) AS cube_root",
    "(1 - 2 / (9 * shape) - cube_root) / sqrt(2 / (9 * shape)) AS z_kurtosis",
)


def compute_residuals(df: DataFrame, models: LinearModels) -> DataFrame:
    """Return the rows that the models were fitted on, with `predicted` and `residual` added."""
    training_df = df.where(all_finite(*map(quoted, [*models.features, models.target])))
    predictions = predict_linear(
        training_df, models.coefficients(), models.features, models.by
    )
    return with_residuals(predictions, models.target).where("predicted IS NOT NULL")


def residual_statistics(
    residuals: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Normality tests of `residual`, and its Durbin-Watson statistic along `order`.

    Rows that agree in `order` must be copies. They add nothing to the sum of squared differences, and count in
    full everywhere else.
    """
    ordered = assign_range_slices(
        residuals.select(*by, *order_by, "residual"), order_by, by
    )
    moments = ordered.rows.groupBy(*by).agg(
        *named_exprs(
            n="count(*)",
            skew="skewness(residual)",
            kurtosis="kurtosis(residual) + 3",
            rss="sum(residual * residual)",
        )
    )
    test_stats = (
        join_per_group(moments.where("n > 0"), ordered.squared_steps("residual"), by)
        .selectExpr("*", *_NORMAL_SCORES)
        .selectExpr(
            "*",
            "n / 6 * (skew * skew + pow(kurtosis - 3, 2) / 4) AS jarque_bera",
            "z_skew * z_skew + z_kurtosis * z_kurtosis AS omnibus",
        )
    )
    return test_stats.selectExpr(
        *by,
        *("n", "skew", "kurtosis", "jarque_bera"),
        f"{_chi2_sf_two_df('jarque_bera')} AS jb_p_value",
        "omnibus",
        f"{_chi2_sf_two_df('omnibus')} AS omnibus_p_value",
        "try_divide(squared_steps, rss) AS durbin_watson",
    )


def residual_quantiles(
    residuals: DataFrame, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate percentiles of `residual` using sketches that support map-side aggregation."""
    probabilities = literals(percent / 100 for percent in percents)
    quantiles = residuals.groupBy(*by).agg(
        *named_exprs(
            n="count(*)",
            quantiles=f"percentile_approx(residual, array({probabilities}), {QUANTILE_ACCURACY})",
        )
    )
    inline_expr = f"inline(arrays_zip(array({literals(percents)}), quantiles)) AS (percent, residual)"
    return quantiles.selectExpr(*by, "n", inline_expr).select(
        *by, "percent", "n", "residual"
    )


def _chi2_sf_two_df(statistic: str) -> str:
    """Return SQL for the chi-squared survival function (upper tail) with two degrees of freedom."""
    p_value = f"exp(-{statistic} / 2)"
    return f"IF({p_value} < {MIN_P_VALUE}, 0D, {p_value})"
