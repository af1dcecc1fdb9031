"""Score rows using the stored coefficients of a linear or logistic regression model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgeway.functions.numeric import classify, all_finite, finite_or_null, sigmoid
from ridgeway.functions.sql import named_exprs, literal, quoted
from ridgeway.operators.combine import join_per_group
from ridgeway.operators.preparation import INTERCEPT


def predict_linear(
    df: DataFrame,
    coefficients: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    name: str = "predicted",
) -> DataFrame:
    """Add the linear prediction as column `name`; null if the row's group has no model or a feature is not finite.

    `coefficients` has one row per group and `term`, with its `estimate`. The intercept is optional.
    """
    weight_exprs = {
        f"_weight{i}": f"max(IF(term = {literal(term)}, estimate, NULL))"
        for i, term in enumerate([INTERCEPT, *features])
    }
    weights = coefficients.groupBy(*by).agg(*named_exprs(**weight_exprs))
    dot_product = " + ".join(
        f"_weight{i} * {quoted(feature)}" for i, feature in enumerate(features, 1)
    )
    prediction = f"IF({all_finite(*map(quoted, features))}, coalesce(_weight0, 0D) + {dot_product}, NULL)"
    return join_per_group(df, weights, by).selectExpr(
        *map(quoted, df.columns), f"{prediction} AS {name}"
    )


def with_residuals(scored: DataFrame, target: str) -> DataFrame:
    """Add `residual` as `target` minus `predicted`; null unless both are finite."""
    return scored.selectExpr(
        "*", f"{finite_or_null(f'({quoted(target)} - predicted)')} AS residual"
    )


def predict_class(
    df: DataFrame,
    coefficients: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add a logistic model's `probability` of class 1, and the `predicted` class."""
    return (
        predict_linear(df, coefficients, features, by, name="_log_odds")
        .selectExpr("* EXCEPT (_log_odds)", f"{sigmoid('_log_odds')} AS probability")
        .selectExpr("*", f"{classify('probability', threshold)} AS predicted")
    )
