"""Queries on advertising results. Resent rows are not deduplicated unless a query says otherwise."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets.advertising import (
    CHANNELS,
    FEATURES,
    TARGET,
    TIME_ORDER_COLUMNS,
    fit_sales_model,
)
from ridgeway.functions.sql import named_exprs, literals
from ridgeway.jobs.descent import multi_descent
from ridgeway.jobs.regression import multiple_regression, score_sales
from ridgeway.operators import moments
from ridgeway.operators.combine import join_per_group
from ridgeway.operators.descent import run_gradient_descent
from ridgeway.operators.linear import compare_feature_subsets, fit_linear
from ridgeway.operators.preparation import (
    INTERCEPT,
    add_intercept,
    drop_incomplete,
    select_features,
)
from ridgeway.operators.residuals import (
    MIN_OMNIBUS_ROWS,
    residual_quantiles,
    residual_statistics,
    compute_residuals,
)
from ridgeway.operators.scoring import predict_linear
from ridgeway.operators.splits import approximate_split, exact_split
from ridgeway.runtime.scratch import scratch_path, write_snapshot
from ridgeway.sources.inputs import Input
from ridgeway.sources.tables import AD_RESULTS
from ridgeway.streaming.models import BrandModels

ERROR_BAND_PERCENTS = (5, 25, 50, 75, 95)

_THETA_PER_TERM = f"inline(arrays_zip(array({literals([INTERCEPT, *CHANNELS])}), thetas)) AS (term, theta)"


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum finite value of each spend and sales column per brand."""
    return moments.column_ranges(
        AD_RESULTS.read(spark, folder), [*CHANNELS, TARGET], ["brand_id"]
    )


def pearson_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the spend and sales columns per brand."""
    return moments.compute_correlations(
        AD_RESULTS.read(spark, folder), [*CHANNELS, TARGET], ["brand_id"]
    )


def sales_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales design matrix for external tools: distinct complete rows with an intercept and split label."""
    return approximate_split(
        add_intercept(_read_complete_results(spark, folder), ["result_id"]), "result_id"
    )


def multiple_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regress sales on TV and radio spend across all brands and evaluate the fit on a 100 x 100 grid."""
    source = Input(AD_RESULTS.path(folder))
    return multiple_regression(spark, source, scratch_path(spark, "plane")).read(
        "fitted_plane"
    )


def ols_multiple(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an OLS sales model per brand. Brands without a valid fit get status 'no_fit'."""
    models = fit_sales_model(AD_RESULTS.read(spark, folder), "brand_id")
    return models.table.selectExpr(
        *("brand_id", "n", "IF(is_sound, 'ok', 'no_fit') AS status"),
        *models.coefficient_columns("is_sound"),
        "IF(is_sound, r2, NULL) AS r2",
    )


def ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard error, t-test and 95% confidence interval for each term of each brand's sales model."""
    return (
        fit_sales_model(AD_RESULTS.read(spark, folder), "brand_id")
        .where("is_testable")
        .coefficient_tests()
    )


def ols_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goodness of fit, F-test, information criteria and condition number of each brand's sales model."""
    return (
        fit_sales_model(AD_RESULTS.read(spark, folder), "brand_id")
        .where("is_testable")
        .fit_statistics()
    )


def ols_residual_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Test the residuals of the pooled sales model for normality and autocorrelation."""
    results = AD_RESULTS.read(spark, folder)
    model = (
        fit_sales_model(results)
        .where(f"n >= {MIN_OMNIBUS_ROWS} AND has_errors")
        .stored()
    )
    return residual_statistics(compute_residuals(results, model), TIME_ORDER_COLUMNS)


def residual_stats_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Test the residuals of each brand's sales model for normality and autocorrelation."""
    results = AD_RESULTS.read(spark, folder)
    models = fit_sales_model(results, "brand_id").where("is_testable").stored()
    return residual_statistics(
        compute_residuals(results, models), TIME_ORDER_COLUMNS, models.by
    )


def approx_residual_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the pooled sales model's residuals per brand."""
    results = AD_RESULTS.read(spark, folder)
    model = fit_sales_model(results).where("is_sound").stored()
    return residual_quantiles(
        compute_residuals(results, model), ERROR_BAND_PERCENTS, ["brand_id"]
    )


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct result with its brand's stored model."""
    source = Input(AD_RESULTS.path(folder))
    return score_sales(spark, source, scratch_path(spark, "sales")).read("predictions")


def prediction_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Regress sales on TV spend per brand and predict sales at 100 spend levels."""
    models = fit_linear(
        AD_RESULTS.read(spark, folder), ["tv"], TARGET, ["brand_id"]
    ).where("is_unique")
    return models.prediction_grid(["point"]).select(
        "brand_id", "point", "tv", "predicted"
    )


def ols_channel_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales models on each subset of channels per brand, flagging the best by BIC."""
    subsets = compare_feature_subsets(
        AD_RESULTS.read(spark, folder), CHANNELS, TARGET, ["brand_id"]
    )
    return subsets.withColumnRenamed("subset", "channels")


def ols_holdout_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train the sales model on 70% of the distinct results and return predictions and cost for both splits."""
    results = write_snapshot(_read_complete_results(spark, folder)).rows
    split_results = exact_split(results, "result_id").label(results)
    model = (
        fit_sales_model(split_results.where("side = 'train'"))
        .where("is_unique")
        .stored()
    )
    scored = predict_linear(split_results, model.coefficients(), FEATURES)
    cost_template = (
        f"avg(pow(predicted - {TARGET}, 2)) FILTER (WHERE side = '{{}}') / 2"
    )
    costs = scored.agg(
        *named_exprs(
            train_cost=cost_template.format("train"),
            test_cost=cost_template.format("test"),
        )
    )
    return join_per_group(scored, costs, by=()).selectExpr(
        "result_id",
        TARGET,
        "side",
        "predicted",
        "IF(side = 'test', test_cost, train_cost) AS side_cost",
    )


def gradient_descent_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a pooled sales model on all three standardised channels using batch gradient descent."""
    model = run_gradient_descent(
        AD_RESULTS.read(spark, folder), CHANNELS, TARGET, standardize=True
    )
    return model.selectExpr(_THETA_PER_TERM, "iterations", "cost", "n")


def gradient_descent_multi_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost and coefficients of `gradient_descent_multi` at every tenth step and the final step."""
    trace = run_gradient_descent(
        AD_RESULTS.read(spark, folder),
        CHANNELS,
        TARGET,
        standardize=True,
        trace_every=10,
    )
    return trace.selectExpr("step", _THETA_PER_TERM, "cost", "status")


def multi_descent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each brand's sales on unscaled spend in the three channels using gradient descent."""
    source = Input(AD_RESULTS.path(folder))
    output = scratch_path(spark, "descent")
    job = multi_descent(
        spark,
        source,
        output,
        "units_sold",
        ["tv", "radio", "newspaper"],
        ["brand_id"],
        rate=0.00003,
    )
    return job.read("models")


def stream_brand_models(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all results with deduplication and return each brand's final sales model."""
    job = BrandModels(spark, scratch_path(spark, "brand-models"))
    job.catch_up(AD_RESULTS.path(folder))
    return job.read(job.MODELS).select(
        "brand_id", "n", "last_booked_at", "intercept", "coef_tv", "coef_radio"
    )


def _read_complete_results(spark: SparkSession, folder: str) -> DataFrame:
    selected = select_features(
        AD_RESULTS.read(spark, folder), FEATURES, TARGET, ["result_id"]
    )
    return drop_incomplete(selected).distinct()
