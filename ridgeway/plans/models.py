"""Linear models on embeddings, and a summary report of all sales and survival models."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets import advertising, passengers
from ridgeway.functions.sql import literal
from ridgeway.operators.combine import union_by_name
from ridgeway.operators.qr import fit_one_versus_rest
from ridgeway.operators.reports import (
    summarize_linear_models,
    summarize_logistic_models,
)
from ridgeway.operators.residuals import residual_statistics, compute_residuals
from ridgeway.runtime.parallel import run_concurrently
from ridgeway.runtime.scratch import checkpoint
from ridgeway.sources.tables import AD_RESULTS, EMBEDDINGS, PASSENGERS

EMBEDDING_SIZE = 64


def ols_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a one-vs-rest linear model per label on the 64-dimensional embeddings."""
    return fit_one_versus_rest(
        EMBEDDINGS.read(spark, folder), "embedding", "label", EMBEDDING_SIZE
    )


def model_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build a text summary with warnings for each sales and survival model: overall, per brand and per line."""
    ad_results_df = AD_RESULTS.read(spark, folder)
    passengers_df = PASSENGERS.read(spark, folder)

    def summarize_sales(*group_cols: str) -> DataFrame:
        models = advertising.fit_sales_model(ad_results_df, *group_cols).stored()
        residuals_df = compute_residuals(ad_results_df, models.where("is_testable"))
        return summarize_linear_models(
            models,
            residual_statistics(
                residuals_df, advertising.TIME_ORDER_COLUMNS, group_cols
            ),
        )

    def build_section(
        summaries_df: DataFrame, model: str, scope: str, group_id_expr: str = "NULL"
    ) -> DataFrame:
        label_exprs = (
            f"{literal(model)} AS model",
            f"{literal(scope)} AS scope",
            f"bigint({group_id_expr}) AS group_id",
        )
        return checkpoint(
            summaries_df.selectExpr(*label_exprs, "n", "status", "notes", "summary")
        )

    return union_by_name(
        run_concurrently(
            spark,
            lambda: build_section(summarize_sales(), "sales", "overall"),
            lambda: build_section(
                summarize_sales("brand_id"), "sales", "brand", "brand_id"
            ),
            lambda: build_section(
                summarize_logistic_models(passengers.fit_survival_model(passengers_df)),
                "survival",
                "overall",
            ),
            lambda: build_section(
                summarize_logistic_models(
                    passengers.fit_survival_models_by_line(passengers_df)
                ),
                "survival",
                "line",
                "line_id",
            ),
        )
    )
