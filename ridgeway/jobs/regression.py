"""Jobs that fit, summarise and apply least-squares models."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets import advertising, economy
from ridgeway.functions.sql import first_match
from ridgeway.operators.linear import CORRELATION, LinearModels
from ridgeway.operators.preparation import incomplete_conditions
from ridgeway.operators.reports import summarize_linear_models
from ridgeway.operators.residuals import residual_statistics, compute_residuals
from ridgeway.operators.scoring import predict_linear, with_residuals
from ridgeway.runtime.parallel import once
from ridgeway.runtime.scratch import write_snapshot
from ridgeway.sources.deliveries import read_deliveries
from ridgeway.sources.inputs import Input, read_input, split_valid_and_rejected
from ridgeway.sources.outputs import JobOutput
from ridgeway.sources.tables import AD_RESULTS

_SALES_INPUT = replace(
    AD_RESULTS, optional=("brand_id", "newspaper", "booked_at", "received_at")
)
_BRAND_SALES_INPUT = replace(
    AD_RESULTS, optional=("newspaper", "booked_at", "received_at")
)
_SALES_COLUMNS = (*advertising.FEATURES, advertising.TARGET)


def simple_regression(
    spark: SparkSession, source: Input, output: str, points: int = 100
) -> JobOutput:
    """Regress gross national product (GNP) on employment across all CSV deliveries.

    Writes `fitted_line`, `coefficients`, `coefficient_tests`, `fit_statistics`, `residual_statistics`, a readable
    `summary` and `quarantine`.
    """
    parsed_df = economy.parse_deliveries(read_deliveries(spark, source), source.headers)
    incomplete_reason = first_match(
        incomplete_conditions(parsed_df, ["gnp", "employed"])
    )
    flagged_df = parsed_df.selectExpr(
        "* EXCEPT (reason)", f"coalesce(reason, {incomplete_reason}) AS reason"
    ).selectExpr(
        "file_id",
        "line_no",
        "gnp",
        "employed",
        "reason",
        "IF(reason IS NULL, NULL, line) AS line",
    )
    get_records = once(lambda: write_snapshot(flagged_df).rows)

    def get_valid_records() -> DataFrame:
        return get_records().where("reason IS NULL")

    model = once(
        lambda: economy.fit_gnp_on_employment(get_valid_records())
        .where("is_unique")
        .stored()
    )

    def build_fitted_line() -> DataFrame:
        grid_df = model().prediction_grid(["point"], points)
        fit_exprs = ("n", f"{CORRELATION} AS corr", "intercept", "slopes[0] AS slope")
        return grid_df.selectExpr(
            "point", "employed", "predicted AS predicted_gnp", *fit_exprs
        )

    job_output = JobOutput(
        spark, output, "simple_regression", [source.path], source=source, points=points
    )
    job_output.tables(
        fitted_line=build_fitted_line,
        quarantine=lambda: economy.get_rejected_records(get_records()),
        **_summary_table_builders(
            model, get_valid_records, order=["file_id", "line_no"]
        ),
    )
    return job_output


def multiple_regression(
    spark: SparkSession, source: Input, output: str, points: int = 100
) -> JobOutput:
    """Regress sales on TV and radio spend across all advertising results.

    Writes `fitted_plane`, `coefficients`, `coefficient_tests`, `fit_statistics`, `residual_statistics`, a readable
    `summary` and `quarantine`.
    """
    results_df = read_input(spark, source, _SALES_INPUT)
    valid_df, rejected_df = split_valid_and_rejected(
        results_df, first_match(incomplete_conditions(results_df, _SALES_COLUMNS))
    )
    model = once(
        lambda: advertising.fit_sales_model(valid_df).where("is_sound").stored()
    )

    def build_fitted_plane() -> DataFrame:
        grid_df = model().prediction_grid(["i", "j"], points)
        return grid_df.selectExpr(
            "i",
            "j",
            *advertising.FEATURES,
            "predicted",
            "n",
            *model().coefficient_columns(),
            "r2",
        )

    job_output = JobOutput(
        spark,
        output,
        "multiple_regression",
        [source.path],
        source=source,
        points=points,
    )
    job_output.tables(
        fitted_plane=build_fitted_plane,
        quarantine=lambda: rejected_df,
        **_summary_table_builders(
            model, lambda: valid_df, order=advertising.TIME_ORDER_COLUMNS
        ),
    )
    return job_output


def score_sales(spark: SparkSession, source: Input, output: str) -> JobOutput:
    """Fit and save a sales model per brand, then score every result using the saved coefficients.

    Writes `coefficients`, `predictions` and `quarantine`.
    """
    results_df = read_input(spark, source, _BRAND_SALES_INPUT)
    results_df, rejected_df = split_valid_and_rejected(
        results_df,
        first_match(incomplete_conditions(results_df, ["result_id", "brand_id"])),
    )
    job_output = JobOutput(spark, output, "score_sales", [source.path], source=source)
    coefficients_df, _ = job_output.tables(
        coefficients=lambda: advertising.fit_sales_model(results_df, "brand_id")
        .where("is_sound")
        .coefficients(),
        quarantine=lambda: rejected_df,
    )
    deduplicated_df = results_df.select(
        "result_id", "brand_id", *_SALES_COLUMNS
    ).distinct()
    predictions_df = predict_linear(
        deduplicated_df, coefficients_df, advertising.FEATURES, ["brand_id"]
    )
    scored_df = with_residuals(predictions_df, advertising.TARGET)
    job_output.table(
        "predictions",
        lambda: scored_df.select("result_id", "brand_id", "predicted", "residual"),
    )
    return job_output


def _summary_table_builders(
    model: Callable[[], LinearModels],
    rows: Callable[[], DataFrame],
    order: Sequence[str],
) -> dict[str, Callable[[], DataFrame]]:
    get_residual_stats = once(
        lambda: write_snapshot(
            residual_statistics(compute_residuals(rows(), model()), order)
        ).rows
    )
    return {
        "coefficients": lambda: model().coefficients(),
        "coefficient_tests": lambda: model().coefficient_tests(),
        "fit_statistics": lambda: model().fit_statistics(),
        "residual_statistics": get_residual_stats,
        "summary": lambda: summarize_linear_models(model(), get_residual_stats()),
    }
