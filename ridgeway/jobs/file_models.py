"""Job that fits one least-squares model per CSV file, allowing schemas to differ between files."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ridgeway.functions.sql import named_exprs, first_match, literal, literals
from ridgeway.operators.combine import join_per_group, union_by_name
from ridgeway.operators.linear import LinearModels, fit_linear
from ridgeway.operators.preparation import INTERCEPT
from ridgeway.operators.reports import summarize_linear_models
from ridgeway.operators.residuals import residual_statistics, compute_residuals
from ridgeway.runtime.parallel import once, repartition_scan
from ridgeway.runtime.scratch import write_snapshot
from ridgeway.sources.deliveries import (
    infer_column_types,
    read_deliveries,
    split_records,
)
from ridgeway.sources.inputs import Input
from ridgeway.sources.outputs import JobOutput


def csv_regression(
    spark: SparkSession,
    source: Input,
    output: str,
    target: str,
    predictors: Sequence[str],
) -> JobOutput:
    """Regress a target column on the predictors and an intercept, separately for each CSV file.

    Columns are matched by exact header, and their types are inferred per file. Writes `column_types`, `coefficients`,
    human-readable `summaries` and `quarantine` (rejected files, rejected lines and incomplete records). A file's
    status is 'missing_column', 'not_numeric', 'no_fit' if its coefficients cannot be tested, or 'ok'.
    """
    headers = [*predictors, target]
    if not predictors or len({INTERCEPT, *headers}) <= len(headers):
        raise ValueError(
            f"name at least one predictor, no column twice, and none {INTERCEPT}"
        )
    # Headers can contain arbitrary text, so fit on positional aliases and restore the names afterwards.
    *feature_cols, target_col = columns = [
        f"value_{position}" for position in range(len(headers))
    ]
    files_df = repartition_scan(read_deliveries(spark, source))
    out = JobOutput(
        spark, output, "csv_regression", [source.path], source=source, columns=headers
    )
    file_status_df = _validate_file_schemas(
        files_df,
        out.table("column_types", lambda: infer_column_types(files_df)),
        headers,
    )

    missing_reason = first_match(
        {
            f"missing_{header}": f"{column} IS NULL"
            for column, header in zip(columns, headers)
        }
    )
    parsed_df = split_records(files_df, dict(zip(columns, headers))).selectExpr(
        "*", f"coalesce(reason, {missing_reason}) AS fault"
    )
    lines_df = parsed_df.selectExpr(
        "file_id",
        "line_no",
        *columns,
        "fault AS reason",
        "nvl2(fault, line, NULL) AS line",
    )
    records_df = join_per_group(lines_df, file_status_df, ["file_id"]).where(
        "refusal IS NULL OR line_no IS NULL"
    )
    get_records = once(lambda: write_snapshot(records_df).rows)
    get_models = once(
        lambda: fit_linear(
            get_records().where("reason IS NULL"), feature_cols, target_col, ["file_id"]
        ).stored()
    )

    def get_testable_models() -> LinearModels:
        return replace(get_models(), features=tuple(predictors), target=target).where(
            "is_testable"
        )

    def build_coefficients() -> DataFrame:
        terms_df = join_per_group(
            file_status_df,
            get_models().table.select("file_id", "n", "is_testable"),
            ["file_id"],
        ).selectExpr(
            "file_id",
            f"explode(array({literals([INTERCEPT, *predictors])})) AS term",
            "coalesce(refusal, IF(is_testable, 'ok', 'no_fit')) AS status",
            "IF(refusal IS NULL, coalesce(n, 0), NULL) AS n",
        )
        tests_df = (
            get_testable_models()
            .coefficient_tests()
            .join(get_testable_models().table.select("file_id", "r2"), "file_id")
        )
        return terms_df.join(tests_df, ["file_id", "term"], "left")

    def build_summaries() -> DataFrame:
        residuals_df = compute_residuals(
            get_records().where("reason IS NULL"), get_models().where("is_testable")
        )
        return summarize_linear_models(
            get_testable_models(),
            residual_statistics(residuals_df, ["line_no"], ["file_id"]),
        )

    def build_quarantine() -> DataFrame:
        rejected_files_df = file_status_df.where("refusal IS NOT NULL").selectExpr(
            "file_id", "refusal AS reason"
        )
        return union_by_name(
            [
                get_records()
                .where("reason IS NOT NULL")
                .select("file_id", "line_no", "line", "reason"),
                rejected_files_df,
            ]
        )

    out.tables(
        coefficients=build_coefficients,
        summaries=build_summaries,
        quarantine=build_quarantine,
    )
    return out


def _validate_file_schemas(
    files_df: DataFrame, column_types_df: DataFrame, headers: Sequence[str]
) -> DataFrame:
    """Return each file's schema error as `refusal`, or null if valid. Duplicate headers use the first occurrence."""
    type_exprs = ", ".join(
        f"min_by(inferred_type, position) FILTER (WHERE column_name = {literal(h)})"
        for h in headers
    )
    header_types_df = column_types_df.groupBy("file_id").agg(
        *named_exprs(kinds=f"array({type_exprs})")
    )
    file_types_df = join_per_group(
        files_df.select("file_id"), header_types_df, ["file_id"]
    )
    rejection_rules = {
        "missing_column": "kinds IS NULL OR exists(kinds, kind -> kind IS NULL)",
        "not_numeric": "array_contains(kinds, 'text')",
    }
    return write_snapshot(
        file_types_df.selectExpr(
            "file_id", f"{first_match(rejection_rules)} AS refusal"
        )
    ).rows
