"""Human-readable summaries of fitted models: one row per model, with `n`, `status`, `notes` and `summary`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ridgeway.functions.sql import array, named_exprs, literal, literals
from ridgeway.operators.combine import join_per_group
from ridgeway.operators.linear import LinearModels
from ridgeway.operators.logistic import LogisticModels
from ridgeway.operators.preparation import INTERCEPT

_LINEAR_METRICS = {
    "Residual degrees of freedom": "df_resid",
    "R-squared": "r2",
    "Adjusted R-squared": "adj_r2",
    "F statistic": "f_value",
    "F p-value": "f_p_value",
    "Log-likelihood": "log_likelihood",
    "AIC": "aic",
    "BIC": "bic",
    "Condition number": "condition_number",
    "Residual skew": "skew",
    "Residual kurtosis": "kurtosis",
    "Jarque-Bera": "jarque_bera",
    "Jarque-Bera p-value": "jb_p_value",
    "Omnibus": "omnibus",
    "Omnibus p-value": "omnibus_p_value",
    "Durbin-Watson": "durbin_watson",
}
_LINEAR_NOTES = {
    "Not fitted: too few rows, a constant column, or predictors that determine each other.": "NOT is_sound",
    "The fit is all but exact, so tests and intervals would be noise.": "is_sound AND NOT is_testable",
    "Fewer than 20 observations: the normality tests are unreliable.": "is_testable AND n < 20",
    "The condition number is large: predictors are strongly related or badly scaled.": "condition_number > 1e3",
    "The residuals don't look normal; check for outliers.": "jb_p_value < 0.01",
    "Consecutive residuals look correlated.": "abs(durbin_watson - 2) > greatest(0.5, 6 / sqrt(n))",
    "The predictors together are not significant at the 5% level.": "f_p_value > 0.05",
}
_LOGISTIC_METRICS = {
    "Observations of class 1": "positives",
    "Log-likelihood": "log_likelihood",
    "Null log-likelihood": "null_log_likelihood",
    "Pseudo R-squared": "pseudo_r2",
    "Likelihood ratio": "lr_statistic",
    "Likelihood-ratio p-value": "lr_p_value",
}
_LOGISTIC_NOTES = {
    "Not fitted: only one outcome occurs.": "minority = 0",
    "Not fitted: the features are dependent or separate the outcomes.": "status = 'no_fit' AND minority > 0",
    "Not finished: the fit neither converged nor proved impossible.": "status = 'unfinished'",
    "Fewer than 10 cases of the rarer outcome per feature: estimates may be inflated.": "is_sparse",
    "The features together are not significant at the 5% level.": "lr_p_value > 0.05",
}
_NEW_LINE = "char(10)"


def summarize_linear_models(models: LinearModels, diagnostics: DataFrame) -> DataFrame:
    """Summarise least-squares models. `diagnostics` holds the `residual_statistics` of the testable models."""
    testable = models.where("is_testable")
    exact_fit_coefficients = models.where("is_sound AND NOT is_testable").coefficients()
    coefficients = testable.coefficient_tests().unionByName(
        exact_fit_coefficients, allowMissingColumns=True
    )
    stats = models.table.selectExpr(
        *models.by,
        "n",
        "IF(is_sound, 'ok', 'no_fit') AS status",
        "is_sound",
        "is_testable",
    )
    for details in (
        testable.fit_statistics(),
        diagnostics,
        _format_coefficient_table(models, coefficients, "t"),
    ):
        stats = join_per_group(stats, details.drop("n"), models.by)
    return _render(
        stats,
        models.by,
        _format_title("Least squares", models),
        _LINEAR_METRICS,
        _LINEAR_NOTES,
    )


def summarize_logistic_models(models: LogisticModels) -> DataFrame:
    """Summarise logistic regression models."""
    fitted = models.fitted()
    stats = models.table.selectExpr(
        *models.by,
        "n",
        "status",
        "least(positives, n - positives) AS minority",
        f"status = 'ok' AND minority < {10 * len(models.features)} AS is_sparse",
    )
    for details in (
        fitted.fit_statistics(),
        _format_coefficient_table(models, fitted.coefficient_tests(), "z"),
    ):
        stats = join_per_group(stats, details.drop("n"), models.by)
    return _render(
        stats,
        models.by,
        _format_title("Logistic regression", models),
        _LOGISTIC_METRICS,
        _LOGISTIC_NOTES,
    )


def summarize_descent_runs(
    runs: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Summarise the final iteration of each run from `run_gradient_descent`."""
    lines = (
        f"format_string('%-28s%14.6g', {literal(name)}, thetas[{i}])"
        for i, name in enumerate(features)
    )
    stats = runs.selectExpr(
        "*", f"concat_ws({_NEW_LINE}, '', {', '.join(lines)}) AS term_lines"
    )
    notes = {
        "The cost rose in the last step: lower the learning rate.": "status = 'diverged'"
    }
    title = f"Gradient descent: {target} ~ {' + '.join(features)}"
    return _render(
        stats, by, title, {"Iterations": "iterations", "Cost": "cost"}, notes
    )


def _format_title(method: str, models: LinearModels | LogisticModels) -> str:
    return f"{method}: {models.target} ~ {' + '.join(models.features)}"


def _format_coefficient_table(
    models: LinearModels | LogisticModels, coefficients: DataFrame, statistic: str
) -> DataFrame:
    """Format each model's coefficient table as a single string in `term_lines`."""
    columns = [
        "estimate",
        "std_error",
        f"{statistic}_value",
        "p_value",
        "ci_low",
        "ci_high",
    ]
    header = literal(f"{'term':<14}" + "".join(f"{column:>14}" for column in columns))
    cells = (
        f"IF({column} IS NULL, NULL, format_string('%14.6g', {column}))"
        for column in columns
    )
    line = f"concat_ws('', format_string('%-14s', term), {', '.join(cells)})"
    term_position = (
        f"array_position(array({literals([INTERCEPT, *models.features])}), term)"
    )
    lines = f"sort_array(collect_list(struct({term_position} AS place, {line} AS line))).line"
    table_expr = (
        f"IF(count(*) > 0, concat_ws({_NEW_LINE}, '', {header}, {lines}), NULL)"
    )
    return coefficients.groupBy(*models.by).agg(*named_exprs(term_lines=table_expr))


def _render(
    stats: DataFrame,
    by: Sequence[str],
    title: str,
    metrics: Mapping[str, str],
    notes: Mapping[str, str],
) -> DataFrame:
    triggered_notes = array(
        f"IF({condition}, {literal(note)}, NULL)" for note, condition in notes.items()
    )
    formats = {
        column: "%14.6g" if dtype == "double" else "%14d"
        for column, dtype in stats.dtypes
    }
    metric_lines = array(
        f"IF({column} IS NULL, NULL, format_string('%-28s{formats[column]}', {literal(label)}, {column}))"
        for label, column in metrics.items()
    )
    note_lines = "IF(size(notes) > 0, concat(array('', 'Notes:'), transform(notes, n -> '- ' || n)), NULL)"
    count_line = "format_string('%-28s%14d', 'Observations', n)"
    summary = f"concat_ws({_NEW_LINE}, {literal(title)}, {count_line}, {metric_lines}, term_lines, {note_lines})"
    return stats.selectExpr(
        "*", f"array_compact({triggered_notes}) AS notes"
    ).selectExpr(
        *by, "n", "status", "array_join(notes, ' ') AS notes", f"{summary} AS summary"
    )
