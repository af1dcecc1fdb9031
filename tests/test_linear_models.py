"""Tests for least squares and gradient descent against NumPy references computed from the raw rows."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from ridgeway.operators.descent import run_gradient_descent, run_descent_through_origin
from ridgeway.operators.linear import fit_linear
from ridgeway.operators.qr import fit_ill_conditioned, compute_r_factor
from ridgeway.operators.residuals import residual_statistics, compute_residuals
from ridgeway.plans import advertising, economy, economy_sql, models
from tests.support import (
    as_dicts,
    assert_rows_equal,
    group_rows,
    is_finite,
    deduplicate_rows,
    read_rows,
    run_sql,
)

SALES_COLUMNS = ("tv", "radio", "units_sold")
ALL_CHANNEL_COLUMNS = ("tv", "radio", "newspaper", "units_sold")


def read_valid_ad_results(folder, columns=SALES_COLUMNS):
    return [
        row
        for row in read_rows(folder, "ad_results")
        if is_finite(*(row[name] for name in columns))
    ]


def to_matrix(rows, columns=SALES_COLUMNS):
    return np.array([[row[name] for name in columns] for row in rows])


def fit_least_squares(values):
    """Regress the last column on the others plus an intercept; return the design matrix, estimates and residuals."""
    design = np.column_stack([np.ones(len(values)), values[:, :-1]])
    estimates = np.linalg.lstsq(design, values[:, -1])[0]
    return design, estimates, values[:, -1] - design @ estimates


def compute_standard_errors(design, residuals):
    return np.sqrt(residuals @ residuals / np.subtract(*design.shape)) * np.linalg.norm(
        np.linalg.pinv(design), axis=1
    )


def compute_two_sided_t_p_value(t, dof):
    """Integrate the Student's t density by Gauss-Legendre quadrature, substituting t = sqrt(dof) tan(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(100)

    def integrate_tail(low):
        return (
            (math.pi / 2 - low)
            * weights
            @ np.cos(low + (math.pi / 2 - low) * (nodes + 1) / 2) ** (dof - 1)
        )

    return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)


def zero_tiny_p_value(p_value):
    return p_value if p_value >= 1e-12 else 0.0


def get_testable_brands(folder):
    for brand, rows in group_rows(read_valid_ad_results(folder), "brand_id").items():
        values = to_matrix(rows)
        if (
            len(rows) >= 4
            and np.ptp(values, axis=0).all()
            and np.corrcoef(values.T)[0, 1] ** 2 <= 0.999999
        ):
            design, estimates, residuals = fit_least_squares(values)
            if (r2 := 1 - residuals.var() / values[:, 2].var()) <= 0.999999:
                yield brand, design, estimates, residuals, r2


def test_coefficient_tests(result_of, folder):
    result = as_dicts(result_of(advertising.ols_coefficients))
    expected = []
    dof_by_brand = {}
    for brand, design, estimates, residuals, _ in get_testable_brands(folder):
        dof_by_brand[brand] = len(residuals) - 3
        for term, estimate, std_error in zip(
            ["intercept", "tv", "radio"],
            estimates,
            compute_standard_errors(design, residuals),
        ):
            p_value = zero_tiny_p_value(
                compute_two_sided_t_p_value(estimate / std_error, dof_by_brand[brand])
            )
            expected.append(
                (brand, term, estimate, std_error, estimate / std_error, p_value)
            )
    assert_rows_equal(
        [list(row.values())[:6] for row in result], expected, rel=1e-6, absolute=1e-13
    )
    for row in result:
        assert row["ci_low"] + row["ci_high"] == pytest.approx(2 * row["estimate"])
        t_critical = (row["ci_high"] - row["estimate"]) / row["std_error"]
        assert compute_two_sided_t_p_value(
            t_critical, dof_by_brand[row["brand_id"]]
        ) == pytest.approx(0.05, rel=1e-8)


def test_fit_statistics(result_of, folder):
    expected = []
    for brand, design, _, residuals, r2 in get_testable_brands(folder):
        n, dof = len(residuals), len(residuals) - 3
        f_value = r2 / 2 / ((1 - r2) / dof)
        log_likelihood = -n / 2 * (math.log(2 * math.pi * residuals.var()) + 1)
        fit_stats = (
            r2,
            1 - (1 - r2) * (n - 1) / dof,
            f_value,
            zero_tiny_p_value((1 - r2) ** (dof / 2)),
            log_likelihood,
        )
        info_criteria = (6 - 2 * log_likelihood, 3 * math.log(n) - 2 * log_likelihood)
        expected.append(
            (brand, n, dof, *fit_stats, *info_criteria, np.linalg.cond(design))
        )
    assert_rows_equal(
        result_of(advertising.ols_fit_stats), expected, rel=1e-6, absolute=1e-13
    )


def compute_reference_residual_statistics(rows):
    residuals = fit_least_squares(
        to_matrix(sorted(rows, key=lambda row: (row["booked_at"], row["result_id"])))
    )[2]
    skew, kurtosis = (
        np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
    )
    jarque_bera = len(residuals) / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    durbin_watson = np.sum(np.diff(residuals) ** 2) / (residuals @ residuals)
    return (
        len(residuals),
        skew,
        kurtosis,
        jarque_bera,
        zero_tiny_p_value(math.exp(-jarque_bera / 2)),
        durbin_watson,
    )


def test_residual_statistics(result_of, folder):
    result = result_of(advertising.ols_residual_stats).drop(
        "omnibus", "omnibus_p_value"
    )
    assert_rows_equal(
        result, [compute_reference_residual_statistics(read_valid_ad_results(folder))]
    )


def test_residual_statistics_by_brand(result_of, folder):
    rows_by_brand = group_rows(read_valid_ad_results(folder), "brand_id")
    expected = [
        (brand, *compute_reference_residual_statistics(rows_by_brand[brand]))
        for brand, *_ in get_testable_brands(folder)
    ]
    assert_rows_equal(
        result_of(advertising.residual_stats_by_brand).drop(
            "omnibus", "omnibus_p_value"
        ),
        expected,
    )


def test_design_matrix_contains_each_valid_result_once(result_of, folder):
    design_df = result_of(advertising.sales_design_matrix)
    rows = deduplicate_rows(read_valid_ad_results(folder))
    assert_rows_equal(
        design_df.drop("side"),
        [
            (row["result_id"], 1.0, *(row[name] for name in SALES_COLUMNS))
            for row in rows
        ],
    )
    assert abs(
        design_df.where("side = 'test'").count() - 0.3 * len(rows)
    ) < 2 * math.sqrt(len(rows))


def test_omnibus_statistic_of_textbook_sample(spark):
    # The weights of eleven men, from Shapiro and Wilk (1965).
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    residuals_df = spark.createDataFrame(
        list(enumerate(map(float, weights))), "place int, residual double"
    )
    assert residual_statistics(
        residuals_df, ["place"]
    ).first().omnibus == pytest.approx(13.034263121192582)


def test_omnibus_p_values_of_normal_samples_are_uniform(spark):
    residuals_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id", "id % 2000 AS sample", "randn(1) AS residual"
    )
    p_values = np.array(
        [
            row.omnibus_p_value
            for row in residual_statistics(residuals_df, ["id"], ["sample"]).collect()
        ]
    )
    assert np.mean(p_values < 0.1) == pytest.approx(0.1, abs=0.025)
    assert np.mean(p_values < 0.5) == pytest.approx(0.5, abs=0.05)


def test_computes_residuals_for_rank_deficient_design(spark):
    df = spark.range(50).selectExpr(
        "id", "id / 7 AS a", "id * 3.3D AS b", "0.1D AS c", "sin(id) AS y"
    )
    model = fit_linear(df, ["c", "a", "b"], "y")
    assert not model.table.first().is_unique
    expected = fit_least_squares(np.array([[n, math.sin(n)] for n in range(50)]))[2]
    assert_rows_equal(
        compute_residuals(df, model).select("id", "residual"), enumerate(expected)
    )


def test_residual_quantile_rank_error_is_within_one_percent(result_of, folder):
    rows = read_valid_ad_results(folder)
    residuals = fit_least_squares(to_matrix(rows))[2]
    brands = np.array([row["brand_id"] for row in rows])
    result = as_dicts(result_of(advertising.approx_residual_quantiles))
    assert len(result) == 5 * len(set(brands))
    for row in result:
        sorted_residuals = np.sort(residuals[brands == row["brand_id"]])
        n = row["n"]
        low = max(n * (row["percent"] - 1) // 100, 1)
        high = -(-n * (row["percent"] + 1) // 100)
        assert (
            n == len(sorted_residuals)
            and sorted_residuals[low - 1] - 1e-6
            <= row["residual"]
            <= sorted_residuals[high - 1] + 1e-6
        )


def test_channel_selection(result_of, folder):
    expected = []
    for brand, rows in group_rows(
        read_valid_ad_results(folder, ALL_CHANNEL_COLUMNS), "brand_id"
    ).items():
        values, n, fits = to_matrix(rows, ALL_CHANNEL_COLUMNS), len(rows), []
        if (
            n < 5
            or not np.ptp(values, axis=0).all()
            or np.linalg.det(np.corrcoef(values.T)) < 1e-6
        ):
            continue
        for channel_indices in (
            subset for size in (1, 2, 3) for subset in combinations(range(3), size)
        ):
            variance = fit_least_squares(values[:, [*channel_indices, 3]])[2].var()
            bic = n * (math.log(2 * math.pi * variance) + 1) + (
                len(channel_indices) + 1
            ) * math.log(n)
            fits.append(
                (
                    "+".join(ALL_CHANNEL_COLUMNS[i] for i in channel_indices),
                    n,
                    1 - variance / values[:, 3].var(),
                    bic,
                )
            )
        expected += [
            (brand, *fit, fit is min(fits, key=lambda candidate: candidate[-1]))
            for fit in fits
        ]
    assert_rows_equal(result_of(advertising.ols_channel_selection), expected)


def test_holdout_scoring_matches_refit_on_train_split(result_of, folder):
    rows = deduplicate_rows(read_valid_ad_results(folder))
    result = as_dicts(result_of(advertising.ols_holdout_scoring))
    split_by_id = {row["result_id"]: row["side"] for row in result}
    values = to_matrix(rows)
    is_test = np.array([split_by_id[row["result_id"]] == "test" for row in rows])
    assert is_test.sum() == -(-3 * len(rows) // 10)
    predicted = fit_least_squares(values)[0] @ fit_least_squares(values[~is_test])[1]
    losses = (predicted - values[:, 2]) ** 2 / 2
    cost = {"test": losses[is_test].mean(), "train": losses[~is_test].mean()}
    scored_rows = [
        (row["result_id"], row["units_sold"], value)
        for row, value in zip(rows, predicted)
    ]
    assert_rows_equal(
        result,
        [
            (key, sold, split_by_id[key], value, cost[split_by_id[key]])
            for key, sold, value in scored_rows
        ],
    )


def test_ols_with_collinear_predictors(result_of, folder):
    columns = (
        "gnp_deflator",
        "gnp",
        "unemployed",
        "armed_forces",
        "population",
        "year",
        "employed",
    )
    records = as_dicts(run_sql(folder, economy_sql.CSV_SCAN))
    design, estimates, residuals = fit_least_squares(
        to_matrix(
            [row for row in records if is_finite(*(row[name] for name in columns))],
            columns,
        )
    )
    expected = zip(
        ["intercept", *columns],
        estimates,
        compute_standard_errors(design, residuals),
        [len(residuals)] * 7,
    )
    assert_rows_equal(result_of(economy.ols_collinear), expected, absolute=0)


def test_qr_fits_polynomial_too_ill_conditioned_for_normal_equations(spark):
    powers = [f"pow(id, {power}) AS x{power}" for power in range(1, 10)]
    df = (
        spark.range(31, numPartitions=5)
        .selectExpr(*powers)
        .selectExpr("*", "1 + x1 + x2 + x3 + x9 AS y")
    )
    coefficients = fit_ill_conditioned(df, df.columns[:-1], "y").collect()
    assert [row.estimate for row in coefficients] == pytest.approx(
        [1, 1, 1, 1, 0, 0, 0, 0, 0, 1], abs=0.02
    )
    assert fit_ill_conditioned(
        df.selectExpr("*", "x1 / 3 - x2 AS z"), ["x1", "x2", "z"], "y"
    ).isEmpty()


def test_tree_reduced_r_factor_reproduces_gram_matrix(spark):
    vectors_df = spark.range(1000, numPartitions=11).selectExpr(
        "array(1D, id, sqrt(id)) AS vector"
    )
    n, r_factor = compute_r_factor(vectors_df, 3, fan_in=2)
    values = np.array([row.vector for row in vectors_df.collect()])
    assert n == 1000 and r_factor.T @ r_factor == pytest.approx(values.T @ values)


def test_one_vs_rest_models_match_minimum_norm_solution(result_of, folder):
    rows = [
        row
        for row in read_rows(folder, "embeddings")
        if row["label"] is not None and row["embedding"]
    ]
    rows = [
        row
        for row in rows
        if len(row["embedding"]) == 64 and is_finite(*row["embedding"])
    ]
    expected = []
    for label in {row["label"] for row in rows}:
        estimates = fit_least_squares(
            np.array([[*row["embedding"], row["label"] == label] for row in rows])
        )[1]
        expected += [(label, term, estimate) for term, estimate in enumerate(estimates)]
    assert_rows_equal(result_of(models.ols_wide), expected)


def test_five_predictors_with_dotted_names_match_mllib(spark):
    values = np.random.default_rng(0).normal(size=(60, 6)) @ np.triu(np.ones((6, 6)))
    predictors = [f"x.{n}" for n in range(5)]
    result = fit_linear(
        spark.createDataFrame(values.tolist(), [*predictors, "y"]), predictors, "y"
    ).coefficient_tests()
    train_df = spark.createDataFrame(
        [(float(row[5]), Vectors.dense(row[:5])) for row in values],
        ["label", "features"],
    )
    summary = LinearRegression(solver="normal").fit(train_df).summary
    expected = zip(
        [*predictors, "intercept"],
        summary.coefficientStandardErrors,
        summary.tValues,
        summary.pValues,
    )
    assert_rows_equal(
        result.select("term", "std_error", "t_value", "p_value"), expected
    )


def test_gradient_descent_on_all_channels(result_of, folder):
    values = to_matrix(
        read_valid_ad_results(folder, ALL_CHANNEL_COLUMNS), ALL_CHANNEL_COLUMNS
    )
    design = fit_least_squares((values - values.mean(axis=0)) / values.std(axis=0))[0]
    sales = values[:, 3]
    thetas = [np.ones(4)]
    costs = [np.mean((design.sum(axis=1) - sales) ** 2) / 2]
    while len(costs) == 1 or abs(costs[-2] - costs[-1]) > 1e-4:
        thetas.append(
            thetas[-1] - 0.01 * (design @ thetas[-1] - sales) @ design / len(sales)
        )
        costs.append(np.mean((design @ thetas[-1] - sales) ** 2) / 2)
    terms = ["intercept", *ALL_CHANNEL_COLUMNS]
    last_step = len(costs) - 1
    final_rows = [
        (term, theta, last_step, costs[last_step], len(sales))
        for term, theta in zip(terms, thetas[last_step])
    ]
    assert_rows_equal(result_of(advertising.gradient_descent_multi), final_rows)
    trace = [
        (step, *pair, costs[step])
        for step in [*range(0, last_step, 10), last_step]
        for pair in zip(terms, thetas[step])
    ]
    assert_rows_equal(
        result_of(advertising.gradient_descent_multi_trace).drop("status"), trace
    )


@pytest.fixture(scope="module")
def twenty_points(spark):
    # A worked example: x runs from 1 to 20, and the sums of x*x and x*y are 2870 and 9260.
    y = [3, 4, 8, 4, 6, 9, 8, 12, 15, 26, 35, 40, 45, 54, 49, 59, 60, 62, 63, 68]
    return spark.createDataFrame(list(enumerate(y, 1)), "x int, y int")


@pytest.mark.parametrize(
    ("rate", "theta", "iterations", "status"),
    [(0.01, 3.22594, 10, "converged"), (0.02, 7.39, 0, "diverged")],
)
def test_gradient_descent_variants_match_worked_example(
    twenty_points, rate, theta, iterations, status
):
    doubles_df = twenty_points.selectExpr("double(x) AS x", "double(y) AS y")
    for result in (
        run_descent_through_origin(twenty_points, "x", "y", rates=[rate]),
        run_descent_through_origin(doubles_df, "x", "y", rates=[rate]),
        run_gradient_descent(twenty_points, ["x"], "y", rate=rate).selectExpr(
            "*", "thetas[0] AS theta"
        ),
    ):
        assert_rows_equal(
            result.select("theta", "iterations", "status"),
            [(theta, iterations, status)],
            absolute=1e-5,
        )


def test_gradient_descent_supports_tracing_and_step_limit(twenty_points):
    trace = run_gradient_descent(
        twenty_points, ["x"], "y", max_steps=5, trace_every=2
    ).collect()
    assert {row.step: row.status for row in trace} == {
        0: "running",
        2: "running",
        4: "running",
        5: "step_limit",
    }
    assert trace[0].cost == pytest.approx(384.15)
    with pytest.raises(ValueError, match="positive"):
        run_gradient_descent(twenty_points, ["x"], "y", tolerance=0)


def test_cost_keeps_precision_for_near_exact_fit_to_large_integers(spark):
    points = [(x, 200_000_000 * x + x % 2) for x in range(1, 11)]
    result = run_descent_through_origin(
        spark.createDataFrame(points, "x int, y int"), "x", "y"
    ).first()
    exact_cost = sum((Fraction(result.theta) * x - y) ** 2 for x, y in points) / 20
    assert result.status == "converged" and result.cost == pytest.approx(
        float(exact_cost), rel=1e-6
    )
