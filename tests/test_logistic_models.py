"""Tests for logistic regression against MLlib and a NumPy iteratively reweighted least squares (IRLS) reference."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from ridgeway.datasets.passengers import FEATURES, prepare_training_data
from ridgeway.functions.newton import fit_block
from ridgeway.operators.logistic import fit_logistic, fit_logistic_groups
from ridgeway.operators.splits import exact_split
from ridgeway.plans import models, passengers
from ridgeway.sources.tables import PASSENGERS
from tests.support import (
    as_dicts,
    assert_rows_equal,
    group_rows,
    is_finite,
    deduplicate_rows,
    read_rows,
)

TERMS = ("intercept", *FEATURES)


def encoded(row):
    codes = {
        "sex": {"male": 1, "female": 0}.get(row["sex"]),
        "embarked": {"S": 0, "C": 1, "Q": 2}.get(row["embarked"]),
    }
    values = [1, *((row | codes)[name] for name in FEATURES)]
    return values if is_finite(*values) else None


def read_unique_passengers(folder):
    return deduplicate_rows(read_rows(folder, "passengers"))


def read_complete_passengers(folder):
    return [
        row
        for row in read_unique_passengers(folder)
        if None not in row.values() and encoded(row) and row["survived"] in (0, 1)
    ]


def predict_probabilities(rows, estimates):
    return (1 + np.tanh(np.array([encoded(row) for row in rows]) @ estimates / 2)) / 2


def fit_reference_model(rows):
    """Return the IRLS estimates, or None if the design matrix is rank-deficient or the fit does not converge."""
    design = np.array([encoded(row) for row in rows])
    labels = np.array([row["survived"] for row in rows])
    estimates = np.zeros(len(TERMS))
    for _ in range(25):
        probs = predict_probabilities(rows, estimates)
        sqrt_weights = np.sqrt(np.maximum(probs * (1 - probs), 1e-30))
        step, _, rank, _ = np.linalg.lstsq(
            design * sqrt_weights[:, None], (labels - probs) / sqrt_weights
        )
        estimates += step
    return (
        estimates
        if rank == len(TERMS)
        and np.abs(step).max() < 1e-9
        and sqrt_weights.max() > 0.01
        else None
    )


def compute_pairwise_auc(labels, scores):
    return (
        np.mean(
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
        )
        / 2
    )


def test_coefficients_match_mllib(spark, result_of, folder):
    train_df = prepare_training_data(PASSENGERS.read(spark, folder))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family="binomial", labelCol="survived", tol=1e-10
    ).fit(assembled_df)
    columns = [
        [*model.coefficients, model.intercept],
        model.summary.coefficientStandardErrors,
        model.summary.pValues,
    ]
    expected = [
        (
            term,
            estimate,
            std_error,
            estimate / std_error,
            p_value,
            estimate - 1.959964 * std_error,
            estimate + 1.959964 * std_error,
        )
        for term, estimate, std_error, p_value in zip(
            [*FEATURES, "intercept"], *columns
        )
    ]
    assert_rows_equal(
        result_of(passengers.logit_coefficients), expected, rel=1e-6, absolute=1e-8
    )


def test_fit_statistics(result_of, folder):
    rows = read_complete_passengers(folder)
    labels = np.array([row["survived"] for row in rows])
    probs = predict_probabilities(rows, fit_reference_model(rows))
    full_loglik, null_loglik = (
        np.log(np.where(labels, p, 1 - p)).sum() for p in (probs, labels.mean())
    )
    loglik_gain = full_loglik - null_loglik
    grid = loglik_gain + np.linspace(0, 60, 200_001)
    p_value = np.trapezoid(grid**2.5 * np.exp(-grid), grid) / math.gamma(3.5)
    expected = (
        len(rows),
        labels.sum(),
        full_loglik,
        null_loglik,
        1 - full_loglik / null_loglik,
        2 * loglik_gain,
        p_value * (p_value >= 1e-12),
    )
    assert_rows_equal(result_of(passengers.logit_fit_stats), [expected], absolute=0)


def compute_expected_fits_by_line(folder):
    for line_id, rows in group_rows(
        read_complete_passengers(folder), "line_id"
    ).items():
        estimates = fit_reference_model(rows)
        for index, term in enumerate(TERMS):
            yield line_id, term, len(rows), *(
                ("no_fit", None) if estimates is None else ("ok", estimates[index])
            )


def test_fits_one_model_per_line(result_of, folder):
    assert_rows_equal(
        result_of(passengers.logit_by_line), compute_expected_fits_by_line(folder)
    )


def test_standard_errors_per_line(result_of, folder):
    expected = []
    for line_id, rows in group_rows(
        read_complete_passengers(folder), "line_id"
    ).items():
        if (estimates := fit_reference_model(rows)) is not None:
            probs = predict_probabilities(rows, estimates)
            weighted_design = (
                np.array([encoded(row) for row in rows])
                * np.sqrt(probs * (1 - probs))[:, None]
            )
            std_errors = np.linalg.norm(np.linalg.pinv(weighted_design), axis=1)
            expected += [
                (line_id, *term_stats)
                for term_stats in zip(TERMS, std_errors, estimates / std_errors)
            ]
    result = result_of(passengers.logit_tests_by_line)
    assert_rows_equal(
        result.select("line_id", "term", "std_error", "z_value"), expected, rel=1e-6
    )


def test_groups_spanning_multiple_blocks_match_reference(spark, awkward_folder):
    train_df = prepare_training_data(PASSENGERS.read(spark, awkward_folder))
    line_models = fit_logistic_groups(
        train_df, FEATURES, "survived", ["line_id"], block_rows=50
    )
    assert_rows_equal(
        line_models.coefficients("n", "status"),
        compute_expected_fits_by_line(awkward_folder),
    )
    assert sorted(row.line_id for row in line_models.fitted().table.collect()) == [0, 2]


def test_single_feature_fit_succeeds_iff_classes_overlap():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        n = rng.integers(2, 12)
        x = rng.integers(-3, 4, n) * rng.choice([1e-3, 1, 1e4])
        y = rng.integers(0, 2, n)
        x_pos, x_neg = x[y == 1], x[y == 0]
        has_overlap = bool(
            x_pos.size
            and x_neg.size
            and x_pos.min() < x_neg.max()
            and x_neg.min() < x_pos.max()
        )
        assert (
            fit_block(np.column_stack([np.ones(n), x, y])).status == "ok"
        ) == has_overlap, (x, y)


def test_perfect_separation_returns_no_fit(spark):
    model = fit_logistic(
        spark.range(40).selectExpr("id AS x", "int(id > 20) AS y"), ["x"], "y"
    )
    assert model.table.select("status", "n", "estimates").collect() == [
        ("no_fit", 40, None)
    ]


def test_predicts_unlabelled_rows(result_of, folder):
    estimates = fit_reference_model(read_complete_passengers(folder))
    expected = []
    for row in read_unique_passengers(folder):
        if row["survived"] is None:
            prob = predict_probabilities([row], estimates)[0] if encoded(row) else None
            expected.append((row["passenger_id"], prob, prob and int(prob >= 0.5)))
    assert_rows_equal(result_of(passengers.logit_predict), expected)


def test_classifier_matches_refit_on_train_split(result_of, folder):
    rows = read_complete_passengers(folder)
    result = as_dicts(result_of(passengers.survival_classifier_job))
    split_by_id = {row["passenger_id"]: row["side"] for row in result}
    assert list(split_by_id.values()).count("test") == -(-3 * len(rows) // 10)
    probs = predict_probabilities(
        rows,
        fit_reference_model(
            [row for row in rows if split_by_id[row["passenger_id"]] == "train"]
        ),
    )
    scored_rows = [
        (row["passenger_id"], row["survived"], prob) for row, prob in zip(rows, probs)
    ]
    assert_rows_equal(
        result,
        [
            (key, label, split_by_id[key], prob, int(prob >= 0.5))
            for key, label, prob in scored_rows
        ],
    )


def test_repeated_holdout(spark, result_of, folder):
    rows = read_complete_passengers(folder)
    design_df = prepare_training_data(PASSENGERS.read(spark, folder))
    expected = []
    for trial in range(1, 6):
        test_df = design_df.where(
            exact_split(design_df, "passenger_id", seed=trial).is_test
        )
        test_ids = {row.passenger_id for row in test_df.collect()}
        train, test = (
            [row for row in rows if (row["passenger_id"] in test_ids) == is_test]
            for is_test in (False, True)
        )
        labels = np.array([row["survived"] for row in test])
        scores = predict_probabilities(test, fit_reference_model(train))
        confusion = np.bincount(2 * labels + (scores >= 0.5), minlength=4)
        accuracy = (confusion[0] + confusion[3]) / len(test)
        expected.append(
            (
                trial,
                len(train),
                len(test),
                *confusion,
                accuracy,
                compute_pairwise_auc(labels, scores),
            )
        )
    assert len({row[-1] for row in expected}) == 5
    assert_rows_equal(result_of(passengers.logit_repeated_holdout), expected)


def test_streaming_scores_are_aggregated_per_line(result_of, folder):
    estimates = fit_reference_model(read_complete_passengers(folder))
    expected = []
    for line_id, rows in group_rows(
        filter(encoded, read_unique_passengers(folder)), "line_id"
    ).items():
        probs = predict_probabilities(rows, estimates)
        expected.append((line_id, len(rows), (probs >= 0.5).sum(), probs.sum()))
    assert_rows_equal(result_of(passengers.stream_passenger_scoring), expected)


def test_summary_report_covers_every_model_and_explains_failures(spark, awkward_folder):
    result = as_dicts(models.model_summary_report(spark, awkward_folder))
    report = {(row["model"], row["scope"], row["group_id"]): row for row in result}
    assert len(result) == len(report) == 12 + 8 + 2

    survival = report["survival", "overall", None]
    table = [
        line.split()
        for line in survival["summary"].splitlines()
        if line.startswith(TERMS)
    ]
    assert [line[0] for line in table] == list(
        TERMS
    ) and "Pseudo R-squared" in survival["summary"]
    assert [float(line[1]) for line in table] == pytest.approx(
        fit_reference_model(read_complete_passengers(awkward_folder)), rel=1e-5
    )
    brand = report["sales", "brand", 0]
    assert "Durbin-Watson" in brand["summary"]
    assert brand["summary"].splitlines()[2].split()[-1] == str(brand["n"] - 3)

    expected_notes = {
        ("sales", "brand", 1): "Not fitted",
        ("sales", "brand", 3): "Fewer than 20 observations",
        ("sales", "brand", 8): "all but exact",
        ("sales", "brand", 10): "condition number is large",
        ("survival", "line", 3): "only one outcome",
        ("survival", "line", 6): "separate the outcomes",
    }
    for key, note in expected_notes.items():
        assert note in report[key]["notes"] and note in report[key]["summary"]
