"""Tests for jobs with user-specified columns and settings. All test data is synthetic."""

import json
from collections import Counter

import numpy as np
import pytest

from ridgeway.plans import advertising
from tests.support import assert_rows_equal, group_rows, is_finite, read_rows
from tests.test_jobs import count_reasons, write_csv


@pytest.fixture
def houses():
    rng = np.random.default_rng(0)
    x = rng.uniform(1, 3, (60, 2)).round(2)
    return np.column_stack([x, (x @ [2, -1] + rng.normal(0, 0.3, 60)).round(2)])


def test_csv_regression_infers_types_fits_and_summarises(run, tmp_path, houses):
    header = ["Floor area", "n", "Price.k"]
    write_csv(
        tmp_path / "in" / "good.csv",
        [*header, "n"],
        [*([*row, "text"] for row in houses), [1, "NA", 3, ""], [1]],
    )
    write_csv(tmp_path / "in" / "short.csv", header, houses[:3])
    write_csv(tmp_path / "in" / "texts.csv", header, [*houses, [1, "two", 3]])
    write_csv(tmp_path / "in" / "other.csv", ["a", "b", "c"], houses)
    column_options = ("--target", "Price.k", "--predictors", "Floor area", "n")
    read = run(
        "csv-regression", "--format", "csv", "--input", tmp_path / "in", *column_options
    )

    design = np.column_stack([np.ones(60), houses[:, :2]])
    estimates, (rss,), *_ = np.linalg.lstsq(design, houses[:, 2])
    std_errors = np.sqrt(rss / 57 * np.linalg.inv(design.T @ design).diagonal())
    coefficients = [
        (row["term"], row["estimate"], row["std_error"])
        for row in read("coefficients")
        if row["r2"]
    ]
    assert_rows_equal(coefficients, zip(["intercept", *header], estimates, std_errors))
    outcomes = [
        ("ok", 60),
        ("no_fit", 3),
        ("not_numeric", None),
        ("missing_column", None),
    ]
    assert Counter(
        (row["status"], row["n"]) for row in read("coefficients")
    ) == dict.fromkeys(outcomes, 3)
    assert count_reasons(read("quarantine")) == {
        "missing_n": 1,
        "wrong_field_count": 1,
        "not_numeric": 1,
        "missing_column": 1,
    }
    assert Counter(row["inferred_type"] for row in read("column_types")) == {
        "float": 11,
        "text": 2,
    }
    assert [
        "Price.k ~ Floor area + n" in row["summary"] for row in read("summaries")
    ] == [True]


def test_csv_classifier_trains_on_user_specified_columns(run, tmp_path, houses):
    sold = (houses[:, 2] > 2) ^ (np.arange(60) % 5 == 0)
    rows = [
        (n, area, "ab"[n % 2], 'a "note", too', "ny"[int(sold[n])])
        for n, area in enumerate(houses[:, 0])
    ]
    rows += [
        (60, "NaN", "a", "x", "y"),
        (61, 1, "c", "x", "y"),
        (62, 1, "a", "", "y"),
        (63, 1),
    ]
    write_csv(
        tmp_path / "in" / "a.csv", ["", "Floor.area", "Kind", "Note", "Sold"], rows
    )
    codes = {"Kind": {"a": 0, "b": 1}, "Sold": {"n": 0, "y": 1}}
    command = [
        "csv-classifier",
        "--files",
        tmp_path / "in",
        "--key",
        "row_key",
        "--codes",
        json.dumps(codes),
    ]
    with pytest.raises(ValueError, match="not numeric: Note"):
        run(*command, "--label", "Sold")
    with pytest.raises(ValueError, match="no column named sold"):
        run(*command, "--label", "sold")

    read = run(*command, "--label", "Sold", "--discard", "Note")
    splits = group_rows(read("predictions"), "side")
    assert (len(splits["train"]), len(splits["test"])) == (42, 18)
    design = np.array(
        [(1, houses[row["row_key"], 0], row["row_key"] % 2) for row in splits["train"]]
    )
    assert [
        row["Sold"] - row["probability"] for row in splits["train"]
    ] @ design == pytest.approx([0] * 3, abs=1e-7)
    assert read("accuracy")[0]["accuracy"] == np.mean(
        [row["Sold"] == row["predicted"] for row in splits["test"]]
    )
    assert set(count_reasons(read("quarantine"))) == {
        "missing_Floor.area",
        "unlisted_Kind",
        "missing_Note",
        "malformed_line",
    }
    assert (
        json.loads(read("model")[0]["codes"]) == codes
        and "Sold ~ Floor.area + Kind" in read("summary")[0]["summary"]
    )


def run_reference_gradient_descent(x, y, learning_rate, tolerance=1e-4):
    theta, steps = np.ones(x.shape[1]), 0
    cost = np.mean((x @ theta - y) ** 2) / 2
    while True:
        theta = theta - learning_rate * (x @ theta - y) @ x / len(y)
        prev_cost = cost
        cost = np.mean((x @ theta - y) ** 2) / 2
        if not cost <= prev_cost + 1e-9:
            return theta, len(y), cost, steps, "diverged"
        steps += 1
        if abs(cost - prev_cost) <= tolerance:
            return theta, len(y), cost, steps, "converged"


def test_gradient_descent_per_brand_matches_reference(folder, result_of):
    columns = ["tv", "radio", "newspaper", "units_sold"]
    expected = []
    valid_rows = [
        row
        for row in read_rows(folder, "ad_results")
        if is_finite(*(row[name] for name in columns))
    ]
    for brand, rows in group_rows(valid_rows, "brand_id").items():
        values = np.array([[row[name] for name in columns] for row in rows])
        thetas, *outcome = run_reference_gradient_descent(
            values[:, :3], values[:, 3], 0.00003
        )
        expected += [
            (brand, term, theta, *outcome) for term, theta in zip(columns, thetas)
        ]
    assert_rows_equal(result_of(advertising.multi_descent_job), expected)


def test_gradient_descent_on_csv_warns_of_divergence(run, tmp_path, houses):
    rows = [
        (town, *row * scale)
        for town, scale in (("Ash", 1), ("Birch", 100))
        for row in houses
    ]
    write_csv(
        tmp_path / "in" / "a.csv",
        ["In town", "a.b", "c", "y"],
        [*rows, ("Ash", 1, "", 1)],
    )
    command = [
        "multi-descent",
        "--format",
        "csv",
        "--input",
        tmp_path / "in",
        "--target",
        "y",
        "--predictors",
    ]
    with pytest.raises(ValueError, match="not numeric"):
        run(*command, "In town")
    read = run(*command, "a.b", "c", "--group", "In town")
    assert {
        row["In town"]: "cost rose" in row["summary"] for row in read("reports")
    } == {"Ash": False, "Birch": True}
    assert (
        len(read("steps"))
        == run_reference_gradient_descent(houses[:, :2], houses[:, 2], 0.01)[3] + 1 + 2
    )
    assert count_reasons(read("quarantine")) == {"missing_c": 1}
