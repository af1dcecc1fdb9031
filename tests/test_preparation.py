"""Tests for categorical encoding and train/test splitting."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ridgeway.operators.preparation import encode_categories
from ridgeway.operators.splits import approximate_split, exact_split
from ridgeway.plans import passengers
from tests.support import (
    as_dicts,
    assert_rows_equal,
    group_rows,
    deduplicate_rows,
    read_rows,
)


def test_unknown_category_raises_in_strict_mode_and_is_null_otherwise(spark):
    df = spark.createDataFrame([("it's",), (None,), ("other",)], "kind string")
    codes = {"kind": {"it's": 4}}
    assert_rows_equal(
        encode_categories(df, codes, strict=False), [(4,), (None,), (None,)]
    )
    with pytest.raises(PySparkException, match="no code for kind value other"):
        encode_categories(df, codes).collect()


@pytest.mark.parametrize(
    ("n", "share", "n_test"),
    [
        (0, 0.3, 0),
        (1, 0.3, 1),
        (10, 0.3, 3),
        (100, 0.07, 7),
        (9, 1, 9),
        (300_001, 0.3, 90_001),
    ],
)
def test_exact_split_rounds_test_set_size_up(spark, n, share, n_test):
    split = exact_split(spark.range(n), "id", share)
    assert (split.n_train, split.n_test) == (n - n_test, n_test)
    assert split.label(spark.range(n)).where("side = 'test'").count() == n_test


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).selectExpr("concat('key ', id) AS key")
    assert exact_split(df.repartition(1), "key") == exact_split(
        df.repartition(7), "key"
    )
    first, second = (
        set(df.where(exact_split(df, "key", seed=seed).is_test).collect())
        for seed in (1, 2)
    )
    assert 20 < len(first & second) < 70


def test_exact_split_rejects_duplicate_keys_and_invalid_fractions(spark):
    with pytest.raises(ValueError, match="unique key"):
        exact_split(spark.range(10).selectExpr("1 AS key"), "key")
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_split(spark.range(10), "id", 30)


def test_approximate_split_assigns_duplicate_keys_to_same_set(spark):
    split_df = approximate_split(
        spark.range(40_000).selectExpr("id div 2 AS key"), "key"
    )
    assert split_df.distinct().count() == 20_000
    assert split_df.where("side = 'test'").count() == pytest.approx(12_000, abs=500)


def test_passenger_split_is_independent_of_ids_and_column_values(result_of, folder):
    rows = sorted(
        deduplicate_rows(read_rows(folder, "passengers")),
        key=lambda row: row["passenger_id"],
    )
    result = as_dicts(result_of(passengers.train_test_split))
    test_ids = {row["passenger_id"] for row in result if row["side"] == "test"}
    assert len(result) == len(rows) and len(test_ids) == -(-3 * len(rows) // 10)
    assert {(row["n_train"], row["n_test"]) for row in result} == {
        (len(rows) - len(test_ids), len(test_ids))
    }
    groups = [rows[start : start + 1000] for start in range(0, len(rows), 1000)]
    groups += [
        group
        for column in ("sex", "survived", "pclass")
        for group in group_rows(rows, column).values()
    ]
    for group in groups:
        assert (
            len(group) < 1000
            or 0.24 < np.mean([row["passenger_id"] in test_ids for row in group]) < 0.36
        )
