"""Tests for classifier metrics: a worked example, range slicing across many tasks, and approximation error bounds."""

import numpy as np
import pytest

from ridgeway.datasets.scores import classify_valid_scores
from ridgeway.operators import metrics, roc
from ridgeway.operators.ordering import assign_range_slices
from ridgeway.plans import scores, scores_sql
from tests.support import (
    as_dicts,
    assert_rows_equal,
    configured,
    group_rows,
    is_finite,
    deduplicate_rows,
    read_rows,
    run_sql,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


def test_worked_example_with_a_tie_at_the_threshold(spark):
    df = classify_valid_scores(
        spark.createDataFrame(
            [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.8)], "actual int, score double"
        )
    )
    assert_rows_equal(metrics.accuracy(df), [(4, 3, 0.75, 0.5)])
    assert_rows_equal(
        metrics.confusion_matrix(df), [(0, 0, 1), (0, 1, 1), (1, 0, 0), (1, 1, 2)]
    )
    assert_rows_equal(roc.roc_area(roc.rank_score_thresholds(df)), [(2, 2, 0.875)])


def test_redundant_points_can_be_kept(spark):
    thresholds = roc.rank_score_thresholds(
        spark.range(10).selectExpr("id / 10 AS score", "int(id >= 5) AS actual")
    )
    curve_df = roc.roc_curve(thresholds).select("point", "tp", "fp")
    assert_rows_equal(curve_df, [(0, 0, 0), (1, 1, 0), (2, 5, 0), (3, 5, 5)])
    assert roc.roc_curve(thresholds, drop_redundant=False).count() == 11


@pytest.mark.parametrize("name", ["roc_curve", "roc_auc", "best_threshold"])
def test_metrics_match_sql_when_model_spans_many_slices(spark, awkward_folder, name):
    with configured(spark, MANY_PARTITIONS_CONF):
        result_df = getattr(scores, name)(spark, awkward_folder)
        assert_rows_equal(
            result_df, run_sql(awkward_folder, getattr(scores_sql, name.upper()))
        )


def test_ungrouped_order_is_preserved_across_slices(spark):
    with configured(spark, MANY_PARTITIONS_CONF):
        ordered = assign_range_slices(spark.range(500).repartition(5), ["id"])
        assert ordered.sliced.select("_slice").distinct().count() == 23
        result_df = ordered.with_next("id").with_running_sums(so_far="id").rows
        expected = [
            (n, n + 1 if n < 499 else None, n == 0, n * (n + 1) // 2, 124_750)
            for n in range(500)
        ]
        assert_rows_equal(
            result_df.select("id", "next_id", "is_first", "so_far", "total_so_far"),
            expected,
        )
        squares = assign_range_slices(
            spark.range(500).selectExpr("id", "id * id AS square"), ["id"]
        )
        assert_rows_equal(
            squares.squared_steps("square"),
            [(sum((2 * n + 1) ** 2 for n in range(499)),)],
        )


def test_slices_are_balanced_and_ordered_with_skew_and_edge_case_keys(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'busy', concat('\"é', id % 50)) AS name",
        "CASE id % 7 WHEN 0 THEN double('nan') WHEN 1 THEN double('-inf') WHEN 2 THEN NULL ELSE sin(id) END AS level",
        "CAST(timestamp_micros(id) AS timestamp_ntz) AS at",
    )
    sliced_df = assign_range_slices(df, ["level", "at"], ["name"]).sliced.orderBy(
        "name", "level", "at"
    )
    slice_ids = sliced_df.toArrow()["_slice"].to_numpy()
    assert (np.diff(slice_ids) >= 0).all() and np.bincount(
        slice_ids
    ).max() < 1.5 * 30_000 / 8


def test_approximate_auc_is_within_tolerance(result_of, folder):
    assert_rows_equal(
        result_of(scores.approx_roc_auc),
        run_sql(folder, scores_sql.ROC_AUC),
        absolute=0.003,
    )


def test_approximate_auc_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=7).selectExpr(
        "pmod(hash(id), 1000003) / 1000003 AS chance",
        "IF(chance > 0.7, 1D, pow(chance, 40)) AS score",
        "int(pmod(hash(id, 1), 1000) < 1000 * chance) AS actual",
    )
    assert_rows_equal(
        roc.approximate_roc_area(df),
        roc.roc_area(roc.rank_score_thresholds(df)),
        absolute=0.003,
    )


def test_approximate_roc_curves_are_within_tolerance(result_of, folder):
    valid_rows = [
        row
        for row in deduplicate_rows(read_rows(folder, "score_log"))
        if is_finite(row["score"])
    ]
    curves = group_rows(
        as_dicts(result_of(scores.approx_roc_curve).orderBy("fpr_percent")), "model_id"
    )
    for model_id, rows in group_rows(valid_rows, "model_id").items():
        negatives, positives = (
            np.array([row["score"] for row in rows if row["actual"] == c])
            for c in (0, 1)
        )
        if not (negatives.size and positives.size):
            continue
        thresholds = np.append(positives, np.inf)[:, None]
        fpr, tpr = (negatives >= thresholds).mean(axis=1), (
            positives >= thresholds
        ).mean(axis=1)
        rates = [row["tpr"] for row in curves.pop(model_id)]
        assert len(rates) == 101 and rates == sorted(rates) and rates[-1] == 1
        for percent, rate in enumerate(rates):
            low, high = (
                tpr[fpr <= percent / 100 + shift].max(initial=0)
                for shift in (-0.002, 0.002)
            )
            assert low - 0.002 <= rate <= high + 0.002
    assert not curves
