"""Tests for query plan and runtime properties that matter at cluster scale."""

import re
import time

import pytest

from ridgeway.operators import roc
from ridgeway.operators.paths import validate_paths_against_requests, compute_path_costs
from ridgeway.operators.requests import validate
from ridgeway.operators.residuals import residual_statistics
from ridgeway.operators.scoring import predict_linear
from ridgeway.plans import (
    advertising,
    grids,
    passengers,
    schedules,
    series,
    tours,
    trips,
)
from ridgeway.runtime import scratch
from ridgeway.runtime.files import ManagedFolder
from ridgeway.sources.tables import TOURS
from tests.support import configured, write_table

# Disable automatic broadcast joins and lower the AQE thresholds so that test-sized data triggers skew handling.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(rows):
    rows.toArrow()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(node):
    """Return the number of rows written by each shuffle in the executed plan rooted at `node`."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return get_shuffle_row_counts(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return get_shuffle_row_counts(node.plan())
    counts = (
        [node.metrics().apply("shuffleRecordsWritten").value()]
        if node_type == "ShuffleExchangeExec"
        else []
    )
    return sum(
        (
            get_shuffle_row_counts(node.children().apply(i))
            for i in range(node.children().size())
        ),
        counts,
    )


def score_by_group(rows, keys):
    coefficients = keys.selectExpr("key", "'x' AS term", "2D AS estimate")
    return predict_linear(
        rows.selectExpr("key", "sqrt(id) AS x"), coefficients, ["x"], ["key"]
    )


def validate_requests(rows, keys):
    requests = rows.selectExpr(
        "xxhash64(id) AS request_id", "string(id % 999) AS origin", "key AS goal"
    )
    return validate(requests, keys.selectExpr("key AS town", "0 AS x", "0 AS y"))


def cost_paths(rows, keys):
    roads = (
        keys.selectExpr("key AS town_a", "'z' AS town_b")
        .groupBy("town_a", "town_b")
        .count()
    )
    paths = rows.selectExpr("xxhash64(id) AS trip_id", "array(key, 'z') AS path")
    return compute_path_costs(paths, roads.withColumnRenamed("count", "distance"))


def audit_paths(rows, keys):
    paths = rows.selectExpr(
        "xxhash64(id) AS trip_id",
        "key AS request_id",
        "array('a', string(id), 'z') AS path",
    )
    requests = keys.selectExpr("key AS request_id", "'a' AS origin", "'z' AS goal")
    return validate_paths_against_requests(
        paths,
        requests,
        keys.selectExpr("key AS town_a", "'z' AS town_b", "1 AS distance"),
        "trip_id",
    )


@pytest.mark.parametrize(
    "lookup", [score_by_group, validate_requests, cost_paths, audit_paths]
)
def test_hot_key_triggers_skew_join_optimization(spark, lookup):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "string(IF(id % 3 = 0, 0, id % 9001)) AS key"
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            lookup(df, spark.range(9001).selectExpr("string(id) AS key"))
        )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (advertising.ols_fit_stats, 1),
        (advertising.ols_channel_selection, 1),
        (advertising.gradient_descent_multi, 1),
        (series.learning_rate_sweep, 1),
        (schedules.weekly_phase_load, 1),
        (schedules.schedule_overruns, 0),
        (tours.tour_cost, 0),
        (grids.grid_local_peaks, 0),
        (grids.grid_basins, 0),
    ],
)
def test_query_scans_once_without_extra_shuffles(
    spark, awkward_folder, query, shuffles
):
    plan = get_final_plan(query(spark, awkward_folder))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (trips.expand_frontier, "trips", 1),
        (passengers.train_test_split, "passengers", 0),
    ],
)
def test_input_is_preprocessed_once(spark, awkward_folder, query, table, scans):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            get_final_plan(query(spark, awkward_folder)).count(f"/{table}.parquet")
            == scans
        )


@pytest.mark.parametrize(
    "operator",
    [
        lambda rows: roc.roc_area(roc.rank_score_thresholds(rows, ["key"])),
        lambda rows: roc.roc_curve(roc.rank_score_thresholds(rows, ["key"])),
        lambda rows: residual_statistics(rows, ["id"], ["key"]),
    ],
    ids=["roc_area", "roc_curve", "residual_statistics"],
)
def test_sorting_uses_single_full_shuffle(spark, operator):
    columns = (
        "id",
        "id % 3 AS key",
        "sin(id) AS score",
        "int(id % 2) AS actual",
        "cos(id) AS residual",
    )
    result = operator(spark.range(20_000).selectExpr(*columns))
    result.collect()
    assert [
        n
        for n in get_shuffle_row_counts(result._jdf.queryExecution().executedPlan())
        if n > 1000
    ] == [20_000]


def test_tour_cost_runtime_scales_linearly_with_stop_count(spark, tmp_path):
    def time_tour_cost(n_tours, n_stops):
        locations = {f"stop {i}": (i, 0) for i in range(n_stops)}
        folder = tmp_path / str(n_tours)
        write_table(
            TOURS,
            TOURS.path(folder),
            [(i, list(locations), locations, None, None) for i in range(n_tours)],
        )
        start_time = time.perf_counter()
        assert {
            row.tour_length for row in tours.tour_cost(spark, str(folder)).collect()
        } == {2 * (n_stops - 1)}
        return time.perf_counter() - start_time

    baseline_seconds = time_tour_cost(400, 100)
    assert time_tour_cost(1, 40_000) < 10 * baseline_seconds


def test_model_fit_prunes_unused_columns(spark, awkward_folder):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_final_plan(advertising.ols_multiple(spark, awkward_folder)),
    )
    assert re.findall(r"(\w+)#", columns) == ["brand_id", "tv", "radio", "units_sold"]


def test_scratch_tables_use_shared_directory_and_cleanup_preserves_other_files(
    spark, tmp_path, monkeypatch
):
    scratch.checkpoint(spark.range(1))
    (tmp_path / "someone else's").touch()
    monkeypatch.setattr(scratch, "_folders", {})
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    snapshot = scratch.write_snapshot(spark.range(5), total="sum(id)")
    assert snapshot.measured == {"total": 10} and all(
        str(tmp_path) in path for path in snapshot.rows.inputFiles()
    )
    scratch.cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_scratch_path_raises_on_cluster_without_checkpoint_directory(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "_folders", {})
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "anything")
