"""Tests that incremental jobs produce the same tables regardless of batching and recover after a restart."""

import os
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridgeway.datasets.passengers import fit_survival_model
from ridgeway.plans import scores_sql
from ridgeway.runtime.files import Folder
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.tables import PASSENGERS, ROAD_LISTS, SCORE_LOG, TOWNS
from ridgeway.streaming import incremental
from ridgeway.streaming.economy import AreaModels, EconomyFigures
from ridgeway.streaming.incremental import OutputTable
from ridgeway.streaming.models import BrandModels, DailyConfusion, PassengerScoring
from ridgeway.streaming.traffic import RequestValidation, RoadUsage, RouteAnswers
from tests import awkward_tables
from tests.support import assert_rows_equal, run_sql, write_table

JOBS = [
    AreaModels,
    BrandModels,
    DailyConfusion,
    PassengerScoring,
    RequestValidation,
    RouteAnswers,
    RoadUsage,
]


def split_into_random_batches(table, n_batches):
    rows = getattr(awkward_tables, table.name)()
    random.Random(0).shuffle(rows)
    return [rows[i::n_batches] for i in range(n_batches)]


@pytest.fixture(scope="module")
def static_inputs(spark, awkward_folder, tmp_path_factory):
    coefficients_path = str(tmp_path_factory.mktemp("model") / "coefficients")
    fit_survival_model(
        PASSENGERS.read(spark, awkward_folder)
    ).coefficients().write.parquet(coefficients_path)
    road_map_paths = [TOWNS.path(awkward_folder), ROAD_LISTS.path(awkward_folder)]
    return {
        PassengerScoring: [coefficients_path],
        RequestValidation: road_map_paths[:1],
        RouteAnswers: road_map_paths,
        RoadUsage: road_map_paths,
    }


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_batches_with_restarts_match_single_batch(
    spark, awkward_folder, static_inputs, tmp_path, job
):
    batch_job = job(spark, str(tmp_path / "whole"), *static_inputs.get(job, []))
    batch_job.merge(job.source.read(spark, awkward_folder))

    first, second, third = split_into_random_batches(job.source, 3)
    for new_batches in ([first], [second + first[:2], third]):
        for rows in new_batches:
            write_table(job.source, tmp_path / "landing", rows)
        streaming_job = job(
            spark, str(tmp_path / "streamed"), *static_inputs.get(job, [])
        )
        streaming_job.catch_up(str(tmp_path / "landing"), max_files=1)

    assert len(list((tmp_path / "streamed").glob("batch-*"))) == 3
    for output in (getattr(job, name) for name in dir(job)):
        if isinstance(output, OutputTable):
            columns = [
                name
                for name, dtype in batch_job.read(output).dtypes
                if not dtype.startswith("array")
            ]
            assert not batch_job.read(output).isEmpty()
            assert_rows_equal(
                streaming_job.read(output).select(columns),
                batch_job.read(output).select(columns),
            )


@pytest.mark.parametrize("published", [False, True])
def test_recovers_from_failure_before_or_after_commit(
    spark, awkward_folder, tmp_path, monkeypatch, published
):
    publish = Folder.publish

    def fail_on_second_batch(folder, staging_dir, name):
        if published or not name.endswith("2"):
            publish(folder, staging_dir, name)
        if name.endswith("2"):
            raise OSError("stopped for the test")

    job = DailyConfusion(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish", fail_on_second_batch)
        job.catch_up(SCORE_LOG.path(awkward_folder), max_files=1)
    job.catch_up(SCORE_LOG.path(awkward_folder), max_files=1)
    assert_rows_equal(
        job.read(job.DAYS), run_sql(awkward_folder, scores_sql.STREAM_DAILY_CONFUSION)
    )


def test_compacted_batches_supersede_earlier_batches(
    spark, awkward_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "COMPACTION", 2)
    job = DailyConfusion(spark, str(tmp_path))
    batches = split_into_random_batches(SCORE_LOG, 5)
    for rows in [*batches, batches[0]]:
        job.merge(spark.createDataFrame(rows, SCORE_LOG.schema))
    daily_df = job.read(job.DAYS)
    assert {path.split("/")[-3] for path in daily_df.inputFiles()} == {
        "batch-000000004",
        "batch-000000005",
    }
    assert_rows_equal(
        daily_df, run_sql(awkward_folder, scores_sql.STREAM_DAILY_CONFUSION)
    )

    filtered_df = job.read(
        job.DAYS, spark.createDataFrame([(date(2024, 3, 12),)], ["day"])
    )
    assert_rows_equal(filtered_df, daily_df.where("day = '2024-03-12'"))
    assert (
        "GreaterThanOrEqual(day,2024-03-12)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_updates_use_adaptive_execution_for_skew_handling(
    spark, awkward_folder, tmp_path
):
    plans = []

    class PlanRecordingJob(DailyConfusion):
        def update(self, df):
            plans.append(df.distinct()._jdf.queryExecution().executedPlan().toString())
            return super().update(df)

    PlanRecordingJob(spark, str(tmp_path)).catch_up(SCORE_LOG.path(awkward_folder))
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_running_stream_ingests_new_files(spark, tmp_path):
    job = DailyConfusion(spark, str(tmp_path / "out"))
    landing_dir = write_table(SCORE_LOG, tmp_path / "landing", [])
    query = job.follow(landing_dir, every="100 milliseconds")
    try:
        for n_rows, row in enumerate(awkward_tables.score_log()[:2], 1):
            (staged_file,) = os.scandir(
                write_table(SCORE_LOG, tmp_path / f"upload-{n_rows}", [row])
            )
            os.link(staged_file.path, f"{landing_dir}/{staged_file.name}")
            # The first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                job.read(job.DAYS).selectExpr("sum(tn + fp + fn + tp)").first()[0]
                == n_rows
            )
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("kind", "n_batches"), [(EconomyFigures, 20), (RouteAnswers, 1)]
)
def test_batches_clean_up_scratch_tables_and_compaction_deletes_superseded_data(
    spark, awkward_folder, tmp_path, kind, n_batches
):
    if kind is RouteAnswers:
        job = kind(
            spark,
            str(tmp_path),
            TOWNS.path(awkward_folder),
            ROAD_LISTS.path(awkward_folder),
        )
    else:
        job = kind(spark, str(tmp_path))
    df = kind.source.read(spark, awkward_folder)
    scratch_dir = Path(scratch_path(spark, "probe")).parent
    key = df.columns[0]
    initial_paths = set(scratch_dir.iterdir())
    for batch_id in range(n_batches):
        job.merge(df.withColumn(key, F.xxhash64(key, F.lit(batch_id))))
        assert set(scratch_dir.iterdir()) == initial_paths
    assert len(list(tmp_path.glob("batch-*/quarantine"))) == n_batches
    assert len(list(tmp_path.glob("batch-*/seen"))) == sum(
        divmod(n_batches, incremental.COMPACTION)
    )
