"""Tests that the weekly road usage aggregation scales its partition count with the number of legs."""

from ridgeway.runtime.parallel import parallelism
from ridgeway.sources.tables import ROAD_LISTS, TOWNS
from ridgeway.streaming import traffic


def test_skewed_road_is_aggregated_across_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(traffic, "TASK_LEGS", 30)
    towns_path = str(tmp_path / "towns")
    road_lists_path = str(tmp_path / "roads")
    n_tasks = 2 * parallelism(spark)
    spark.createDataFrame(
        [("a", 0, 0, None), ("b", 1, 0, None)], TOWNS.schema
    ).write.parquet(towns_path)
    spark.createDataFrame([("a", {"b": 1}, None)], ROAD_LISTS.schema).write.parquet(
        road_lists_path
    )
    trips = spark.range(10 * n_tasks).selectExpr(
        "id AS trip_id",
        "timestamp_ntz'2024-01-03' AS started_at",
        "array('a', 'b', 'a', 'b', 'c') AS visited",
    )
    job = traffic.RoadUsage(spark, str(tmp_path / "out"), towns_path, road_lists_path)
    changes = job.update(trips)
    assert [row[1:] for row in changes[job.WEEKS].collect()] == [
        ("a", "b", 30 * n_tasks, 10 * n_tasks)
    ]
    assert changes[job.WEEKS].rdd.getNumPartitions() == n_tasks
    assert changes[job.QUARANTINE].count() == 10 * n_tasks
