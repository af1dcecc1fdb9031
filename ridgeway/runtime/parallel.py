"""Parallelism helpers: run independent Spark jobs concurrently and repartition small, compute-heavy data."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def once(build: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe function that calls `build` on first use and caches the result.

    `build` runs in a copy of the current context, so its scratch tables have the same lifetime as if it ran eagerly.
    """
    lock = threading.Lock()
    cached_build = cache(build)
    context = copy_context()

    def get_result() -> T:
        with lock:
            return context.run(cached_build)

    return get_result


def parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for wide shuffles, which is at least the default parallelism."""
    return max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan to use every core. Skips the shuffle if it already has enough partitions."""
    num_cores = parallelism(df.sparkSession)
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
