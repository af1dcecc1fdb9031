"""Materialize intermediate results on shared storage so that job progress survives executor loss.

All data is written under `spark.checkpoint.dir`.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridgeway.runtime.files import ManagedFolder

_folders: dict[str, ManagedFolder] = {}
_lock = threading.Lock()
_temporary: ContextVar[list[str]] = ContextVar("temporary")


@dataclass(frozen=True)
class Snapshot:
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    measured: dict[str, Any]
    name: str

    def discard(self) -> None:
        """Delete the table's files. `rows` must not be read afterwards."""
        _get_scratch_folder(self.rows.sparkSession).remove(self.name)


def write_snapshot(rows: DataFrame, /, **metrics: str) -> Snapshot:
    """Write `rows` as a scratch table, evaluating the SQL aggregates in `metrics` in the same pass.

    Iterative jobs use this to truncate lineage. A written table gives Spark accurate size statistics for
    planning broadcast joins, whereas a checkpoint inherits an estimate whose error compounds with every join.
    """
    spark = rows.sparkSession
    name = f"table-{uuid.uuid4().hex}"
    path = _get_scratch_folder(spark).child(name)
    observation = Observation()
    _temporary.get([]).append(name)
    if metrics:
        rows = rows.observe(
            observation,
            *(F.expr(f"{expr} AS {alias}") for alias, expr in metrics.items()),
        )
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return Snapshot(
        spark.read.schema(rows.schema).parquet(path),
        observation.get if metrics else {},
        name,
    )


@contextmanager
def temporary_snapshots(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the snapshots that the current thread wrote within this context."""
    token = _temporary.set([])
    try:
        yield
    finally:
        for name in _temporary.get():
            _get_scratch_folder(spark).remove(name)
        _temporary.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of `rows` so that multiple branches of a plan can reuse the result."""
    _get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    return _get_scratch_folder(spark).child(f"{label}-{uuid.uuid4().hex}")


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch tables. Call only after all results are saved."""
    with _lock:
        folder = _folders.pop(spark.sparkContext.applicationId, None)
    if folder:
        folder.remove()


def _get_scratch_folder(spark: SparkSession) -> ManagedFolder:
    sc = spark.sparkContext
    app_id = sc.applicationId
    with _lock:
        if app_id not in _folders:
            shared_dir = _resolve_shared_folder(spark)
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(shared_dir)
            _folders[app_id] = ManagedFolder(
                spark, f"{shared_dir.rstrip('/')}/ridgeway-{uuid.uuid4().hex}"
            )
        return _folders[app_id]


def _resolve_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.mkdtemp(prefix="ridgeway-")
