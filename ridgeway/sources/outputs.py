"""Resumable job outputs: each table is committed atomically and exactly once."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgeway.runtime.files import Folder
from ridgeway.runtime.parallel import run_concurrently

_MANIFEST = "_run.json"

log = logging.getLogger(__name__)


class JobOutput:
    """A job's output directory, with one Parquet table per subdirectory.

    Each table is written to a staging path and renamed on completion. A rerun reuses existing tables and
    builds the rest, so an interrupted job resumes where it stopped. Nothing is overwritten: a directory
    initialized with different inputs or parameters raises `FileExistsError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: str,
        inputs: Sequence[str],
        **parameters,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written: dict[str, DataFrame] = {}
        fingerprints = {
            source: Folder(spark, source).fingerprint() for source in inputs
        }
        self._claim(
            json.dumps(
                {"job": job, "inputs": fingerprints, **parameters},
                sort_keys=True,
                default=repr,
            )
        )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table `name`, calling `build` and writing the result only if it does not exist yet."""
        if self._folder.has(name):
            log.info("keeping %s from an earlier run", self._folder.child(name))
        else:
            df, staging_name = build(), _staging_name(name)
            df.write.parquet(self._folder.child(staging_name))
            self._folder.publish(staging_name, name)
            self._written[name] = self._spark.read.schema(df.schema).parquet(
                self._folder.child(name)
            )
            log.info("wrote %s", self._folder.child(name))
        return self.read(name)

    def tables(self, **builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Call `table` concurrently for several independent tables."""
        return run_concurrently(
            self._spark,
            *(partial(self.table, name, build) for name, build in builders.items()),
        )

    def read(self, name: str) -> DataFrame:
        if name in self._written:
            return self._written[name]
        return self._spark.read.parquet(self._folder.child(name))

    def _claim(self, manifest_json: str) -> None:
        if not self._folder.has(_MANIFEST):
            staging_name = _staging_name(_MANIFEST)
            self._folder.write_text(staging_name, manifest_json)
            self._folder.publish(staging_name, _MANIFEST)
        elif self._folder.read_text(_MANIFEST) != manifest_json:
            raise FileExistsError(
                f"{self._folder.path} holds the output of another job, input or parameter set; "
                "choose a new output folder"
            )


def _staging_name(name: str) -> str:
    return f"_draft-{name}-{uuid.uuid4().hex}"
