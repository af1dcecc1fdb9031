"""Base framework for incremental jobs: process each row exactly once and commit all outputs atomically.

Each merged batch is written to a `batch-<number>` directory containing its changes to each table and the IDs
it processed. The directory is committed with a single rename, so batches are atomic. Replaying a batch after
a restart is idempotent because its IDs are already recorded.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridgeway.functions.sql import named_exprs
from ridgeway.runtime.files import Folder, ManagedFolder
from ridgeway.runtime.parallel import run_concurrently
from ridgeway.runtime.scratch import Snapshot, write_snapshot, temporary_snapshots
from ridgeway.sources.tables import Table

# Every 16th batch compacts the keyed rows of the previous 15, every 256th those of the previous 255, and so on.
# The number of directories a reader opens therefore grows logarithmically with the batch count.
COMPACTION = 16

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputTable:
    """A table maintained by an incremental job. Rows are upserted if `key` is set, and appended otherwise."""

    name: str
    schema: str
    key: tuple[str, ...] = ()


class IncrementalJob(ABC):
    """Base class for incremental jobs.

    Subclasses set `source`, whose first column is the row ID, and implement `update`.

    `arrival` names a column that increases roughly in arrival order. Duplicates share its value, so deduplication
    reads only the stored IDs within a batch's `arrival` range and needs no watermark or in-memory state.
    """

    source: Table
    arrival: str

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._folder = Folder(spark, output)
        self._id = next(iter(self.source.columns))
        self._seen = OutputTable(
            "seen", f"{self._id} bigint, arrival {self.source.columns[self.arrival]}"
        )
        self._own_batches: dict[int, ManagedFolder] = {}

    @abstractmethod
    def update(self, rows: DataFrame) -> Mapping[OutputTable, DataFrame]:
        """Return the rows to append or upsert for each output table. `rows` contains only unprocessed rows."""

    def follow(
        self, path: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Stream Parquet files from `path` with trigger interval `every`, or with `availableNow` if it is unset."""
        reader = self.spark.readStream.schema(self.source.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # The file stream source requires a directory or glob, so express a single file as a glob.
        parent, _, name = path.rstrip("/").rpartition("/")
        stream_df = reader.parquet(
            f"{parent or '.'}/{{{name}}}"
            if Folder(self.spark, path).is_file()
            else path
        )
        return (
            stream_df.writeStream.foreachBatch(lambda rows, _: self.merge(rows))
            .option("checkpointLocation", self._folder.child("_progress"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, path: str, max_files: int | None = None) -> None:
        """Process the files added to `path` since the last run, then stop."""
        self.follow(path, max_files=max_files).awaitTermination()

    def merge(self, rows: DataFrame) -> None:
        """Commit unprocessed rows as a new batch. Concurrent writers to the same output are not supported."""
        number = self._last_batch() + 1
        with temporary_snapshots(self.spark):
            unseen = self._unseen(rows, is_first=number == 1)
            if not unseen.measured["rows"]:
                return
            changes = {
                **self.update(unseen.rows),
                self._seen: self._identify(unseen.rows),
            }
            staging_dir = ManagedFolder(
                self.spark, self._folder.child(f"_draft-{uuid.uuid4().hex}")
            )
            run_concurrently(
                self.spark,
                *(
                    partial(self._write, staging_dir, number, *change)
                    for change in changes.items()
                ),
            )
            staging_dir.publish_in(self._folder, _batch_name(number))
        log.info(
            "merged %d new rows into %s", unseen.measured["rows"], staging_dir.path
        )

        # Delete table data superseded by compaction, but only from batches that this run wrote.
        self._own_batches[number] = staging_dir
        for superseded_dir in map(
            self._own_batches.pop,
            self._own_batches.keys() - _get_covering_batches(number),
        ):
            for output in filter(self._is_compacted, changes):
                superseded_dir.remove(output.name)

    def read(self, output: OutputTable, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows of an output table, optionally filtered by a semi join with `keys_df`.

        The min/max range of the first column of `keys_df` is pushed down to the scan. For a timestamp column,
        this skips historical files outside the batch's time range.
        """
        last_batch = self._last_batch()
        batch_numbers = (
            _get_covering_batches(last_batch)
            if self._is_compacted(output)
            else range(1, last_batch + 1)
        )
        df = self._scan(output, batch_numbers)
        if keys_df is not None and batch_numbers:
            range_col = keys_df.columns[0]
            low, high = keys_df.selectExpr(
                f"string(min({range_col}))", f"string(max({range_col}))"
            ).first()
            in_range_df = df.where(df[range_col].between(low, high))
            df = in_range_df.join(keys_df, keys_df.columns, "left_semi").select(
                *df.columns
            )
        return (_get_latest_records(df, output) if len(batch_numbers) > 1 else df).drop(
            "_batch"
        )

    def accumulate(
        self, output: OutputTable, increments_df: DataFrame, **aggregates: str
    ) -> DataFrame:
        """Aggregate `increments_df` (one row per key) with the matching stored rows, summing values by default."""
        existing_df = self.read(output, increments_df.select(*output.key))
        exprs = {
            name: f"sum({name})"
            for name in existing_df.columns
            if name not in output.key
        } | aggregates
        return (
            existing_df.unionByName(increments_df, allowMissingColumns=True)
            .groupBy(*output.key)
            .agg(*named_exprs(**exprs))
        )

    def _unseen(self, rows: DataFrame, is_first: bool) -> Snapshot:
        """Snapshot the new, deduplicated rows. IDs are compared first to avoid shuffling or storing processed rows."""
        if not is_first:
            ids_df = write_snapshot(self._identify(rows).distinct()).rows
            new_ids_df = write_snapshot(
                ids_df.join(self.read(self._seen, ids_df), self._id, "left_anti")
            ).rows
            rows = rows.join(new_ids_df, self._id, "left_semi")
        # Repartition before deduplicating so that scan tasks don't build a hash table of every row they read.
        return write_snapshot(rows.repartition(self._id).distinct(), rows="count(*)")

    def _identify(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(f"{self.arrival} AS arrival", self._id)

    def _write(
        self, staging_dir: Folder, number: int, output: OutputTable, rows: DataFrame
    ) -> None:
        batches_to_compact = (
            _get_covering_batches(number - 1, after=number - _compaction_span(number))
            if self._is_compacted(output)
            else []
        )
        rows = self._scan(output, batches_to_compact).unionByName(
            rows.selectExpr("*", f"{number}L AS _batch")
        )
        (
            _get_latest_records(rows, output) if batches_to_compact else rows
        ).write.parquet(staging_dir.child(output.name))

    def _scan(self, output: OutputTable, batch_numbers: Sequence[int]) -> DataFrame:
        schema = f"{output.schema}, _batch bigint"
        if not batch_numbers:
            return self.spark.createDataFrame([], schema).where("false")
        paths = (
            self._folder.child(f"{_batch_name(number)}/{output.name}")
            for number in batch_numbers
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _is_compacted(self, output: OutputTable) -> bool:
        return bool(output.key) or output == self._seen

    def _last_batch(self) -> int:
        """Find the last batch number by exponential search. Numbers are contiguous, so no listing is needed."""
        last_batch, stride = 0, 1
        while stride:
            if self._folder.has(_batch_name(last_batch + stride)):
                last_batch = last_batch + stride
                stride = 2 * stride
            else:
                stride //= 2
        return last_batch


def _batch_name(number: int) -> str:
    return f"batch-{number:09d}"


def _compaction_span(number: int) -> int:
    """Return how many batches are covered by a batch's compacted tables, including the batch itself."""
    return (
        COMPACTION * _compaction_span(number // COMPACTION)
        if number % COMPACTION == 0
        else 1
    )


def _get_covering_batches(last: int, after: int = 0) -> list[int]:
    """Return the minimal list of batches whose compacted tables cover the range (`after`, `last`]."""
    return (
        [last, *_get_covering_batches(last - _compaction_span(last), after)]
        if last > after
        else []
    )


def _get_latest_records(rows: DataFrame, output: OutputTable) -> DataFrame:
    if not output.key:
        return rows
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(output.key)} ORDER BY _batch DESC) AS _rank"
    return rows.selectExpr("*", rank_expr).where("_rank = 1").drop("_rank")
