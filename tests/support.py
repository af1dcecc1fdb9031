"""Helpers for reading and writing test tables without Spark, and for comparing results."""

import math
import os
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgeway.catalog import queries
from ridgeway.runtime.scratch import checkpoint
from ridgeway.sources import tables

ALL_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.Table)
]


class QueryResults:
    """Cache query results for one folder. Small queries are latency-bound, so a module's queries run concurrently."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._outcomes = {}

    def __call__(self, query):
        if query not in self._outcomes:
            with ThreadPoolExecutor(6) as pool:
                for other in queries().values():
                    if other.__module__ == query.__module__:
                        self._outcomes[other] = pool.submit(
                            inheritable_thread_target(self._spark)(self._run), other
                        )
        return self._outcomes[query].result()

    def _run(self, query):
        return checkpoint(query(self._spark, self._folder))


def write_table(table, path, rows, files=1):
    """Append rows, given as tuples, to the Parquet directory at `path`."""
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    os.makedirs(path, exist_ok=True)
    for part in range(files):
        records = [
            dict(zip(table.columns, row, strict=True)) for row in rows[part::files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            f"{path}/part-{part}-{uuid.uuid4().hex}.parquet",
        )
    return str(path)


@cache
def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist(maps_as_pydicts="strict")


def deduplicate_rows(rows):
    """Deduplicate resent rows by their first column, keeping the last occurrence."""
    return list({next(iter(row.values())): row for row in rows}.values())


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def is_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            if table.name in sql:
                connection.register(table.name, pq.read_table(table.path(folder)))
        return connection.sql(sql).to_arrow_table()


def as_dicts(result):
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_rows_equal(actual, expected, rel=1e-7, absolute=1e-9):
    """Assert that both inputs contain the same rows, ignoring order. Floats may differ by the given tolerances."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, rel, absolute) for a, b in zip(actual_row, expected_row)
        )
        assert is_equal, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sorted_tuples(rows):
    rows = as_dicts(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    tuples = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    return sorted(
        tuples,
        key=lambda row: [
            f"{v + 0:.5g}" if isinstance(v, float) else str(v) for v in row
        ],
    )


def _is_close(a, b, rel, absolute):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
