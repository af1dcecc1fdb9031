import os
from functools import cache, partial

import pytest

from ridgeway import cli
from ridgeway.runtime.scratch import cleanup_scratch
from ridgeway.runtime.session import build_session
from tests import awkward_tables
from tests.support import ALL_TABLES, QueryResults, as_dicts, write_table


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose date arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Fail any query whose optimised plan contains an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    for table in ALL_TABLES:
        write_table(
            table, table.path(folder), getattr(awkward_tables, table.name)(), files=2
        )
    return folder


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ALL_TABLES:
        write_table(table, table.path(folder), [])
    return folder


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Run each query test against both the sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="session")
def results(spark):
    return cache(partial(QueryResults, spark))


@pytest.fixture
def result_of(results, folder):
    return results(folder)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command with a temporary output folder and returns a reader for its tables."""

    def run_command(*arguments):
        options = cli.build_parser().parse_args(
            [*map(str, arguments), "--output", str(tmp_path / "out")]
        )
        cli.run(spark, options)
        return lambda name: as_dicts(spark.read.parquet(str(tmp_path / "out" / name)))

    return run_command
