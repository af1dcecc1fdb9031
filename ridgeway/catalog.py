"""Registry of the built-in queries exposed by the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridgeway import plans
from ridgeway.sources.outputs import JobOutput

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return the public functions of every module in `ridgeway.plans`, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and not name.startswith("_")
            ):
                registry[name] = member
    return registry


def format_query_help() -> str:
    return "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in queries().items()
    )


def save_query(spark: SparkSession, name: str, tables: str, output: str) -> JobOutput:
    """Run a built-in query on a folder of input tables.

    Writes one table, named after the query.
    """
    if name not in queries():
        raise ValueError(f"there is no query named {name}")
    out = JobOutput(spark, output, name, [tables])
    out.table(name, lambda: queries()[name](spark, tables))
    return out
