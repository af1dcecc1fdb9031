"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and keywords are safe."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal.

    Floats become doubles, and strings are escaped to prevent Spark's `${variable}` substitution.
    """
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"double('{float(value)!r}')" if isinstance(value, float) else str(value)


def literals(values: Iterable[str | int | float]) -> str:
    return ", ".join(map(literal, values))


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def first_match(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the name of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise) if otherwise else 'NULL'} END"


def pushdown_barrier(select_list: str) -> str:
    """Wrap an expensive `<expression> AS <name>, ...` list in a single-row generator to block predicate pushdown.

    Catalyst inlines a plain projection into every filter that references it, but does not do so through a generator.
    """
    return f"inline_outer(array(struct({select_list})))"


def named_exprs(**exprs: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `agg`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in exprs.items()]
