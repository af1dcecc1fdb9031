"""Read inputs without a declared schema: CSV files with a header row, or Parquet tables."""

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from ridgeway.functions.sql import literal, literals, quoted
from ridgeway.functions.text import is_integer, parse_decimal
from ridgeway.sources.inputs import NULL_MARKERS, Input, csv_fields

# Default name for a column with an empty header, which is typically the row key.
UNNAMED_COLUMN = "row_key"

_TYPES = ("bigint", "double", "string")
_NOT_FINITE = literal(r"(?i)\A *(nan|[+-]?inf(inity)?) *\z")


def infer_csv(
    spark: SparkSession,
    path: str,
    as_text: Container[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, adding `read_error` and `raw_line` for malformed records.

    Infers the narrowest type (bigint, double or string) for each column in one full pass. Columns in `as_text` stay
    strings. Empty fields and `NA` are read as null and, unlike in Spark's schema inference, fit any type.
    """
    header, raw_df = csv_fields(spark, path, multi_line)
    exprs = {
        name
        or UNNAMED_COLUMN: f"IF(trim(fields[{position}]) IN ({literals(NULL_MARKERS)}), NULL, fields[{position}])"
        for position, name in enumerate(header)
    }
    type_ranks = (
        raw_df.where("malformed IS NULL")
        .selectExpr(*(f"max({_width(expr)})" for expr in exprs.values()))
        .first()
    )
    cast_exprs = (
        f"try_cast({expr} AS {'string' if name in as_text else _TYPES[type_rank or 0]}) AS {quoted(name)}"
        for (name, expr), type_rank in zip(exprs.items(), type_ranks)
    )
    return raw_df.selectExpr(
        *cast_exprs,
        "nvl2(malformed, 'malformed_line', NULL) AS read_error",
        "malformed AS raw_line",
    )


def read_any(spark: SparkSession, source: Input) -> DataFrame:
    """Read all columns of an input, adding `read_error` and `raw_line` as `read_input` does."""
    if source.format == "csv":
        renames = {
            header or UNNAMED_COLUMN: column
            for column, header in source.headers.items()
        }
        return infer_csv(spark, source.path).withColumnsRenamed(renames)
    return spark.read.parquet(source.path).selectExpr(
        "*", "string(NULL) AS read_error", "string(NULL) AS raw_line"
    )


def require_columns(
    df: DataFrame, required: Sequence[str], numeric: Sequence[str]
) -> None:
    """Raise `ValueError` if a `required` or `numeric` column is missing, or a `numeric` column is not numeric."""
    if missing := [name for name in (*required, *numeric) if name not in df.columns]:
        raise ValueError(f"the input has no column named {', '.join(missing)}")
    if non_numeric := [
        name
        for name in numeric
        if not isinstance(df.schema[name].dataType, NumericType)
    ]:
        raise ValueError(f"these columns are not numeric: {', '.join(non_numeric)}")


def _width(expr: str) -> str:
    """Return a SQL expression for the index in `_TYPES` of the narrowest type that can represent a value."""
    return f"""CASE WHEN {expr} IS NULL OR ({is_integer(expr)} AND try_cast({expr} AS bigint) IS NOT NULL) THEN 0
                    WHEN {parse_decimal(expr)} IS NOT NULL OR {expr} RLIKE {_NOT_FINITE} THEN 1 ELSE 2 END"""
