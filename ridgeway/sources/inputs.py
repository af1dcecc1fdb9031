"""Read job inputs (Parquet tables or CSV files with a header row) using a declared schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ridgeway.functions.sql import first_match, literals
from ridgeway.sources.tables import Table

# Field values that are read as null.
NULL_MARKERS = ("", "NA")


@dataclass(frozen=True)
class Input:
    """The location and format of a job input.

    CSV headers are matched to declared columns regardless of case and order. `headers` maps a declared
    column to its CSV header when the names differ; use "" for an unnamed key column.
    """

    path: str
    format: str = "parquet"
    headers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.format not in ("parquet", "csv"):
            raise ValueError(f"unknown input format: {self.format}")


def read_input(spark: SparkSession, source: Input, table: Table) -> DataFrame:
    """Read the table's columns, plus `read_error` and `raw_line`, which are set for CSV lines that fail to parse."""
    if source.format == "csv":
        return read_csv(spark, source.path, table, source.headers)
    df = read_parquet(spark, source.path, table)
    return df.selectExpr("*", "string(NULL) AS read_error", "string(NULL) AS raw_line")


def split_valid_and_rejected(
    df: DataFrame, reason_expr: str
) -> tuple[DataFrame, DataFrame]:
    """Split the output of `read_input` into valid rows and rejected rows with a `reason` column.

    `reason_expr` is a SQL expression that returns the rejection reason for a parsed row, or null if it is valid.
    """
    checked_df = df.selectExpr(
        "* EXCEPT (read_error)", f"coalesce(read_error, {reason_expr}) AS _reason"
    )
    rejected_df = checked_df.where("_reason IS NOT NULL").withColumnsRenamed(
        {"reason": "given_reason", "_reason": "reason"}
    )
    return checked_df.where("_reason IS NULL").drop("_reason", "raw_line"), rejected_df


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    table.check_columns(spark.read.parquet(path).columns, path)
    return spark.read.schema(table.schema).parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files of any size that share a header. A header mismatch fails the job."""
    csv_columns, raw_df = csv_fields(spark, path)
    positions = _column_positions(csv_columns, table, headers or {})
    table.check_columns(positions, path)
    cast_exprs = []
    error_conditions = {"malformed_line": "malformed IS NOT NULL"}
    for column, dtype in table.columns.items():
        expr = f"fields[{positions[column]}]" if column in positions else "string(NULL)"
        expr = f"IF({expr} IN ({literals(NULL_MARKERS)}), NULL, {expr})"
        cast_exprs.append(f"try_cast({expr} AS {dtype}) AS {column}")
        error_conditions[f"unreadable_{column}"] = (
            f"{expr} IS NOT NULL AND try_cast({expr} AS {dtype}) IS NULL"
        )
    raw_line_expr = (
        "IF(read_error IS NULL, NULL, coalesce(malformed, array_join(fields, ',', '')))"
    )
    checked_df = raw_df.selectExpr(
        "*", f"{first_match(error_conditions)} AS read_error"
    )
    return checked_df.selectExpr(
        *cast_exprs, "read_error", f"{raw_line_expr} AS raw_line"
    )


def csv_fields(
    spark: SparkSession, path: str, multi_line: bool = False
) -> tuple[list[str], DataFrame]:
    """Return the CSV header and a DataFrame with the `fields` of each record.

    `malformed` holds the raw record if its field count is wrong. Quoted fields may contain line breaks only
    with `multi_line`, which prevents Spark from splitting a file across tasks.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    indexed_columns = enumerate(spark.read.options(**options).csv(path).columns)
    csv_columns = [
        "" if name == f"_c{position}" else name for position, name in indexed_columns
    ]
    fields = [f"field_{position}" for position in range(len(csv_columns))]
    lines = spark.read.options(**options, columnNameOfCorruptRecord="_malformed")
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*csv_columns, "_malformed"]]
    )
    lines = lines.schema(string_schema).csv(path).toDF(*fields, "malformed")
    # Spark only validates the field count when it parses every field; explode prevents column pruning.
    return csv_columns, lines.selectExpr(
        f"explode(array(array({', '.join(fields)}))) AS fields", "malformed"
    )


def _column_positions(
    csv_columns: list[str], table: Table, headers: Mapping[str, str]
) -> dict[str, int]:
    actual = [name.lower() for name in csv_columns]
    expected = {column: headers.get(column, column).lower() for column in table.columns}
    return {
        column: actual.index(header)
        for column, header in expected.items()
        if header in actual
    }
