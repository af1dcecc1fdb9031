"""Read and parse deliveries: many small CSV files, each with its own header.

Spark's CSV source applies one header to a whole directory and does not track line numbers. Columns may be
reordered, omitted or added between files, so each file is loaded as one `csv_text` value and parsed in SQL.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ridgeway.functions.numeric import finite_or_null
from ridgeway.functions.sql import (
    pushdown_barrier,
    named_exprs,
    first_match,
    literal,
    literals,
)
from ridgeway.functions.text import is_integer, parse_decimal
from ridgeway.operators.combine import union_by_name
from ridgeway.runtime.files import Folder
from ridgeway.sources.inputs import NULL_MARKERS, Input, read_parquet
from ridgeway.sources.tables import ECONOMY_FILES

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
# A field with no embedded commas or quotes. Most lines contain only these and can be split on commas.
_PLAIN_FIELD = r'(?:"[^",]*+"|[^",]*+)'
_BYTE_ORDER_MARK = literal(r"\A\ufeff")
# Equivalent glob and regex patterns for CSV file names.
_CSV_NAMES = "*.[cC][sS][vV]{,.gz}"
_CSV_ENDING = literal("[.][cC][sS][vV]([.]gz)?$")


def read_deliveries(spark: SparkSession, source: Input) -> DataFrame:
    """Read one row per delivery from a Parquet table or a directory of `<area>/<name>.csv[.gz]` files.

    For a directory, `issued_at` is the file's modification time in UTC. `file_id` is a hash of that time, the content
    and the relative path, so file names can be reused across areas and revisions. `area_id` is the area name if it is
    numeric, or a hash otherwise. `file_no` is the file's base name if it is numeric.
    Non-CSV files have a null `csv_text` and their path in `skipped`.
    """
    if source.format == "parquet":
        return read_parquet(spark, source.path, ECONOMY_FILES)
    root_pattern = literal(
        f"^[^/]*(//[^/]*)?(/[^/]+){{{Folder(spark, source.path).depth()}}}"
    )
    mtime_micros = "unix_micros(_metadata.file_modification_time)"
    file_exprs = (
        f"regexp_replace(_metadata.file_path, {root_pattern}, '') AS file",
        f"TIMESTAMP_NTZ '1970-01-01' + {mtime_micros} * INTERVAL '0.000001' SECOND AS issued_at",
    )
    csv_df = spark.read.text(
        source.path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=_CSV_NAMES
    )
    listing_df = (
        spark.read.format("binaryFile")
        .load(source.path, recursiveFileLookup=True)
        .selectExpr(*file_exprs)
    )
    skipped_df = listing_df.where(f"file NOT RLIKE {_CSV_ENDING}").selectExpr(
        "*", "file AS skipped"
    )
    files_df = union_by_name(
        [csv_df.selectExpr(*file_exprs, "value AS csv_text"), skipped_df]
    )
    return files_df.selectExpr(
        "*", "regexp_replace(file, '/[^/]*$', '') AS area"
    ).selectExpr(
        "xxhash64(file, issued_at, csv_text) AS file_id",
        "coalesce(try_cast(substring_index(area, '/', -1) AS bigint), xxhash64(area)) AS area_id",
        "try_cast(substring_index(substring_index(file, '/', -1), '.', 1) AS bigint) AS file_no",
        *("issued_at", "csv_text", "skipped"),
    )


def split_records(files_df: DataFrame, numeric_cols: Mapping[str, str]) -> DataFrame:
    """Return one row per non-empty line after each file's header, keeping the file's other columns.

    `numeric_cols` maps output columns to source headers; values that are not valid decimals become null.
    `row_key` is the first field. `reason` is the rejection reason, or null for a valid line.
    Each `skipped` file produces one rejected row with its path as `line`.
    """
    file_cols = [
        column for column in files_df.columns if column not in ("csv_text", "skipped")
    ]
    positions = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1"
        for name in numeric_cols.values()
    )
    with_header_df = _with_header(files_df).selectExpr(
        "*", f"array({positions}) AS positions"
    )
    field_exprs = (
        f"get(fields, positions[{index}])" for index in range(len(numeric_cols))
    )
    values = ", ".join(
        f"{parse_decimal(expr)} AS {column}"
        for expr, column in zip(field_exprs, numeric_cols)
    )
    records_df = (
        _explode_lines(with_header_df, [*file_cols, "positions"])
        .where("NOT is_header")
        .selectExpr("*", pushdown_barrier(values))
    )
    records_df = records_df.selectExpr(
        *(*file_cols, "line_no", "line", "reason"),
        "nullif(get(fields, 0), '') AS row_key",
        *(f"{finite_or_null(column)} AS {column}" for column in numeric_cols),
    )
    if "skipped" not in files_df.columns:
        return records_df
    rejected_df = files_df.where("skipped IS NOT NULL").selectExpr(
        *file_cols, "skipped AS line", "'not_a_csv_file' AS reason"
    )
    return union_by_name([records_df, rejected_df])


def infer_column_types(files_df: DataFrame, key: str = "file_id") -> DataFrame:
    """Return the record count, missing value count and narrowest matching type for each column of each file."""
    valid_df = _explode_lines(_with_header(files_df), [key, "header"]).where(
        "reason IS NULL"
    )
    fields_df = valid_df.selectExpr(
        key, "header", "is_header", "posexplode(fields) AS (position, field)"
    )
    type_ranks_df = fields_df.selectExpr(
        key,
        "position",
        "header[position] AS column_name",
        f"""CASE WHEN is_header THEN NULL
                 WHEN trim(field) IN ({literals(NULL_MARKERS)}) THEN 0
                 WHEN {is_integer('field')} THEN 1
                 WHEN abs({parse_decimal('field')}) < double('inf') THEN 2
                 ELSE 3 END AS width""",
    )
    return type_ranks_df.groupBy(key, "position", "column_name").agg(
        *named_exprs(
            n_records="count(width)",
            n_missing="count_if(width = 0)",
            inferred_type="array('empty', 'integer', 'float', 'text')[coalesce(max(width), 0)]",
        )
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    text_expr = f"concat(regexp_replace(csv_text, {_BYTE_ORDER_MARK}, ''), char(10))"
    lines_expr = (
        f"split(replace({text_expr}, char(13) || char(10), char(10)), char(10))"
    )
    return (
        files_df.selectExpr("*", f"{lines_expr} AS lines")
        .selectExpr("*", "get(array_remove(lines, ''), 0) AS header_line")
        .selectExpr(
            "*",
            "array_position(lines, header_line) AS header_no",
            f"{_split_fields_expr('header_line')} AS header",
        )
    )


def _explode_lines(with_header_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    lines_df = with_header_df.selectExpr(
        *passthrough_cols, "header_no", "array_size(header) AS n_fields", "lines"
    )
    lines_df = lines_df.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (offset, line)"
    )
    parsed_df = lines_df.where("line != ''").selectExpr(
        "*", pushdown_barrier(f"{_split_fields_expr('line')} AS fields")
    )
    reason_expr = first_match(
        {
            "broken_header": "n_fields IS NULL",
            "broken_quoting": "fields IS NULL",
            "wrong_field_count": "size(fields) != n_fields",
        }
    )
    return parsed_df.selectExpr(
        *passthrough_cols,
        "offset + 1 AS line_no",
        "offset + 1 = header_no AS is_header",
        "line",
        "fields",
        f"{reason_expr} AS reason",
    )


def _split_fields_expr(line: str) -> str:
    """Return a SQL expression that splits a line into unquoted fields, or yields null if its quoting is malformed."""
    is_plain, is_valid = (
        f"{line} RLIKE " + literal(rf"\A{f}(?:,{f})*+\z")
        for f in (_PLAIN_FIELD, _FIELD)
    )
    # A line cannot contain a newline, so it is safe to use one as a temporary field delimiter.
    unquoted = f"substr(regexp_replace(',' || {line}, {literal(',' + _FIELD)}, char(10) || '$1$2'), 2)"
    return f"""CASE WHEN {is_plain} THEN split(replace({line}, '"'), ',')
                    WHEN {is_valid} THEN split(replace({unquoted}, '""', '"'), char(10)) END"""
