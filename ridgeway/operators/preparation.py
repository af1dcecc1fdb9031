"""Preprocess raw rows into numeric model input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.numeric import all_finite
from ridgeway.functions.sql import array, named_exprs, literal, literals, quoted

INTERCEPT = "intercept"

Codes = Mapping[str, int]


def incomplete_conditions(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column's rejection reason to a SQL condition that matches null, NaN or infinite values."""
    float_cols = _floating_columns(df)
    return {
        f"missing_{name}": (
            f"NOT {all_finite(quoted(name))}"
            if name in float_cols
            else f"{quoted(name)} IS NULL"
        )
        for name in columns
    }


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of `columns` (all columns by default)."""
    conditions = incomplete_conditions(df, columns or df.columns)
    return df.where(f"NOT ({' OR '.join(conditions.values())})")


def missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, in one pass, the rows where each column is null or NaN and those where it is the only one missing."""
    float_cols = _floating_columns(df)
    conditions = [
        f"{quoted(name)} IS NULL"
        + (f" OR isnan({quoted(name)})" if name in float_cols else "")
        for name in columns
    ]
    flagged = df.selectExpr(
        "*", " + ".join(f"int({is_missing})" for is_missing in conditions) + " AS _gaps"
    )
    column_stats = array(
        f"""struct({literal(name)} AS column_name, count_if({is_missing}) AS n_missing,
                   count_if(_gaps = 1 AND ({is_missing})) AS n_only_missing)"""
        for name, is_missing in zip(columns, conditions)
    )
    totals = flagged.agg(
        *named_exprs(
            per_column=column_stats, n_rows="count(*)", n_complete="count_if(_gaps = 0)"
        )
    )
    return totals.selectExpr("inline(per_column)", "n_rows", "n_complete")


def category_code_expr(column: str, codes: Codes) -> str:
    """Return SQL for a category's ordinal code, which is null for a null or unknown value."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {code}" for value, code in codes.items()
    )
    return f"CASE {quoted(column)} {branches} END"


def is_unknown_category(column: str, codes: Codes) -> str:
    """Return a SQL condition that matches non-null values with no code."""
    return f"coalesce({quoted(column)} NOT IN ({literals(codes)}), false)"


def encode_categories(
    df: DataFrame, codes: Mapping[str, Codes], strict: bool = True
) -> DataFrame:
    """Ordinal-encode categorical columns. An unknown value fails the job if `strict`, and otherwise becomes null."""
    encoded_cols = {}
    for column, column_codes in codes.items():
        code_expr = category_code_expr(column, column_codes)
        error_expr = f"raise_error(concat({literal(f'no code for {column} value ')}, {quoted(column)}))"
        encoded_cols[column] = F.expr(
            f"IF({is_unknown_category(column, column_codes)}, {error_expr}, {code_expr})"
            if strict
            else code_expr
        )
    return df.withColumns(encoded_cols)


def select_features(
    df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys, the features cast to double, and the target, in that order."""
    feature_exprs = (f"double({quoted(name)}) AS {quoted(name)}" for name in features)
    return df.selectExpr(*map(quoted, keys), *feature_exprs, quoted(target))


def add_intercept(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Insert an intercept column of ones between the keys and the other columns."""
    other_cols = (quoted(name) for name in df.columns if name not in keys)
    return df.selectExpr(*map(quoted, keys), f"1D AS {INTERCEPT}", *other_cols)


def _floating_columns(df: DataFrame) -> set[str]:
    return {name for name, dtype in df.dtypes if dtype in ("double", "float")}
