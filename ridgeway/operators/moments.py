"""Single-pass column ranges, correlations and covariance matrices.

All aggregates use map-side partial aggregation, so a skewed group shuffles no more data than any other.
Covariances use Spark's centred updates, which are numerically stable for columns far from zero.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame

from ridgeway.functions.numeric import all_finite, finite_or_null
from ridgeway.functions.sql import array, named_exprs, literal, quoted

MOMENT_COLUMNS = ("n", "means", "lows", "highs", "cov")


def column_ranges(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, minimum and maximum of each column's finite values."""
    ranges = array(
        f"""struct({literal(name)} AS column_name, count(_v{i}) AS n,
                   min(_v{i}) AS min_value, max(_v{i}) AS max_value)"""
        for i, name in enumerate(columns)
    )
    per_group = (
        _select_finite_values(rows, columns, by)
        .groupBy(*by)
        .agg(*named_exprs(ranges=ranges))
    )
    return per_group.selectExpr(*by, "inline(ranges)")


def compute_correlations(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns, using rows where both are finite."""
    pairs = []
    for (i, name_a), (j, name_b) in combinations(enumerate(columns), 2):
        a = f"IF(_v{j} IS NULL, NULL, _v{i})"
        b = f"IF(_v{i} IS NULL, NULL, _v{j})"
        stddev_product = f"stddev_pop({a}) * stddev_pop({b})"
        has_variance = (
            f"min({a}) < max({a}) AND min({b}) < max({b}) AND {stddev_product} > 0"
        )
        corr = f"IF({has_variance}, greatest(-1D, least(1D, covar_pop({a}, {b}) / ({stddev_product}))), NULL)"
        names = f"{literal(name_a)} AS column_a, {literal(name_b)} AS column_b"
        pairs.append(f"struct({names}, count({a}) AS n, {corr} AS corr)")
    per_group = (
        _select_finite_values(rows, columns, by)
        .groupBy(*by)
        .agg(*named_exprs(pairs=array(pairs)))
    )
    return per_group.selectExpr(*by, "inline(pairs)")


def compute_moments(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Compute the sufficient statistics for least squares, using rows where all `columns` are finite.

    Returns `n`, the arrays `means`, `lows` and `highs`, and `cov`, the population covariance matrix in row-major
    order, with exact zeros for constant columns. Groups with no valid rows are retained with `n` = 0.
    `extra_aggs` defines additional SQL aggregates to compute in the same pass.
    """
    indexes = range(len(columns))
    is_valid = all_finite(*map(quoted, columns))
    values = rows.selectExpr("*", f"{is_valid} AS _usable").selectExpr(
        "*",
        *(
            f"IF(_usable, double({quoted(name)}), NULL) AS _v{i}"
            for i, name in enumerate(columns)
        ),
    )
    cov_exprs = {
        (
            i,
            j,
        ): f"IF(min(_v{i}) < max(_v{i}) AND min(_v{j}) < max(_v{j}), covar_pop(_v{i}, _v{j}), 0D)"
        for i, j in combinations_with_replacement(indexes, 2)
    }
    return values.groupBy(*by).agg(
        *named_exprs(
            n="count(_v0)",
            means=array(f"avg(_v{i})" for i in indexes),
            lows=array(f"min(_v{i})" for i in indexes),
            highs=array(f"max(_v{i})" for i in indexes),
            cov=array(
                cov_exprs[min(i, j), max(i, j)] for i, j in product(indexes, indexes)
            ),
            **extra_aggs,
        )
    )


def merged_moment_exprs(a: str, b: str) -> list[str]:
    """Return SQL that merges the moments of two disjoint sets of rows (Chan, Golub and LeVeque 1979).

    `a` and `b` are structs holding the moments of non-empty sets; `b` may be null.
    """
    weight_b = f"({b}.n / ({a}.n + {b}.n))"
    row = f"int(cell div size({a}.means))"
    column = f"cell % size({a}.means)"
    delta_product = f"({b}.means[{row}] - {a}.means[{row}]) * ({b}.means[{column}] - {a}.means[{column}])"
    mins = f"zip_with({a}.lows, {b}.lows, (l, r) -> least(l, r))"
    maxes = f"zip_with({a}.highs, {b}.highs, (l, r) -> greatest(l, r))"
    has_variance = " AND ".join(
        f"{mins}[{index}] < {maxes}[{index}]" for index in (row, column)
    )
    merged_cov = f"(1 - {weight_b}) * (own + {weight_b} * {delta_product}) + {weight_b} * {b}.cov[cell]"
    merged = {
        "n": f"{a}.n + {b}.n",
        "means": f"zip_with({a}.means, {b}.means, (l, r) -> l + {weight_b} * (r - l))",
        "lows": mins,
        "highs": maxes,
        "cov": f"transform({a}.cov, (own, cell) -> IF({has_variance}, {merged_cov}, 0D))",
    }
    return [
        f"IF({b} IS NULL, {a}.{name}, {sql}) AS {name}" for name, sql in merged.items()
    ]


def _select_finite_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return rows.selectExpr(
        *by, *(f"{finite_or_null(quoted(c))} AS _v{i}" for i, c in enumerate(columns))
    )
