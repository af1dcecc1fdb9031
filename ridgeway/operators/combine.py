"""Join, deduplication and union helpers for tables that may have skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ridgeway.functions.sql import named_exprs, quoted
from ridgeway.runtime.parallel import get_shuffle_partitions


def join_per_group(df: DataFrame, group_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join `df` to `group_df`, which has at most one row per group. Unmatched rows get nulls.

    Spark broadcasts `group_df` if it is small at runtime, and otherwise splits skewed keys across tasks. Skew
    handling only applies when both join inputs are plain shuffles, not an aggregation on the join key, so the
    `inline` generator hides that partitioning. If `by` is empty, a scalar subquery replaces the join.
    """
    if by:
        return df.join(
            group_df.selectExpr("inline(array(struct(*)))"), list(by), "left"
        )
    scalar_row = group_df.selectExpr("struct(*)").scalar()
    return df.withColumn("_attached", scalar_row).selectExpr(
        "* EXCEPT (_attached)", "_attached.*"
    )


def join_per_group_salted(
    df: DataFrame, group_df: DataFrame, by: Sequence[str], spread_by: str
) -> DataFrame:
    """Run `join_per_group` for heavily skewed groups, salting the join key by the SQL expression `spread_by`.

    Each `group_df` row is replicated once per salt present in its group, so small groups add little overhead and
    large groups are spread evenly across tasks. `df` is scanned twice and should be materialized.
    """
    salted = df.selectExpr(
        "*",
        f"pmod(xxhash64({spread_by}), {get_shuffle_partitions(df.sparkSession)}) AS _salt",
    )
    replicated = salted.select(*by, "_salt").distinct().join(group_df, list(by))
    return join_per_group(salted, replicated, [*by, "_salt"]).drop("_salt")


def deduplicate_within_key(df: DataFrame, key: str) -> DataFrame:
    """Return distinct rows, partitioned only by `key` and numbered within each key by `_variant`.

    Each key must have few distinct rows. Grouping the result by `key` needs no further shuffle. Spark merges a
    trailing `distinct` on `df` into this aggregation.
    """
    value_cols = ", ".join(quoted(name) for name in df.columns if name != key)
    grouped = df.groupBy(key).agg(
        *named_exprs(_rows=f"sort_array(collect_set(struct({value_cols})))")
    )
    return grouped.selectExpr(key, "posexplode(_rows) AS (_variant, _row)").select(
        key, "_row.*", "_variant"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
