"""Window functions over groups, or whole tables, that are too large for one task.

Rows are range-partitioned into slices of similar size. Windows run within each slice, and one summary row per
slice propagates totals and boundary values between slices. Slices are assigned by binary search over the range
bounds, so rows are shuffled only once, for the window. `order` sorts ascending and must be unique within a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.sql import named_exprs, quoted
from ridgeway.runtime.scratch import Snapshot, write_snapshot

# Approximate number of keys sampled per slice to estimate the range bounds.
_SAMPLE_PER_SLICE = 64


@dataclass(frozen=True)
class OrderedRows:
    """Rows tagged with a range slice ID, supporting window operations across each group."""

    sliced: DataFrame
    order: Sequence[str]
    by: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def with_running_sums(self, **exprs: str) -> "OrderedRows":
        """Add each expression's running sum as `<name>` and its group total as `total_<name>`."""
        keys = [*self.by, "_slice"]
        slice_sums = self.sliced.groupBy(*keys).agg(
            *named_exprs(**{name: f"sum({expr})" for name, expr in exprs.items()})
        )
        preceding_window = _across_slices_window(
            self.by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        group_window = _across_slices_window(
            self.by, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        offsets = slice_sums.selectExpr(
            *keys,
            *(
                f"coalesce(sum({name}) {preceding_window}, 0) AS _before_{name}"
                for name in exprs
            ),
            *(f"sum({name}) {group_window} AS total_{name}" for name in exprs),
        )
        running_window = _within_slice_window(
            self.order, self.by, "ROWS UNBOUNDED PRECEDING"
        )
        running_sums = (
            f"_before_{name} + sum({expr}) {running_window} AS {name}"
            for name, expr in exprs.items()
        )
        with_sums = self.sliced.join(offsets, keys).selectExpr("*", *running_sums)
        return replace(
            self, sliced=with_sums.drop(*(f"_before_{name}" for name in exprs))
        )

    def with_next(self, *columns: str) -> "OrderedRows":
        """Add the next row's values as `next_<column>`, and flag each group's first row with `is_first`.

        The columns must not contain nulls. `next_<column>` is null for a group's last row.
        """
        keys = [*self.by, "_slice"]
        row_window = _within_slice_window(self.order, self.by)
        slice_window = _across_slices_window(self.by)
        sort_key = f"({_column_list_sql(self.order)})"
        first_values = {name: f"min_by({name}, {sort_key})" for name in columns}
        first_rows = self.sliced.groupBy(*keys).agg(
            *named_exprs(_start=f"min({sort_key})", **first_values)
        )
        boundaries = first_rows.selectExpr(
            *keys,
            f"first(_start) {slice_window} AS _start",
            *(f"lead({name}) {slice_window} AS _after_{name}" for name in columns),
        )
        with_leads = self.sliced.join(boundaries, keys).selectExpr(
            *map(quoted, self.sliced.columns),
            *(
                f"coalesce(lead({name}) {row_window}, _after_{name}) AS next_{name}"
                for name in columns
            ),
            f"{sort_key} = _start AS is_first",
        )
        return replace(self, sliced=with_leads)

    def squared_steps(self, column: str) -> DataFrame:
        """Sum the squared differences between consecutive values of `column` per group, as `squared_steps`.

        Duplicate rows are allowed, since adjacent duplicates contribute zero.
        """
        row_window = _within_slice_window(self.order, self.by)
        slice_window = _across_slices_window(self.by)
        with_neighbours = self.sliced.selectExpr(
            *(*self.by, "_slice", f"{column} AS _value"),
            *(
                f"lag({column}) {row_window} AS _before",
                f"lead({column}) {row_window} AS _after",
            ),
        )
        slice_summaries = with_neighbours.groupBy(*self.by, "_slice").agg(
            *named_exprs(
                _inside="sum(pow(_value - _before, 2))",
                _first="max(IF(_before IS NULL, _value, NULL))",
                _last="max(IF(_after IS NULL, _value, NULL))",
            )
        )
        grouped = slice_summaries.selectExpr(
            "*", f"pow(_first - lag(_last) {slice_window}, 2) AS _bridge"
        ).groupBy(*self.by)
        return grouped.agg(
            *named_exprs(
                squared_steps="coalesce(sum(_inside), 0) + coalesce(sum(_bridge), 0)"
            )
        )


def assign_range_slices(
    rows: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> OrderedRows:
    """Snapshot `rows` and assign each row a range slice ID, with one slice per shuffle partition."""
    snapshot = write_snapshot(rows, rows="count(*)")
    n_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(
        *(F.col(quoted(name)).alias(f"key_{n}") for n, name in enumerate([*by, *order]))
    )
    bounds = _compute_range_bounds(snapshot, key, n_slices)
    strides = [1 << bit for bit in reversed(range(n_slices.bit_length()))]

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return OrderedRows(
        snapshot.rows.withColumn(
            "_slice", F.aggregate(F.lit(strides), F.lit(0), advance_search)
        ),
        order,
        by,
    )


def _compute_range_bounds(snapshot: Snapshot, key: Column, n_slices: int) -> Column:
    """Return a sorted constant array of fewer than `n_slices` bounds. They affect slice sizes, but not results."""
    stride = max(snapshot.measured["rows"] // (n_slices * _SAMPLE_PER_SLICE), 1)
    sample = snapshot.rows.where(F.xxhash64(key) % stride == 0).agg(
        F.sort_array(F.collect_set(key)).alias("keys")
    )
    quantiles = f"transform(sequence(1L, {n_slices}), n -> get(keys, int(n * size(keys) div {n_slices})))"
    ((bounds_json,),) = sample.selectExpr(
        f"to_json(array_compact({quantiles}))"
    ).collect()
    return F.sort_array(F.from_json(F.lit(bounds_json), sample.schema["keys"].dataType))


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(quoted, columns))


def _within_slice_window(
    order: Sequence[str], by: Sequence[str], frame: str = ""
) -> str:
    return f"OVER (PARTITION BY {_column_list_sql([*by, '_slice'])} ORDER BY {_column_list_sql(order)} {frame})"


def _across_slices_window(by: Sequence[str], frame: str = "") -> str:
    """Return a window clause over slice summaries. A group (or whole table) has at most one per shuffle partition."""
    return f"OVER (PARTITION BY {_column_list_sql(by) or '_slice >= 0'} ORDER BY _slice {frame})"
