"""Unpenalised logistic regression with inference, for one model or one per group.

Each Newton step is one pass: tasks reduce their rows to a gradient and an information matrix, and Spark
sums the partial results. If the likelihood has no unique finite maximum (a single class, collinear features,
or separation), the model's status reports this instead of returning arbitrarily large coefficients.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgeway.functions.arrow import to_matrix, to_numpy, replace_columns
from ridgeway.functions.distributions import chi_squared_tail, normal_two_sided, p_value
from ridgeway.functions.newton import (
    PROBE,
    STATE_SCHEMA,
    NewtonState,
    likelihood_sums_length,
    fit_block,
    compute_likelihood_sums,
)
from ridgeway.functions.numeric import all_finite
from ridgeway.functions.sql import array, named_exprs, literal, literals, quoted
from ridgeway.operators.combine import join_per_group, union_by_name
from ridgeway.operators.preparation import INTERCEPT
from ridgeway.runtime.scratch import write_snapshot

# Groups are split into blocks of about this many rows, so no task has to load an entire large group.
BLOCK_ROWS = 20_000
_WARM_START_ROWS = 10_000

_IS_RUNNING = "state.status = 'running'"


@dataclass(frozen=True)
class LogisticModels:
    """Logistic regression results. `table` has one row per group, with `status`, `n`, `positives` and `steps`
    from its `NewtonState`. Successful fits also have `log_likelihood` and the arrays `estimates` and
    `std_errors`, intercept first.
    """

    table: DataFrame
    features: Sequence[str]
    target: str
    by: Sequence[str] = ()

    def fitted(self) -> "LogisticModels":
        return replace(self, table=self.table.where("status = 'ok'"))

    def coefficients(self, *extra_cols: str) -> DataFrame:
        """Return `term` and `estimate` rows per group, along with any `extra_cols` from `table`."""
        return self._per_term().selectExpr(*self.by, "term", *extra_cols, "estimate")

    def coefficient_tests(self, confidence: float = 0.95) -> DataFrame:
        """Return the standard error, two-sided Wald test and confidence interval for each term."""
        z_critical = literal(NormalDist().inv_cdf((1 + confidence) / 2))
        terms = self._per_term().selectExpr("*", "estimate / std_error AS z_value")
        return terms.withColumn(
            "p_value", p_value(normal_two_sided, "z_value")
        ).selectExpr(
            *self.by,
            *("term", "estimate", "std_error", "z_value", "p_value"),
            f"estimate - {z_critical} * std_error AS ci_low",
            f"estimate + {z_critical} * std_error AS ci_high",
        )

    def fit_statistics(self) -> DataFrame:
        """Return each model's McFadden pseudo R-squared and likelihood-ratio test against an intercept-only model."""
        fit_stats = self.table.selectExpr(
            *self.by,
            *("n", "positives", "log_likelihood"),
            "positives * ln(positives / n) + (n - positives) * log1p(-positives / n) AS null_log_likelihood",
            "1 - log_likelihood / null_log_likelihood AS pseudo_r2",
            "2 * (log_likelihood - null_log_likelihood) AS lr_statistic",
        )
        return fit_stats.withColumn(
            "lr_p_value",
            p_value(chi_squared_tail, "lr_statistic", str(len(self.features))),
        )

    def _per_term(self) -> DataFrame:
        terms = f"posexplode(array({literals([INTERCEPT, *self.features])})) AS (position, term)"
        return self.table.selectExpr("*", terms).selectExpr(
            "*", "estimates[position] AS estimate", "std_errors[position] AS std_error"
        )


def fit_logistic(
    rows: DataFrame, features: Sequence[str], target: str
) -> LogisticModels:
    """Fit one model on the rows with finite features and a `target` of 0 or 1."""
    models = fit_logistic_subsets(rows, features, target, ["true"])
    return replace(models, table=models.table.drop("subset"), by=())


def fit_logistic_subsets(
    rows: DataFrame, features: Sequence[str], target: str, conditions: Sequence[str]
) -> LogisticModels:
    """Fit one model per SQL condition, indexed from 0 in `subset`. All models share each pass over the data."""
    membership = array(f"coalesce({condition}, false)" for condition in conditions)
    design = write_snapshot(
        _build_design_matrix(rows, features, target, f"{membership} AS members")
    )
    states = [
        NewtonState.start(estimates)
        for estimates in _compute_initial_estimates(
            design.rows, len(conditions), len(features) + 1
        )
    ]
    while probes := {
        i: state.probe for i, state in enumerate(states) if state.status == "running"
    }:
        for subset, sums in zip(probes, _compute_subset_sums(design.rows, probes)):
            states[subset] = states[subset].advance(sums)
    design.discard()
    schema = StructType.fromDDL(f"subset int, state {STATE_SCHEMA}")
    final_states = {
        "subset": range(len(states)),
        "state": [state.as_dict() for state in states],
    }
    table = rows.sparkSession.createDataFrame(
        pa.table(final_states, to_arrow_schema(schema)), schema
    )
    return _build_models(table, features, target, ["subset"])


def fit_logistic_groups(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> LogisticModels:
    """Fit one model per group, for any number of groups of any size.

    Each group's first block is fitted in a single task. Most groups have only one block, so that fit is final.
    Larger groups use it as a warm start and finish in a few passes over all their blocks.
    """
    by, n_terms = list(by), len(features) + 1
    design = write_snapshot(
        _build_design_matrix(
            rows, features, target, *by, "monotonically_increasing_id() AS serial"
        )
    )
    snapshot = write_snapshot(
        _init_blocks(design.rows, by, n_terms, block_rows),
        running=f"count_if({_IS_RUNNING})",
    )
    design.discard()
    blocks = snapshot.rows.where("packed IS NOT NULL").drop("state")
    final_states = []
    while True:
        states = snapshot.rows.select(*by, "state")
        final_states.append(states.where(f"NOT ({_IS_RUNNING})"))
        if not snapshot.measured["running"]:
            return _build_models(union_by_name(final_states), features, target, by)
        snapshot = write_snapshot(
            _run_grouped_newton_step(blocks, states.where(_IS_RUNNING), by),
            running=f"count_if({_IS_RUNNING})",
        )


def _init_blocks(
    design: DataFrame, by: list[str], n_terms: int, block_rows: int
) -> DataFrame:
    """Split groups into blocks by salting, and return one row per block.

    `state` is set only for a group's first block. `packed` holds the serialised rows, only for multi-block groups.
    """
    schema = StructType.fromDDL(
        f"{design.select(*by).schema.toDDL()}, state {STATE_SCHEMA}, packed binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def init_block(block: pa.Table) -> pa.Table:
        vectors, (first_row,), state = (
            to_matrix(block["vector"]),
            block[:1].to_pylist(),
            None,
        )
        if first_row["block"] == 0:
            state = fit_block(vectors)
        if state and not first_row["is_whole"]:
            state = NewtonState.start(
                state.estimates if state.status == "ok" else [0.0] * n_terms
            )
        packed = None if first_row["is_whole"] else vectors.tobytes()
        return pa.Table.from_pylist(
            [first_row | {"state": state and state.as_dict(), "packed": packed}],
            arrow_schema,
        )

    block_counts = design.groupBy(*by).agg(
        *named_exprs(n_blocks=f"ceil(count(*) / {block_rows})")
    )
    salted = join_per_group(design, block_counts.where("n_blocks > 1"), by).selectExpr(
        *by,
        "vector",
        "n_blocks IS NULL AS is_whole",
        "pmod(xxhash64(serial), coalesce(n_blocks, 1)) AS block",
    )
    return salted.groupBy(*by, "block").applyInArrow(init_block, schema)


def _run_grouped_newton_step(
    blocks: DataFrame, states: DataFrame, by: list[str]
) -> DataFrame:
    """Run one Newton step for every group in `states`."""

    @F.pandas_udf("array<double>")
    def compute_block_sums(packed: pd.Series, probes: pd.Series) -> pd.Series:
        pairs = zip(map(np.frombuffer, packed), probes)
        return pd.Series(
            compute_likelihood_sums(values.reshape(-1, len(probe) // 2 + 1), probe)
            for values, probe in pairs
        )

    def update_state(totals: pa.Table) -> pa.Table:
        group = totals.select([*by, "state"])[:1]
        state = NewtonState(**group["state"][0].as_py()).advance(
            to_numpy(totals.sort_by("position")["total"])
        )
        return replace_columns(
            group, state=pa.array([state.as_dict()], group["state"].type)
        )

    partial_sums = blocks.join(states, by).withColumn(
        "sums", compute_block_sums("packed", F.expr(PROBE))
    )
    return (
        _merge_partial_sums(partial_sums, *by, "state")
        .groupBy(*by)
        .applyInArrow(update_state, states.schema)
    )


def _build_design_matrix(
    rows: DataFrame, features: Sequence[str], target: str, *extra_exprs: str
) -> DataFrame:
    columns = [quoted(name) for name in features]
    valid_rows = rows.where(f"{all_finite(*columns)} AND {quoted(target)} IN (0, 1)")
    return valid_rows.selectExpr(
        *extra_exprs, f"{array(['1D', *columns, quoted(target)])} AS vector"
    )


def _compute_initial_estimates(
    design: DataFrame, n_subsets: int, n_terms: int
) -> list[list[float]]:
    """Return the weighted mean of fits on each partition's first rows. This warm start halves the number of passes."""

    def compute_weighted_fits(
        vectors: np.ndarray, membership: np.ndarray
    ) -> np.ndarray:
        fits = [fit_block(vectors[is_member]) for is_member in membership.T]
        return np.array(
            [
                np.multiply([1, *fit.estimates], fit.n * (fit.status == "ok"))
                for fit in fits
            ]
        )

    # The lower 33 bits of this ID are the row index within the partition.
    sample = design.where(
        f"monotonically_increasing_id() % {2**33} < {_WARM_START_ROWS}"
    )
    totals = _sum_batches(sample, compute_weighted_fits, (n_subsets, n_terms + 1))
    return (totals[:, 1:] / np.maximum(totals[:, :1], 1)).tolist()


def _compute_subset_sums(
    design: DataFrame, probes: dict[int, np.ndarray]
) -> np.ndarray:
    def compute_batch_sums(vectors: np.ndarray, membership: np.ndarray) -> np.ndarray:
        return np.array(
            [
                compute_likelihood_sums(vectors[membership[:, i]], probe)
                for i, probe in probes.items()
            ]
        )

    n_terms = len(next(iter(probes.values()))) // 2
    return _sum_batches(
        design, compute_batch_sums, (len(probes), likelihood_sums_length(n_terms))
    )


def _sum_batches(
    design: DataFrame, func: Callable[..., np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum `func` over all batches of `design` in one pass. Only the model-sized total is collected to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_results = (
            func(to_matrix(batch["vector"]), to_matrix(batch["members"]))
            for batch in batches
        )
        yield pa.record_batch({"sums": [sum(batch_results, np.zeros(shape)).ravel()]})

    totals = np.zeros(shape)
    for position, total in _merge_partial_sums(
        design.mapInArrow(sum_partition, "sums array<double>")
    ).collect():
        totals.flat[position] = total
    return totals


def _merge_partial_sums(partial_sums: DataFrame, *keys: str) -> DataFrame:
    entries = partial_sums.selectExpr(
        *keys, "posexplode_outer(sums) AS (position, value)"
    )
    return entries.groupBy(*keys, "position").agg(*named_exprs(total="sum(value)"))


def _build_models(
    states: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> LogisticModels:
    result_fields = ("log_likelihood", "estimates", "std_errors")
    table = states.selectExpr(
        *by,
        *("state.status", "state.n", "state.positives", "state.steps"),
        *(
            f"IF(state.status = 'ok', state.{name}, NULL) AS {name}"
            for name in result_fields
        ),
    )
    return LogisticModels(table, tuple(features), target, tuple(by))
