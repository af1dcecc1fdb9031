"""Least squares by tall-and-skinny QR (Demmel, Grigori, Hoemmen and Langou 2012).

Intended for design matrices with many or nearly collinear predictors. Each task reduces its partition to a small
triangular factor, and the factors are merged by tree reduction. Only the last level is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeway.functions.arrow import to_list_array, to_matrix
from ridgeway.functions.numeric import all_finite
from ridgeway.functions.sql import array, named_exprs, quoted
from ridgeway.operators.preparation import INTERCEPT
from ridgeway.runtime.scratch import checkpoint

# Maximum number of factors merged by a single task or by the driver.
FAN_IN = 64
# A column is linearly dependent if its component orthogonal to earlier columns is at most this fraction of its norm.
_RANK_TOLERANCE = 1e-11
_FACTOR_SCHEMA = "n bigint, factor array<double>"


def compute_r_factor(
    vectors: DataFrame, n_cols: int, fan_in: int = FAN_IN
) -> tuple[int, np.ndarray]:
    """Return the row count and the square R factor of the matrix whose rows are the array column `vector`."""

    def merge_blocks(
        blocks: Iterator[tuple[int, np.ndarray]],
    ) -> tuple[int, np.ndarray]:
        n, factor = 0, np.zeros((n_cols, n_cols))
        for row_count, block in blocks:
            n = n + row_count
            factor = np.linalg.qr(
                np.vstack([factor, block.reshape(-1, n_cols)]), mode="r"
            )
        return n, factor

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, factor = merge_blocks(
            (b["n"].sum().as_py(), to_matrix(b["factor"]))
            for b in batches
            if b.num_rows
        )
        yield pa.record_batch({"n": [n], "factor": [factor.ravel()]})

    factors = checkpoint(
        vectors.selectExpr("1L AS n", "vector AS factor").mapInArrow(
            reduce_partition, _FACTOR_SCHEMA
        )
    )
    n_partitions = factors.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        factors = factors.repartition(n_partitions).mapInArrow(
            reduce_partition, _FACTOR_SCHEMA
        )
    return merge_blocks((row.n, np.array(row.factor)) for row in factors.collect())


def fit_ill_conditioned(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Fit least squares by QR and return `estimate`, `std_error` and `n` per term.

    The result is empty if the design matrix is rank-deficient or there are no residual degrees of freedom.
    """
    columns = [quoted(name) for name in [*features, target]]
    terms = [INTERCEPT, *features]
    vectors = df.where(all_finite(*columns)).selectExpr(
        f"{array(['1D', *columns])} AS vector"
    )
    n, factor = compute_r_factor(vectors, len(terms) + 1)
    design_r = factor[:-1, :-1]
    projected_target = factor[:-1, -1]
    residual_norm = abs(factor[-1, -1])

    schema = "term string, estimate double, std_error double, n bigint"
    if n <= len(terms) or not np.all(
        np.abs(design_r.diagonal()) > _RANK_TOLERANCE * np.linalg.norm(design_r, axis=0)
    ):
        return df.sparkSession.createDataFrame([], schema)
    coefficients = {
        "term": terms,
        "estimate": np.linalg.solve(design_r, projected_target),
        "std_error": residual_norm
        / math.sqrt(n - len(terms))
        * np.linalg.norm(np.linalg.inv(design_r), axis=1),
        "n": [n] * len(terms),
    }
    return df.sparkSession.createDataFrame(pa.table(coefficients), schema)


def fit_one_versus_rest(
    df: DataFrame, vector_col: str, label_col: str, size: int
) -> DataFrame:
    """Regress each label's 0/1 indicator on an intercept (term 0) and the components of `vector_col`.

    Uses the labelled rows with exactly `size` finite components. All labels share one factorisation, and
    each needs only the sum of its own rows, so this scales to any number of labels. If the solution is not
    unique, the one with minimum Euclidean norm is returned.
    """
    vector_col, n_cols = quoted(vector_col), size + 1
    is_valid = f"{quoted(label_col)} IS NOT NULL AND size({vector_col}) = {size} AND forall({vector_col}, v -> {all_finite('v')})"
    design = df.where(is_valid).selectExpr(
        quoted(label_col), f"concat(array(1D), {vector_col}) AS vector"
    )
    n, factor = compute_r_factor(design, n_cols)
    r_pinv = np.linalg.pinv(
        factor, rcond=min(_RANK_TOLERANCE, np.finfo(float).eps * max(n, n_cols))
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimates = to_matrix(batch["vector"]) @ r_pinv @ r_pinv.T
            estimate_lists = to_list_array(
                estimates.ravel(), np.full(batch.num_rows, n_cols)
            )
            yield pa.record_batch(
                {label_col: batch[label_col], "vector": estimate_lists}
            )

    label_sums = design.groupBy(quoted(label_col)).agg(
        *named_exprs(vector=array(f"sum(vector[{i}])" for i in range(n_cols)))
    )
    coefficients = label_sums.mapInArrow(solve_partition, label_sums.schema)
    return coefficients.selectExpr(
        quoted(label_col), "posexplode(vector) AS (term, estimate)"
    )
