"""Deterministic, hash-based train/test splits that depend only on the keys and a seed.

A row belongs to the test set if the seeded hash of its key is below a cutoff. Applying a split is therefore
a plain column expression that needs no sort or shuffle and is stable across task retries.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from ridgeway.functions.sql import quoted

DEFAULT_TEST_FRACTION = 0.3
_MIN_HASH = -(2**63)
# Radix select: each pass over the keys resolves up to 12 more bits of the cutoff from at most 4,096 buckets.
_SHIFTS = (52, 40, 28, 16, 4, 0)


@dataclass(frozen=True)
class Split:
    """A train/test split and its row counts. `is_test` is a SQL predicate on the key column."""

    is_test: str
    n_train: int
    n_test: int

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a `side` column labelling each row as 'train' or 'test'."""
        return _with_split_label(rows, self.is_test)


def approximate_split(
    rows: DataFrame, key: str, test_share: float = DEFAULT_TEST_FRACTION, seed: int = 0
) -> DataFrame:
    """Add `side` without scanning the data first. Each key is labelled 'test' with probability `test_share`."""
    return _with_split_label(
        rows,
        _hash_below_cutoff(
            key, seed, _MIN_HASH + round(_to_fraction(test_share) * 2**64)
        ),
    )


def exact_split(
    rows: DataFrame, key: str, test_share: float = DEFAULT_TEST_FRACTION, seed: int = 0
) -> Split:
    """Compute a split whose test set contains `test_share` of the rows, rounded up. `key` must be unique."""
    hashes = rows.selectExpr(f"{_hash_expr(key, seed)} AS hash")
    counts = _histogram(hashes, _SHIFTS[0])
    n = sum(count for _, count in counts)
    n_test = remaining = math.ceil(_to_fraction(test_share) * n)
    if n_test == 0:
        return Split("false", n, 0)
    for shift, next_shift in zip(_SHIFTS, [*_SHIFTS[1:], None]):
        for bucket, count in counts:
            if count >= remaining:
                break
            remaining -= count
        if count == remaining:
            return Split(
                _hash_below_cutoff(key, seed, (bucket + 1) << shift), n - n_test, n_test
            )
        if next_shift is not None:
            counts = _histogram(
                hashes.where(f"shiftright(hash, {shift}) = {bucket}"), next_shift
            )
    raise ValueError(f"an exact split needs a unique key, but {key} has repeats")


def _histogram(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    buckets = hashes.selectExpr(f"shiftright(hash, {shift}) AS bucket")
    return sorted(buckets.groupBy("bucket").count().collect())


def _to_fraction(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    return Fraction(str(test_share))


def _hash_expr(key: str, seed: int) -> str:
    return f"xxhash64({seed}L, {quoted(key)})"


def _hash_below_cutoff(key: str, seed: int, cutoff: int) -> str:
    return f"({_hash_expr(key, seed)} < {cutoff})"


def _with_split_label(rows: DataFrame, is_test: str) -> DataFrame:
    return rows.selectExpr("*", f"IF({is_test}, 'test', 'train') AS side")
