"""Bloom filters built and probed entirely in Spark SQL, so that only candidate rows need to be shuffled.

Each key hashes to three cells in one block of a counting Bloom filter. The filter has 2^40 cells, enough for
5 * 10^10 keys at a 0.2% false positive rate, but is stored sparsely as one row per nonzero cell. Cells that meet
the count threshold are then folded into the fewest bitmaps that keep the fill ratio low, and these are broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.sql import array, named_exprs
from ridgeway.runtime.scratch import write_snapshot

# Maximum broadcast size. Hitting the cap raises the false positive rate but never causes false negatives.
MAX_FILTER_BYTES = 64 << 20

# Spark's bitmap aggregates work on blocks of 2^15 bits.
_BLOCK_BITS = 1 << 15
_COUNTING_BLOCKS = 1 << 25
_BITS_PER_CELL = 8

_BLOCK_INDEX = f"pmod(xxhash64(hash), {_COUNTING_BLOCKS})"
_BIT_POSITIONS = [
    f"(shiftright(hash, {shift}) & {_BLOCK_BITS - 1})" for shift in (0, 15, 30)
]


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic key set with possible false positives but no false negatives. Null is a valid key."""

    bitmaps: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        times: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """Build a filter of keys that occur in at least `times` rows. Scans `df` once and shuffles only cell counts."""
        positions_df = _with_hash(df, key).selectExpr(
            f"{_BLOCK_INDEX} AS block", f"explode({array(_BIT_POSITIONS)}) AS position"
        )
        cell_counts_df = (
            positions_df.selectExpr(f"block * {_BLOCK_BITS} + position AS cell")
            .groupBy("cell")
            .count()
        )
        snapshot = write_snapshot(
            cell_counts_df.where(f"count >= {times}").select("cell"), cells="count(*)"
        )
        target_blocks = math.ceil(
            snapshot.measured["cells"] * _BITS_PER_CELL / _BLOCK_BITS
        )
        n_blocks = max(min(target_blocks, max_bytes * 8 // _BLOCK_BITS), 1)
        cells_by_block = snapshot.rows.groupBy(
            *named_exprs(block=f"(cell div {_BLOCK_BITS}) % {n_blocks}")
        )
        return cls(
            cells_by_block.agg(
                *named_exprs(bits=f"bitmap_construct_agg(cell % {_BLOCK_BITS})")
            ),
            n_blocks,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key may be in the filter and rows whose key is not, without shuffling either."""
        hashed_df = _with_hash(df, key).selectExpr(
            "*", f"{_BLOCK_INDEX} % {self.n_blocks} AS block"
        )
        joined_df = hashed_df.join(F.broadcast(self.bitmaps), "block", "left")
        bit_checks = (
            f"bit_get(int(conv(hex(substr(bits, {p} div 8 + 1, 1)), 16, 10)), {p} % 8) = 1"
            for p in _BIT_POSITIONS
        )
        might_contain = F.expr(f"coalesce({' AND '.join(bit_checks)}, false)")
        return joined_df.where(might_contain).select("row.*"), joined_df.where(
            ~might_contain
        ).select("row.*")


def split_duplicate_candidates(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into duplicate candidates and rows whose key is guaranteed unique, using two passes."""
    return BloomFilter.of(df, key, times=2, max_bytes=max_bytes).split(df, key)


def _with_hash(df: DataFrame, key: Column) -> DataFrame:
    """Return each row as a `row` struct alongside the `hash` of its key.

    The generator prevents Catalyst from inlining an expensive key into every expression that uses the hash.
    """
    return df.select(
        F.struct("*").alias("row"),
        F.explode_outer(F.array(F.xxhash64(key))).alias("hash"),
    )
