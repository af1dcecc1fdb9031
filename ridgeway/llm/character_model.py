"""Character 4-gram language model trained on the words of a corpus.

Each n-gram packs a symbol and the three preceding symbols of the same word into 16 bits each, with the most recent
in the lowest bits. All non-letter characters map to `BOUNDARY`. Counts are hashed into a fixed number of buckets,
so the model covers every word in the corpus while its size stays bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeway.functions.arrow import to_numpy
from ridgeway.functions.sql import named_exprs
from ridgeway.llm.batches import NOT_SPACE, TextBytes, sanitized_text, iter_text_slices

BOUNDARY = np.uint64(ord(" "))
SYMBOL_BITS = 16
CONTEXT_SYMBOLS = 3
END = ord("\n")

# Maximum interpolation weight of an n-gram order, and the context count at which it reaches half that weight.
_MAX_TRUST, _HALF_TRUST_COUNT = 0.95, 2
_UNSEEN_PROBABILITY = 0.01
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xC2B2AE3D27D4EB4F],
    np.uint64,
)


@dataclass(frozen=True)
class CharacterModel:
    counts: np.ndarray

    def surprise(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each n-gram's last symbol, interpolated over all orders."""
        probability = _UNSEEN_PROBABILITY
        for context_bucket, ngram_bucket in _iter_hash_buckets(
            ngrams, len(self.counts)
        ):
            context_count = self.counts[context_bucket]
            scale = _MAX_TRUST / (context_count + _HALF_TRUST_COUNT)
            probability = probability + scale * (
                np.minimum(self.counts[ngram_bucket], context_count)
                - context_count * probability
            )
        return -np.log(probability)


def fit_character_model(docs: DataFrame, bucket_bits: int = 21) -> CharacterModel:
    """Fit the model by counting the n-grams of every word. Counts are pre-aggregated per task, then summed by Spark."""
    count_partition = partial(_count_hash_buckets, n_cells=1 << bucket_bits)
    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("cell").agg(*named_exprs(count="sum(count)")).toArrow()
    )
    counts = np.zeros(1 << bucket_bits, np.float32)
    counts[to_numpy(totals["cell"])] = to_numpy(totals["count"])
    return CharacterModel(counts)


def to_code_points(words: pa.Array) -> np.ndarray:
    """Return the code points of the lowercased `words`, with `END` after each word."""
    lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(lines.lower().encode("utf-32-le"), "<u4")


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    return np.where(
        np.strings.isalpha(code_points.view("<U1")),
        code_points.astype(np.uint16),
        BOUNDARY,
    )


def _iter_hash_buckets(
    ngrams: np.ndarray, n_cells: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (context, n-gram) bucket indices for each order, starting with unigrams."""
    shift = 65 - n_cells.bit_length()
    for order, multiplier in enumerate(_HASH_MULTIPLIERS, 1):
        suffix = ngrams & (1 << SYMBOL_BITS * order) - 1
        context = suffix >> SYMBOL_BITS << SYMBOL_BITS
        yield tuple(
            (key * multiplier >> shift).view(np.int64) for key in (context, suffix)
        )


def _count_hash_buckets(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(n_cells, np.int64)
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            ngrams, counts = _count_ngrams(batch["text"][chunk])
            for buckets in _iter_hash_buckets(ngrams, n_cells):
                np.add.at(totals, np.concatenate(buckets), np.tile(counts, 2))
    nonempty_buckets = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonempty_buckets, "count": totals[nonempty_buckets]})


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text_bytes = TextBytes(texts)
    words = text_bytes.words(NOT_SPACE[text_bytes.data])
    code_points = to_code_points(words.vocabulary)
    frequencies = np.repeat(
        np.bincount(words.code), np.diff(np.flatnonzero(code_points == END), prepend=-1)
    )
    ngrams = symbols = to_symbols(code_points)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, CONTEXT_SYMBOLS + 1):
        prev_symbols = np.roll(symbols, lag)
        ngrams = ngrams | prev_symbols * in_word << SYMBOL_BITS * lag
        in_word &= prev_symbols != BOUNDARY
    is_valid = ngrams != BOUNDARY << SYMBOL_BITS | BOUNDARY
    grouped = pa.table(
        {"gram": ngrams[is_valid], "uses": frequencies[is_valid]}
    ).group_by("gram", use_threads=False)
    totals = grouped.aggregate([("uses", "sum")])
    return to_numpy(totals["gram"]), to_numpy(totals["uses_sum"])
