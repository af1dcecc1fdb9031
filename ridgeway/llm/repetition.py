"""Quality rules for repetition within a document, detected with a word-level suffix array.

Maximal repeated substrings are derived from longest common prefix (LCP) intervals. The rules limit both the
fraction of a text covered by repeats and the length of any single repeat. Texts are never shuffled.

Words are split on ASCII whitespace and compared exactly. Null or empty text has all counts 0 and fails the minimum
length rule. Long texts are not truncated. Rows are evaluated independently, so duplicate rows, null ids and empty
tables need no special handling. Output columns replace input columns of the same name.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrow import distinct, enumerate_runs, to_list_array, to_numpy
from ridgeway.llm.batches import (
    NOT_SPACE,
    TextBytes,
    TokenizedTexts,
    apply_text_kernel,
    byte_lookup_table,
)
from ridgeway.llm.suffix_array import find_maximal_repeats

_IS_SYMBOL_BYTE = byte_lookup_table(b"#*$%&|<>")
_WINDOW_WORDS = 3
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    repeated_fraction double, longest_repeat bigint, repeated_spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. All limits are inclusive.

    - Base rules: at least `min_words` words, with at most `max_window_percent` percent in repeated trigrams.
    - Repeats of at least `min_repeat_words` words cover at most `max_repeated_fraction` of the word characters.
    - No repeat is longer than `max_repeat_words`.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 5
    max_repeated_fraction: float = 0.3
    max_repeat_words: int = 200


def measure_repetition(
    docs: DataFrame, min_repeat_words: int = RepetitionRules.min_repeat_words
) -> DataFrame:
    """Add repetition metrics. All occurrences of a repeat count, including the first, and they may overlap.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and the characters `#*$%&|<>`;
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: number of words in trigrams that occur at least twice;
    - `longest_repeat`: length of the longest repeat, in words;
    - `repeated_spans`: the union of repeats of at least `min_repeat_words` words, as code point offsets;
    - `repeated_fraction`: the fraction of `word_chars` within those spans.
    """
    return apply_text_kernel(
        docs,
        partial(_compute_metrics, min_repeat_words=min_repeat_words),
        _METRICS_SCHEMA,
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add the repetition metrics and the flags `base_failed` (a base rule failed) and `kept` (all rules passed)."""
    base_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_window_percent} * n_words"
    )
    within_repeat_limits = (
        F.col("repeated_fraction") <= rules.max_repeated_fraction
    ) & (F.col("longest_repeat") <= rules.max_repeat_words)
    with_metrics = measure_repetition(docs, rules.min_repeat_words)
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_repeat_limits}
    )


def _compute_metrics(
    texts: pa.Array, min_repeat_words: int
) -> dict[str, pa.Array | np.ndarray]:
    batch = TextBytes(texts)
    words = batch.words(NOT_SPACE[batch.data])
    word_lengths = to_numpy(pc.utf8_length(words.vocabulary))[words.code]
    start, length = _find_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owner[start], length)
    repeat_mask = _repeat_coverage_mask(words, start, length, min_repeat_words)
    word_chars = words.total(word_lengths)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": batch.count(_IS_SYMBOL_BYTE[batch.data]),
        "n_dup_lines": _count_duplicate_lines(batch),
        "n_repeat_words": words.total(
            _repeat_coverage_mask(words, start, length, _WINDOW_WORDS)
        ),
        "repeated_fraction": words.total(word_lengths * repeat_mask)
        / np.maximum(word_chars, 1),
        "longest_repeat": longest_repeat,
        "repeated_spans": _mask_to_spans(batch, words, repeat_mask),
    }


def _find_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and length of each maximal repeat. Each text has its own alphabet and sentinel."""
    alphabet_size = len(words.vocabulary) + 1
    n_texts = len(words.counts)
    symbols = np.insert(
        words.owner * alphabet_size + words.code + 1,
        words.bounds[1:],
        np.arange(n_texts) * alphabet_size,
    )
    start, length = find_maximal_repeats(symbols)
    return start - symbols[start] // alphabet_size, length


def _repeat_coverage_mask(
    words: TokenizedTexts, start: np.ndarray, length: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by a repeat of at least `min_length` words."""
    start, end = start[length >= min_length], (start + length)[length >= min_length]
    start[1:] = np.maximum(start[1:], end[:-1])
    repeat_index, offset = enumerate_runs(end - start)
    repeat_mask = np.zeros(len(words.code), bool)
    repeat_mask[start[repeat_index] + offset] = True
    return repeat_mask


def _mask_to_spans(
    batch: TextBytes, words: TokenizedTexts, repeat_mask: np.ndarray
) -> pa.Array:
    indices = np.flatnonzero(repeat_mask)
    # Adding the text index leaves a gap between consecutive texts, so spans never cross a text boundary.
    shifted = indices + words.owner[indices]
    first = indices[np.diff(shifted, prepend=-2) != 1]
    last = indices[np.diff(shifted, append=-2) != 1]
    text_index = words.owner[first]
    text_start = batch.characters_before(batch.bounds[text_index])
    offsets = [
        batch.characters_before(position) - text_start
        for position in (words.start[first], words.end[last])
    ]
    return to_list_array(
        pa.StructArray.from_arrays(offsets, ["start", "end"]),
        np.bincount(text_index, minlength=len(words.counts)),
    )


def _count_duplicate_lines(batch: TextBytes) -> np.ndarray:
    lines = batch.words(batch.data != ord("\n"))
    has_word = ~to_numpy(pc.ascii_is_space(lines.vocabulary))[lines.code]
    vocab_size = max(len(lines.vocabulary), 1)
    distinct_keys = distinct((lines.owner * vocab_size + lines.code)[has_word])
    return lines.total(has_word) - np.bincount(
        distinct_keys // vocab_size, minlength=len(lines.counts)
    )
