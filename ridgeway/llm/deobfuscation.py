"""Normalize leetspeak, spaced-out letters and repeated characters with a noisy channel model.

Each observed character can be kept, replaced by a letter it resembles, or deleted. These candidates form a lattice,
and the Viterbi algorithm finds the path that minimizes the channel cost plus the negative log probability under a
character language model. Each distinct word in a batch is decoded once, and decoding is vectorized across words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgeway.functions.arrow import (
    enumerate_runs,
    sizes_to_offsets,
    to_list_array,
    to_numpy,
)
from ridgeway.llm.batches import NOT_SPACE, TextBytes, TokenizedTexts, apply_text_kernel
from ridgeway.llm.character_model import (
    BOUNDARY,
    CONTEXT_SYMBOLS,
    END,
    SYMBOL_BITS,
    CharacterModel,
    to_code_points,
    to_symbols,
)

# Letters that each digit or symbol can represent, separators inserted between letters, and trailing punctuation.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
}
FILLERS, CLOSERS = " .-_*~", ".,!?;:"

# Channel costs in nats, in order: keeping a non-letter inside a word, replacing it with a letter, and deleting a
# space, another separator, the second of two identical characters, or a repeat in a run of three or more.
_INTRUSION = 2.5
_DISGUISE = 2.5
_SPACING = 0.5
_FILLING = 2.5
_DOUBLING = 7.0
_STRETCHING = 0.7

_EMPTY_SYMBOL = 0
_CONTEXT_BITS = SYMBOL_BITS * CONTEXT_SYMBOLS
# Long words are decoded in segments of this many characters. A segment index and a context must fit in 64 bits.
_STRETCH_CHARACTERS = 128
_STRETCHES_AT_ONCE = 1 << 13
_SINGLE_CHARACTER_PATTERN = f"^.[{CLOSERS}]*$"


@dataclass(frozen=True)
class Lattice:
    """Candidate `readings` and `costs` per character (infinite if disallowed). `is_last` marks segment ends."""

    readings: np.ndarray
    costs: np.ndarray
    is_last: np.ndarray


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add a `restored` column with the most likely plain text, lowercased and single-spaced (empty for null text)."""
    return apply_text_kernel(
        docs,
        lambda texts: {"restored": deobfuscate_texts(texts, model)},
        "restored string",
    )


def deobfuscate_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    words = _tokenize_with_spaced_runs(TextBytes(texts))
    decoded = viterbi_decode(build_lattice(to_code_points(words.vocabulary)), model)
    restored = pa.array(
        decoded[decoded != _EMPTY_SYMBOL].tobytes().decode("utf-32-le").split("\n"),
        pa.large_string(),
    )
    return pc.binary_join(
        to_list_array(restored.take(words.code), words.counts),
        pa.scalar(" ", pa.large_string()),
    )


def build_lattice(chars: np.ndarray) -> Lattice:
    """Build the lattice for `END`-terminated words. Trailing punctuation and words with no letters are not edited."""
    sizes = np.diff(np.flatnonzero(chars == END), prepend=-1)
    (word_idx, char_idx), starts = enumerate_runs(sizes), sizes_to_offsets(sizes)[:-1]
    is_letter = to_symbols(chars) != BOUNDARY
    is_filler = _is_in(chars, FILLERS)
    is_space = chars == ord(" ")
    trimmed_lengths = np.maximum.reduceat(
        np.where(_is_in(chars, CLOSERS + "\n"), 0, char_idx + 1), starts
    )
    is_editable = (
        char_idx
        < (trimmed_lengths * np.logical_or.reduceat(is_letter, starts))[word_idx]
    )

    homoglyph_table = np.full((128, 2), _EMPTY_SYMBOL, chars.dtype)
    for glyph, letters in HOMOGLYPHS.items():
        homoglyph_table[ord(glyph), : len(letters)] = list(letters.encode())
    candidates = np.column_stack(
        [chars, homoglyph_table.take(chars, axis=0, mode="clip"), np.zeros_like(chars)]
    )

    costs = np.full(candidates.shape, np.inf, np.float32)
    costs[:, 0] = _INTRUSION * (is_editable & ~is_letter & ~is_space)
    costs[:, 1:3][
        is_editable[:, None] & (candidates[:, 1:3] != _EMPTY_SYMBOL)
    ] = _DISGUISE
    costs[is_editable & is_filler, 3] = _FILLING
    costs[is_editable & is_space, 3] = _SPACING
    non_filler = np.flatnonzero(~is_filler)
    is_repeat = chars[non_filler] == np.roll(chars[non_filler], 1)
    can_delete = is_repeat & is_editable[non_filler]
    costs[non_filler[can_delete], 3] = np.where(
        (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))[can_delete],
        _STRETCHING,
        _DOUBLING,
    )
    return Lattice(
        candidates,
        costs,
        (chars == END) | (char_idx % _STRETCH_CHARACTERS == _STRETCH_CHARACTERS - 1),
    )


def viterbi_decode(lattice: Lattice, model: CharacterModel) -> np.ndarray:
    """Return each character's decoded code point on the minimum-cost path, or 0 if it is deleted."""
    starts = np.flatnonzero(np.roll(lattice.is_last, 1))
    ambiguous_positions = np.flatnonzero(np.isfinite(lattice.costs[:, 1:])) // (
        lattice.costs.shape[1] - 1
    )
    ambiguous_starts = starts[
        np.unique(np.searchsorted(starts, ambiguous_positions, side="right") - 1)
    ]
    decoded = lattice.readings[:, 0].copy()
    for offset in range(0, len(ambiguous_starts), _STRETCHES_AT_ONCE):
        on_path = np.zeros(0, np.int64)
        for position, candidate, parent in reversed(
            _viterbi_forward(
                lattice, ambiguous_starts[offset:][:_STRETCHES_AT_ONCE], model
            )
        ):
            on_path = np.concatenate(
                [on_path, np.flatnonzero(lattice.is_last[position])]
            )
            decoded[position[on_path]], on_path = candidate[on_path], parent[on_path]
    return decoded


def _viterbi_forward(
    lattice: Lattice, starts: np.ndarray, model: CharacterModel
) -> list[tuple[np.ndarray, ...]]:
    """Run the Viterbi forward pass, returning (position, candidate, parent) of the best path per step and context."""
    position = starts
    segment = np.arange(len(starts), dtype=np.uint64)
    context = np.full(len(starts), BOUNDARY)
    cost = np.zeros(len(starts))
    trellis, active = [], np.arange(len(starts))
    while active.size:
        path, choice = np.nonzero(np.isfinite(lattice.costs[position[active]]))
        parent = active[path]
        position = position[parent]
        segment = segment[parent]
        prev_context = context[parent]
        candidate = lattice.readings[position, choice]
        symbol = to_symbols(candidate)
        ngram = prev_context << SYMBOL_BITS | symbol
        is_deleted = candidate == _EMPTY_SYMBOL
        is_boundary = symbol == BOUNDARY
        is_unscored = is_deleted | (is_boundary & (prev_context == BOUNDARY))
        cost = (
            cost[parent]
            + lattice.costs[position, choice]
            + np.where(is_unscored, 0, model.surprise(ngram))
        )
        context = np.where(
            is_deleted,
            prev_context,
            np.where(is_boundary, BOUNDARY, ngram & (1 << _CONTEXT_BITS) - 1),
        )
        context[lattice.is_last[position]] = BOUNDARY

        best = _argmin_by_key(segment << _CONTEXT_BITS | context, cost)
        trellis.append((position[best], candidate[best], parent[best]))
        active = np.flatnonzero(~lattice.is_last[position[best]])
        position = position[best] + 1
        segment = segment[best]
        context = context[best]
        cost = cost[best]
    return trellis


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    is_group_start = np.concatenate([[True], np.diff(keys[order]) != 0])
    group = np.cumsum(is_group_start) - 1
    min_idx = np.flatnonzero(
        costs[order]
        == np.minimum.reduceat(costs[order], np.flatnonzero(is_group_start))[group]
    )
    return order[min_idx[np.diff(group[min_idx], prepend=-1) != 0]]


def _tokenize_with_spaced_runs(text_bytes: TextBytes) -> TokenizedTexts:
    """Tokenize, merging runs of three or more single-character words so the decoder can choose which spaces to keep."""
    word_mask = NOT_SPACE[text_bytes.data]
    words = text_bytes.words(word_mask)
    is_single_char = to_numpy(
        pc.match_substring_regex(words.vocabulary, _SINGLE_CHARACTER_PATTERN)
    )[words.code]
    pairs = np.flatnonzero(
        is_single_char[:-1] & is_single_char[1:] & (np.diff(words.owner) == 0)
    )
    merge_pairs = pairs[
        (np.diff(pairs, prepend=-2) == 1) | (np.diff(pairs, append=-2) == 1)
    ]
    if not merge_pairs.size:
        return words
    pair_idx, gap_offset = enumerate_runs(
        words.start[merge_pairs + 1] - words.end[merge_pairs]
    )
    gaps = words.end[merge_pairs][pair_idx] + gap_offset
    word_mask[gaps] = text_bytes.data[gaps] == ord(" ")
    return text_bytes.words(word_mask)


def _is_in(code_points: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(np.arange(128), list(charset.encode())).take(
        code_points, mode="clip"
    )
