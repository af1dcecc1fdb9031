"""Vectorised suffix array and longest common prefix (LCP) construction for integer sequences, in linear memory.

Each sequence must end with a sentinel symbol that occurs nowhere else.
"""

import numpy as np

_COMPARISONS_PER_BATCH = 1 << 21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    unresolved = np.arange(size)
    keys = symbols
    prefix_length = 1
    while unresolved.size:
        order = np.argsort(keys)
        suffix_array[unresolved] = starts = suffix_array[unresolved][order]
        is_group_start = np.concatenate([[True], np.diff(keys[order]) != 0])
        rank[starts] = np.maximum.accumulate(unresolved * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unresolved = unresolved[is_tied]
        starts = starts[is_tied]
        keys = rank[starts] * size + rank[starts + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in `suffix_array` with its predecessor.

    If adjacent suffixes are preceded by the same symbol, their LCP follows from the match starting at that symbol.
    Only the other (irreducible) pairs are compared (Karkkainen, Manzini and Puglisi, 2009), in doubling strides.
    """
    size = len(symbols)
    start = np.arange(size)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    end = start.copy()
    active_pairs = np.flatnonzero(
        (symbols == symbols[predecessor])
        & (np.roll(symbols, 1) != symbols[predecessor - 1])
    )
    stride = 1
    while active_pairs.size:
        stride = min(2 * stride, max(_COMPARISONS_PER_BATCH // active_pairs.size, 1))
        positions = end[active_pairs, None] + np.arange(stride)
        predecessor_positions = (
            positions + (predecessor[active_pairs] - active_pairs)[:, None]
        )
        mismatches = symbols.take(positions, mode="clip") != symbols.take(
            predecessor_positions, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        end[active_pairs] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active_pairs = active_pairs[~has_mismatch]
    return (np.maximum.accumulate(end) - start)[suffix_array]


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeated substring not contained in a longer one, sorted by start and end.

    Suffixes that begin with the same repeat form an LCP interval, whose depth is their common prefix length. The
    longest repeat starting at a suffix is its deepest interval: the larger of its LCPs with its two neighbours.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    length = np.empty(len(symbols), np.int64)
    length[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    start = np.flatnonzero((length > 0) & (length >= np.roll(length, 1)))
    return start, length[start]
