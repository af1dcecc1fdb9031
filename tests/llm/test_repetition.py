import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeway.llm import batches
from ridgeway.llm.repetition import apply_repetition_rules, measure_repetition
from ridgeway.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

MEASURES = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeated_fraction",
]


def repeated_ngram_positions(words, size):
    ngrams = [tuple(words[n : n + size]) for n in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    return {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def measures(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    word_chars = sum(map(len, words))
    repeated_fraction = sum(
        len(words[n]) for n in repeated_ngram_positions(words, 5)
    ) / max(word_chars, 1)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        len(repeated_ngram_positions(words, 3)),
        repeated_fraction,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_matches_brute_force(values):
    values = [*values, 0]
    symbols = np.array(values)
    order = sorted(range(len(values)), key=lambda n: values[n:])
    assert build_suffix_array(symbols).tolist() == order

    def lcp_length(a, b):
        return next(n for n in range(len(values)) if values[a + n] != values[b + n])

    assert build_lcp_array(symbols, np.array(order)).tolist() == [
        0,
        *map(lcp_length, order, order[1:]),
    ]
    spans = {
        (a, a + lcp_length(a, b))
        for a in order
        for b in order
        if a != b and lcp_length(a, b)
    }
    maximal_spans = sorted(
        s
        for s in spans
        if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans)
    )
    assert [
        (start, start + length) for start, length in zip(*find_maximal_repeats(symbols))
    ] == maximal_spans


@pytest.mark.parametrize("slice_bytes", [50, batches.SLICE_BYTES])
def test_metrics_match_reference_ngram_counts(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    texts = [
        "a a a",
        "a a a a",
        "a b c",
        "a b c",
        "x\n\n \nx\n \nx \nx\r\nX\n<é> & <é>",
        "no " * 5000,
    ]
    rows = [
        *enumerate(texts),
        *(
            (100 + n, f"{generate_text(n, n % 4)}\n{generate_text(30, n % 4)}")
            for n in range(40)
        ),
        *EDGE_CASE_TEXTS,
    ]
    metrics_df = measure_repetition(with_clashing_columns(documents(spark, rows)))
    assert_rows_equal(
        metrics_df.select("doc_id", *MEASURES),
        [(doc_id, *measures(text)) for doc_id, text in rows],
    )


def test_repeated_spans_are_merged_and_use_code_point_offsets(spark):
    text = "é 1 2 3 4 5 6 😀 1 2 3  4 5 ü 2 3 4 5 6"
    row = (
        measure_repetition(
            documents(spark, [(1, "a b c d e a b c d e"), (2, text)]).coalesce(1)
        )
        .where("doc_id = 2")
        .first()
    )
    assert [text[start:end] for start, end in row.repeated_spans] == [
        "1 2 3 4 5 6",
        "1 2 3  4 5",
        "2 3 4 5 6",
    ]
    assert row.longest_repeat == 5


def test_each_rule_rejects_independently(spark):
    def make_words(start, count):
        return " ".join(f"w{n:04}" for n in range(start, start + count))

    cases = {
        (make_words(0, 50), False, True),
        (make_words(0, 49), True, False),
        (f"{make_words(0, 74)} {make_words(0, 26)}", True, False),
        (f"{make_words(0, 75)} {make_words(0, 25)}", False, False),
        (f"{make_words(0, 85)} {make_words(0, 15)}", False, True),
        (f"{make_words(0, 5000)} {make_words(0, 200)}", False, True),
        (f"{make_words(0, 5000)} {make_words(0, 201)}", False, False),
    }
    result_df = apply_repetition_rules(
        with_clashing_columns(documents(spark, [(0, text) for text, *_ in cases]))
    )
    assert_rows_equal(result_df.select("text", "base_failed", "kept"), cases)
    plan = executed_plan(result_df.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
