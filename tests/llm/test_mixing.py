import re
from collections import Counter

import pytest

from ridgeway.llm import mixing
from ridgeway.llm.mixing import MixtureConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plan,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

# Number of ten-word documents per source. In code point order, the source weights are 5, 2, 1, 5, then 2 for null.
COUNTS = {"Z": 10, "a": 100, "b": 2000, "é": 890, None: 1000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    return with_clashing_columns(
        documents(
            spark, [(n, "w\tw " * 5, None, source) for n, source in enumerate(sources)]
        )
    )


def targets_by_source(plan):
    return {row.source: row.target for row in plan}


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(docs):
    plan = plan_mix(docs, MixtureConfig((5, 2, 1))).collect()
    # Sources Z and a are capped at 3x their size, leaving 36,700 words for the rest, whose weights sum to 8.
    assert targets_by_source(plan) == pytest.approx(
        {"Z": 300, "a": 3000, "b": 4587.5, "é": 22937.5, None: 9175}
    )
    for source, target in targets_by_source(plan).items():
        assert sum(
            row.size * row.copies for row in plan if row.source == source
        ) == pytest.approx(target, rel=0.1)
    assert all(row.copies - int(row.rate) in (0, 1) and row.copies <= 3 for row in plan)


def test_redistribution_repeats_until_no_source_exceeds_its_cap(docs):
    plan = plan_mix(docs, MixtureConfig((5, 2, 1), share=2.5)).collect()
    assert targets_by_source(plan) == pytest.approx(
        {"Z": 300, "a": 3000, "b": 40_000, "é": 26_700, None: 30_000}
    )
    assert {
        row.copies for row in plan_mix(docs, MixtureConfig((1,), share=10)).collect()
    } == {3}


def test_named_weights_exclude_unlisted_sources(docs):
    plan = plan_mix(docs, MixtureConfig({"b": 3, None: 1, "absent": 9})).collect()
    assert targets_by_source(plan) == pytest.approx(
        {"Z": 0, "a": 0, "b": 30_000, "é": 0, None: 10_000}
    )


def test_output_matches_mix_plan_with_and_without_broadcast(docs, monkeypatch):
    config = MixtureConfig((5, 2, 1))
    copies = dict(plan_mix(docs, config).select("doc_id", "copies").collect())
    expected = [row for row in docs.collect() for _ in range(copies[row.doc_id])]
    mixed = mix_documents(docs, config)
    assert not re.search("Python|Arrow|Pandas", executed_plan(mixed))
    assert_rows_equal(mixed, expected)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(mix_documents(docs.repartition(7), config), expected)


def test_handles_edge_case_documents(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, (1, None, None, "wordless")])
    plan = plan_mix(docs, MixtureConfig((1,))).collect()
    word_counts = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert Counter(
        (row.doc_id, row.size) for row in plan if row.copies == 1
    ) == Counter(word_counts)
    assert [(row.target, row.copies) for row in plan if row.source] == [(0, 0)]


@pytest.mark.parametrize(
    "settings",
    [{"weights": ()}, {"weights": {"a": -1}}, {"weights": (1,), "max_repeats": 0}],
)
def test_rejects_invalid_mixture_config(settings):
    with pytest.raises(ValueError):
        MixtureConfig(**settings)
