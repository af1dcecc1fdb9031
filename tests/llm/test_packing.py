import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeway.llm.packing import assemble_sequences, pack_best_fit, pack, pack_documents
from ridgeway.llm.queries import load_default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, group_rows

ITEM_SCHEMA = "doc_id bigint, n_tokens int, source string, cluster int"


def assert_valid_packing(placements, capacity):
    for sequence_id, pieces in group_rows(placements, "sequence_id").items():
        if sequence_id is None:
            assert {piece.n_tokens for piece in pieces} == {0}
            continue
        offset = 0
        for piece in sorted(pieces, key=lambda piece: piece.position):
            assert piece.position == offset
            offset += piece.n_tokens
        assert offset <= capacity
        for column in ("source", "cluster"):
            values = [piece[column] for piece in pieces if piece[column] is not None]
            assert len(values) == len(set(values))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 16), st.sampled_from([0, 1, 2, 4, 9, 10, 17, 20])),
        max_size=80,
    )
)
def test_best_fit_selects_tightest_compatible_bin(pieces):
    free_space, bin_tags = [], []
    for (size, tags), (bin_index, position) in zip(
        pieces, pack_best_fit([s for s, _ in pieces], [t for _, t in pieces], 16)
    ):
        candidate_space = [
            space
            for space, used_tags in zip(free_space, bin_tags)
            if space >= size and not used_tags & tags
        ]
        if candidate_space:
            assert (
                free_space[bin_index] == min(candidate_space)
                and not bin_tags[bin_index] & tags
            )
        else:
            assert bin_index == len(free_space)
            free_space, bin_tags = [*free_space, 16], [*bin_tags, 0]
        assert position == 16 - free_space[bin_index]
        free_space[bin_index] -= size
        bin_tags[bin_index] |= tags


def test_search_skips_conflicting_bins(spark):
    items = [
        (1, 90, "a", None),
        (2, 80, "b", 7),
        (3, 70, "c", None),
        (4, 60, "d", None),
        (5, 10, "a", 7),
    ]
    items += [(10 + n, 100, None, None) for n in range(4)]
    placements = {
        row.doc_id: row
        for row in pack(stored(spark, items, ITEM_SCHEMA), capacity=100).collect()
    }
    assert (placements[5].sequence_id, placements[5].position) == (
        placements[3].sequence_id,
        70,
    )


def test_packs_all_tokens_efficiently_despite_source_skew(spark):
    rng = random.Random(3)
    items = [
        (n, rng.randint(1, 150), f"s{n % 20 * (n % 3 > 0)}", n % 2500)
        for n in range(3000)
    ]
    items += [
        (None, 30, None, None),
        (-1, None, "s1", 1),
        (-2, 0, "s1", 1),
        (-3, 10_050, "s2", 2),
        *[(-4, 5, "s3", 3)] * 3,
    ]
    items_df = stored(spark, items, ITEM_SCHEMA)
    placements = pack(items_df, capacity=100, shard_pieces=500).collect()
    assert_valid_packing(placements, 100)
    for doc_id, pieces in group_rows(placements, "doc_id").items():
        covered = Counter(
            token
            for p in pieces
            for token in range(p.first_token, p.first_token + p.n_tokens)
        )
        assert covered == Counter(
            token
            for item in items
            if item[0] == doc_id
            for token in range(item[1] or 0)
        )
    assert {row.doc_id for row in placements} == {item[0] for item in items}
    assert sum(row.n_tokens for row in placements) > 0.93 * 100 * len(
        {row.sequence_id for row in placements}
    )
    assert_rows_equal(
        pack(items_df.repartition(7), capacity=100, shard_pieces=500), placements
    )


def test_assembled_sequences_preserve_all_document_tokens(spark):
    texts = (
        [(n, generate_text(5 + 9 * n, n), None, f"s{n % 5}") for n in range(30)]
        + EDGE_CASE_TEXTS
        + [(50, " " * 1_200_000)]
    )
    docs = with_clashing_columns(documents(spark, texts))
    tokenizer = load_default_tokenizer(spark)
    placements = pack_documents(docs, tokenizer, capacity=4096)
    tokens = dict(
        assemble_sequences(placements, docs, tokenizer)
        .select("sequence_id", "tokens")
        .collect()
    )
    pieces = placements.orderBy("copy", "piece").collect()
    assert_valid_packing(pieces, 4096)
    expected = group_rows(
        docs.select("doc_id", tokenizer.ids().alias("ids")).collect(), "doc_id"
    )
    for doc_id, doc_pieces in group_rows(pieces, "doc_id").items():
        actual = [
            t
            for p in doc_pieces
            if p.n_tokens
            for t in tokens[p.sequence_id][p.position : p.position + p.n_tokens]
        ]
        assert actual == [token for row in expected.pop(doc_id) for token in row.ids]
    assert not expected


def test_token_ids_match_published_vocabulary(spark):
    docs = documents(spark, [(1, "Hello world"), (2, None), (3, " world" * 20_000)])
    tokenizer = load_default_tokenizer(spark)
    expected = [
        (1, [15496, 995, 50256], 3),
        (2, [], 0),
        (3, [995] * 20_000 + [50256], 20_001),
    ]
    assert_rows_equal(
        docs.select("doc_id", tokenizer.ids(), tokenizer.count()), expected
    )


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([], ITEM_SCHEMA), capacity=0)
