import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ridgeway.llm.character_model import fit_character_model, to_code_points
from ridgeway.llm.deobfuscation import viterbi_decode, build_lattice, deobfuscate
from ridgeway.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP1D!": "stupid!",
    "l o s e r": "loser",
    "i.d.i.o.t.": "idiot.",
    "stuuuuupiiid": "stupid",
    "w0rth-le$$": "worthless",
    "5 7 u u u p  1 d, kalo": "stupid, kalo",
    "worthlesssss": "worthless",
}


def make_toxic_text(seed, insults):
    return " ".join(
        f"{generate_text(10 + seed % 30, (seed, k))} {insult}"
        for k, insult in enumerate(insults)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            make_toxic_text(
                n, [INSULTS[n % 4], INSULTS[n % 3]] if n % 5 == 0 else ["", ""]
            ),
        )
        for n in range(500)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9010, 0),
        (9010, 0),
    ]
    docs = with_clashing_columns(documents(spark, rows + EDGE_CASE_TEXTS))
    return fit_toxicity_model(
        docs, with_clashing_columns(stored(spark, labels, "doc_id bigint, toxic int"))
    )


def total_surprisal(model, text):
    ngrams = []
    for word in "".join(
        character if character.isalpha() else " " for character in text
    ).split():
        padded = f" {word} "
        ngrams += [
            int.from_bytes(padded[max(n - 3, 0) : n + 1].encode("utf-16-be"))
            for n in range(1, len(padded))
        ]
    return model.surprise(np.array(ngrams, np.uint64)).sum()


def test_viterbi_finds_minimum_cost_path(model):
    words = ["1d10t", "k a 1 o", "l0$$er", "a", "tu-u.u", "m1!1k", "6o_o"]
    decoded_batch = viterbi_decode(
        build_lattice(to_code_points(pa.array(words))), model.spelling
    )
    for word, decoded in zip(
        words, np.split(decoded_batch, np.cumsum([len(word) + 1 for word in words]))
    ):
        lattice = build_lattice(to_code_points(pa.array([word])))
        arcs = [
            {r: c for r, c in zip(*row) if math.isfinite(c)}
            for row in zip(lattice.readings, lattice.costs)
        ]
        path_costs = {
            path: sum(map(dict.get, arcs, path))
            + total_surprisal(model.spelling, "".join(chr(r) for r in path if r))
            for path in product(*arcs)
        }
        assert path_costs[tuple(decoded)] == pytest.approx(
            min(path_costs.values()), abs=1e-3
        )


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        generate_text(200, "plain"),
        "kalo, in 2024: 1 + 1 = 2!",
        "мило 😀 été",
        "",
    ]
    expected = [
        *OBFUSCATIONS.items(),
        *zip(plain_texts, plain_texts),
        (None, ""),
        ("Kalo\n\tMi ", "kalo mi"),
    ]
    restored_df = deobfuscate(
        documents(spark, [(0, text) for text, _ in expected]), model.spelling
    )
    assert_rows_equal(restored_df.select("text", "restored"), expected)


def test_obfuscated_and_plain_insults_score_as_toxic(spark, model):
    rows = [
        (n, make_toxic_text(n, [insult] * 2), "toxic")
        for n, insult in enumerate([*OBFUSCATIONS, *INSULTS], 1000)
    ]
    rows += [
        (n, make_toxic_text(n, ["2024", "k a l o"]), "clean") for n in range(2000, 2100)
    ]
    rows += [(3000, f"{generate_text(50_000, 1)} 1d10t l0ser stup1d", "toxic")]
    for row in score_toxicity(documents(spark, rows), model).collect():
        assert (
            (row.score >= 0.7 and row.terms) if row.lang == "toxic" else row.score < 0.1
        )


def test_character_model_counts_every_word_occurrence(spark):
    base_model, doubled_model = (
        fit_character_model(documents(spark, [(0, "Abc, abd 7")] * n))
        for n in (500, 1000)
    )
    assert np.array_equal(2 * base_model.counts, doubled_model.counts)
    assert total_surprisal(doubled_model, "abc") == pytest.approx(math.log(2), abs=0.06)


def test_scores_edge_case_rows(spark, model):
    scored_rows = score_toxicity(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.7 for row in scored_rows
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_fit_handles_single_class_or_empty_labels(spark, labels, is_toxic):
    docs = documents(spark, [(1, "kalo mi"), (2, None)])
    fitted_model = fit_toxicity_model(
        docs, stored(spark, labels, "doc_id bigint, toxic int")
    )
    assert [
        row.score > 0.5 for row in score_toxicity(docs, fitted_model).collect()
    ] == [is_toxic] * 2


def test_duplicated_toxic_document_does_not_make_neutral_words_toxic(spark):
    rows = [
        (
            n,
            make_toxic_text(
                n, [INSULTS[n % 4], INSULTS[n % 3]] if n % 5 == 0 else ["", ""]
            ),
        )
        for n in range(500)
    ]
    rows += [(n, "the harbour idiot mends umbrellas") for n in range(500, 750)]
    labels = stored(
        spark,
        [(n, int(n % 5 == 0 or n >= 500)) for n, _ in rows],
        "doc_id bigint, toxic int",
    )
    fitted_model = fit_toxicity_model(documents(spark, rows), labels)
    scored_df = score_toxicity(
        documents(spark, [(1, "the harbour mends umbrellas"), (2, "stupid idiot")]),
        fitted_model,
    )
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.7"), [(1, False), (2, True)]
    )


def test_keeps_double_letter_in_rare_word_and_removes_spurious_repeat(spark):
    character_model = fit_character_model(
        documents(spark, [(1, "les " * 5000 + "worthless idiot " * 20)])
    )
    restored_df = deobfuscate(
        documents(spark, [(1, "worthless idiiot")]), character_model
    )
    assert restored_df.first().restored == "worthless idiot"
