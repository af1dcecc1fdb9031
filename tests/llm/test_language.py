import numpy as np
import pytest

from ridgeway.llm import gru
from ridgeway.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    detect_language_spans,
)
from ridgeway.llm.training import balanced_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

NO_LETTER_DOC_IDS = {9001, 9002, 9003, 9004}


def make_labelled_docs(start_id, docs_per_lang):
    return [
        (n, generate_text(5 + n % 60, n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * docs_per_lang, start_id)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_clashing_columns(
            documents(spark, make_labelled_docs(0, 60) + EDGE_CASE_TEXTS)
        ),
        steps=80,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GRUWeights(
        *(weights.astype(float) for weights in gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(0, 4, (7, 5))
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -np.log(
            gru.predict_probabilities(network, windows)[:, labels, np.arange(5)]
        ).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, windows, labels)
    ):
        direction = rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            np.sum(gradient * direction), rel=1e-3
        )
        weights -= 1e-7 * direction


def test_identifies_language_of_unseen_texts(spark, model):
    rows = identify_language(
        documents(spark, make_labelled_docs(1000, 50)), model
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in rows)
    assert all(
        sum(row.probabilities.values()) == pytest.approx(1, abs=1e-5) for row in rows
    )


def test_spans_and_probabilities_cover_every_byte(spark, model):
    prefix = generate_text(3000, 1, "aa") + " "
    suffix = generate_text(6000, 1, "bb")
    row = detect_language_spans(
        identify_language(documents(spark, [(1, prefix + suffix)]), model), model
    ).first()
    n_bytes = len(row.text.encode())
    assert row.lang_pred == "bb"
    assert row.probabilities["aa"] == pytest.approx(len(prefix) / n_bytes, abs=0.02)
    labels = [span.lang for span in row.spans for _ in range(span.start, span.end)]
    assert len(labels) == n_bytes
    assert (
        labels[: len(prefix)].count("aa") + labels[len(prefix) :].count("bb")
        > 0.98 * n_bytes
    )


def test_handles_edge_case_documents(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = detect_language_spans(identify_language(docs, model), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {
        row.doc_id
        for row in rows
        if (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    } == NO_LETTER_DOC_IDS
    assert_rows_equal(
        filter_by_language(docs, model, min_score=0),
        [row for row in docs.collect() if row.doc_id not in NO_LETTER_DOC_IDS],
    )


def test_filter_drops_low_confidence_texts_and_excluded_languages(spark, model):
    mixed_text = " ".join(
        generate_text(200, 1, lang).encode()[:600].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = documents(
        spark,
        [
            (1, generate_text(50, 1, "aa")),
            (2, generate_text(50, 1, "bb")),
            (3, mixed_text),
        ],
    )
    assert_rows_equal(filter_by_language(docs, model).select("doc_id"), [(1,), (2,)])
    assert_rows_equal(
        filter_by_language(docs, model, languages=["bb"]).select("doc_id"), [(2,)]
    )


def test_untrained_model_predicts_undetermined_and_only_drops_texts_without_letters(
    spark,
):
    docs = documents(spark, EDGE_CASE_TEXTS)
    untrained_model = fit_language_model(docs)
    assert_rows_equal(
        identify_language(docs, untrained_model)
        .select("lang_pred", "score")
        .distinct(),
        [("und", 0.0)],
    )
    assert filter_by_language(docs, untrained_model).count() == len(
        EDGE_CASE_TEXTS
    ) - len(NO_LETTER_DOC_IDS)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(50_000).selectExpr(
        "id AS doc_id", "IF(id < 100, 'rare', IF(id < 5000, 'some', 'most')) AS lang"
    )
    sample = balanced_sample(df, "lang", 1100, seed=1)
    counts = dict(sample.groupBy("lang").count().collect())
    assert sum(counts.values()) <= 1100
    assert counts == pytest.approx({"rare": 100, "some": 500, "most": 500}, rel=0.15)
    assert_rows_equal(balanced_sample(df.repartition(7), "lang", 1100, seed=1), sample)
