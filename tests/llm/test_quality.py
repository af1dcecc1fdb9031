import codecs

import numpy as np
import pytest

from ridgeway.llm.quality import CoTrainingConfig, co_train, score_quality, with_labels
from ridgeway.llm.quality_views import extract_document_features
from ridgeway.llm.training import fit_ridge_logistic, sigmoid, compute_margins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
N_LABELLED = 300


def page(n):
    """Build a document row, making every third one a low-quality content farm page.

    Low-quality text is uppercase or ROT13. ROT13 pages are never labelled, so only their source indicates their quality.
    """
    text = generate_text(40 + n % 50, n)
    if n % 3:
        return n, text, None, "library"
    return (
        n,
        text.upper() if n < N_LABELLED or n % 2 else codecs.encode(text, "rot13"),
        None,
        "farm",
    )


@pytest.fixture(scope="module")
def corpus(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*map(page, range(1500)), *EDGE_CASE_TEXTS])
    )
    labels = [(n, int(n % 3 > 0)) for n in range(N_LABELLED)] + [
        (None, 0),
        (9001, None),
        (9010, 1),
        (9010, 1),
        (400, 7),
    ]
    return with_labels(
        extract_document_features(docs_df),
        with_clashing_columns(stored(spark, labels, LABEL_SCHEMA)),
    )


def accuracy(corpus, model, column):
    unlabelled_rows = (
        score_quality(corpus, model)
        .where(f"doc_id BETWEEN {N_LABELLED} AND 1500")
        .collect()
    )
    return np.mean(
        [(row[column] >= 0.5) == (row.doc_id % 3 > 0) for row in unlabelled_rows]
    )


def test_co_training_improves_accuracy_on_unlabelled_documents(corpus):
    baseline = co_train(corpus, CoTrainingConfig(exchanges=0))
    co_trained = co_train(corpus, CoTrainingConfig(confidence=0.75))
    assert (
        set(baseline.pseudo_labels.values()) == {0}
        and min(co_trained.pseudo_labels.values()) > 500
    )
    assert accuracy(corpus, baseline, "content_score") < 0.9
    assert accuracy(corpus, co_trained, "content_score") > 0.98
    assert accuracy(corpus, co_trained, "score") > 0.98


def test_pseudo_label_count_is_bounded_and_every_row_is_scored(corpus):
    model = co_train(corpus, CoTrainingConfig(exchanges=2, exchange_size=50))
    assert 0 < sum(model.pseudo_labels.values()) <= 100
    scores = (
        score_quality(corpus, model)
        .select("content_score", "metadata_score", "score")
        .collect()
    )
    assert (
        len(scores) == 1500 + len(EDGE_CASE_TEXTS)
        and 0 <= np.min(scores) <= np.max(scores) <= 1
    )


def test_scores_default_to_half_without_labels(spark):
    corpus = with_labels(
        extract_document_features(documents(spark, EDGE_CASE_TEXTS), fields=()),
        stored(spark, [], LABEL_SCHEMA),
    )
    assert {row.score for row in score_quality(corpus, co_train(corpus)).collect()} == {
        0.5
    }


def test_fit_ridge_logistic_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    true_coefficients = np.array([2, -1, 0.5])
    labels = rng.random(20_000) < sigmoid(compute_margins(features, true_coefficients))
    assert fit_ridge_logistic(features, labels, np.ones(20_000), 0.1) == pytest.approx(
        true_coefficients, abs=0.08
    )
