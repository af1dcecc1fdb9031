"""Semi-supervised quality classifier, co-trained on a few labels and many unlabelled documents.

One logistic model uses a document's content and another its page metadata (Blum and Mitchell, 1998). In each
round, both score all unlabelled documents, and each model's high-confidence predictions become pseudo-labels for
the other. Held-out ground-truth labels are used to calibrate both views and fit their blending weights.

Texts are read once, in full, and never shuffled. Null text is scored as an empty string. Duplicate rows are each
scored, and rows with a null id are unlabelled. If there are no labels, all scores are 0.5. Other columns are
ignored, and empty input produces empty output.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.arrow import ArrowColumn, to_numpy
from ridgeway.llm.quality_views import content_features, metadata_features
from ridgeway.llm.training import (
    balanced_sample,
    fit_ridge_logistic,
    get_valid_labels,
    sigmoid,
    compute_margins,
)
from ridgeway.operators.combine import join_per_group
from ridgeway.runtime.scratch import write_snapshot

_FEATURE_EXTRACTORS = {"content": content_features, "metadata": metadata_features}
_RIDGE_PENALTIES = {"content": 0.03, "metadata": 1.0}
# Every nth labelled row is held out for calibration. Pseudo-labels are down-weighted relative to true labels.
_CALIBRATION_STRIDE, _PSEUDO_WEIGHT = 4, 0.5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Use at most `sample_size` labelled rows. Each of the `exchanges` rounds pseudo-labels up to `exchange_size`
    documents, balanced by view and class, whose calibrated probability for either class is at least `confidence`.
    """

    sample_size: int = 6000
    exchanges: int = 3
    exchange_size: int = 2000
    confidence: float = 0.9
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: each view's calibrated log-odds coefficients and pseudo-label count, plus the `blend`
    coefficients that combine the views' log-odds.
    """

    views: dict[str, np.ndarray]
    pseudo_labels: dict[str, int]
    blend: np.ndarray


def with_labels(
    features: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Join `label` (1 for good, 0 for poor, or null) to the output of `extract_document_features` and snapshot it."""
    return write_snapshot(
        join_per_group(features, get_valid_labels(labels, label_col), ["doc_id"])
    ).rows


def co_train(
    corpus: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train the content and metadata models on the output of `with_labels`."""
    labelled = balanced_sample(
        corpus, "label", config.sample_size, config.seed
    ).toArrow()
    labelled = labelled.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    is_calibration = np.arange(len(labelled)) % _CALIBRATION_STRIDE == 1
    train = labelled.filter(~is_calibration)
    calibration = labelled.filter(is_calibration)
    pseudo_labels = {view: {} for view in _FEATURE_EXTRACTORS}
    model = _fit_views(train, pseudo_labels, calibration)
    for iteration in range(1, config.exchanges + 1):
        candidates = _select_pseudo_labels(
            score_quality(corpus.where("label IS NULL"), model), config.confidence
        )
        for row in balanced_sample(
            candidates, "kind", config.exchange_size, config.seed + iteration
        ).collect():
            pseudo_labels[row.student][row.doc_id] = row[row.student], row.label
        model = _fit_views(train, pseudo_labels, calibration)
        log.info("pseudo-labels after exchange %d: %s", iteration, model.pseudo_labels)
    return model


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Add the probability that a document is good: `content_score`, `metadata_score` and the combined `score`."""

    @F.arrow_udf("content_score double, metadata_score double, score double")
    def predict_scores(content: pa.Array, metadata: pa.Array) -> pa.Array:
        logits = _log_odds({"content": content, "metadata": metadata}, model.views)
        probabilities = sigmoid(
            np.vstack([logits.T, compute_margins(logits, model.blend)])
        )
        return pa.StructArray.from_arrays(
            list(probabilities), ["content_score", "metadata_score", "score"]
        )

    return features.select(
        "*", F.inline_outer(F.array(predict_scores("content", "metadata")))
    )


def _select_pseudo_labels(scored: DataFrame, confidence: float) -> DataFrame:
    unpivot_expr = "stack(2, 'metadata', content_score, 'content', metadata_score) AS (student, chance)"
    candidates = scored.selectExpr("doc_id", *_FEATURE_EXTRACTORS, unpivot_expr).where(
        f"greatest(chance, 1 - chance) >= {confidence}"
    )
    return candidates.selectExpr(
        "* EXCEPT (chance)",
        "int(chance > 0.5) AS label",
        "concat(student, label) AS kind",
    )


def _fit_views(
    train: pa.Table, pseudo_labels: dict[str, dict], calibration: pa.Table
) -> QualityModel:
    """Fit each view on the labelled training rows and the other view's pseudo-labels, then calibrate."""
    views = {}
    for view, extract_features in _FEATURE_EXTRACTORS.items():
        pseudo_rows = pseudo_labels[view].values()
        inputs = pa.chunked_array(
            [
                *train[view].chunks,
                pa.array([row for row, _ in pseudo_rows], train[view].type),
            ]
        )
        targets = np.append(
            to_numpy(train["label"]), [label for _, label in pseudo_rows]
        )
        weights = np.repeat([1, _PSEUDO_WEIGHT], [len(train), len(pseudo_rows)])
        coefficients = fit_ridge_logistic(
            extract_features(inputs), targets, weights, _RIDGE_PENALTIES[view]
        )
        slope, intercept = _calibrate(
            compute_margins(extract_features(calibration[view]), coefficients)[:, None],
            calibration,
        )
        views[view] = slope * coefficients
        views[view][-1] += intercept
    blend = _calibrate(
        _log_odds({view: calibration[view] for view in views}, views), calibration
    )
    return QualityModel(
        views,
        {view: len(pseudo_rows) for view, pseudo_rows in pseudo_labels.items()},
        blend,
    )


def _log_odds(
    columns: dict[str, ArrowColumn], views: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [
            compute_margins(_FEATURE_EXTRACTORS[view](columns[view]), views[view])
            for view in _FEATURE_EXTRACTORS
        ]
    )


def _calibrate(margins: np.ndarray, calibration: pa.Table) -> np.ndarray:
    """Fit Platt scaling weighted to the true class proportions. Smoothed targets limit overconfidence on small samples."""
    labels = to_numpy(calibration["label"])
    weights = to_numpy(calibration["weight"])
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_ridge_logistic(
        margins, targets, weights * len(weights) / max(weights.sum(), 1), ridge=0.1
    )
