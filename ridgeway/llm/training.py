"""Shared training utilities: bounded sampling of labelled rows and in-memory logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_NEWTON_STEPS, _SETTLED = 50, 1e-4


def balanced_sample(
    df: DataFrame, label_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` rows by a hash of `doc_id`, balancing the classes of `label_col` as far as possible.

    Adds `weight`, the inverse sampling probability of the row's class. Rows with a null label are excluded.
    """
    df = df.where(F.col(label_col).isNotNull())
    class_counts = (
        df.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .limit(sample_size)
        .collect()
    )
    weights, remaining_rows = [], sample_size
    for remaining_classes, (label, count) in zip(
        range(len(class_counts), 0, -1), reversed(class_counts)
    ):
        quota = min(count, remaining_rows / remaining_classes)
        weights += [F.lit(label), F.lit(count / quota)]
        remaining_rows -= quota
    weighted = df.withColumn(
        "weight", F.create_map(*weights)[F.col(label_col)] if weights else F.lit(1.0)
    )
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", label_col), 11)
        / 2.0**53
        * F.col("weight")
    )
    return weighted.where(sample_key < 1).orderBy(sample_key).limit(sample_size)


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`, dropping other values and null ids. Conflicts resolve to 1."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return (
        int_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def compute_margins(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return features @ coefficients[:-1] + coefficients[-1]


def fit_ridge_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    ridge: float | np.ndarray,
) -> np.ndarray:
    """Fit coefficients (intercept last) by damped Newton steps. They are finite for one class and zero for no rows."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.broadcast_to(ridge, features.shape[1]), 0.01)

    def loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty @ coefficients**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ coefs)
        gradient = (weights * (probabilities - targets)) @ design + penalty * coefs
        weighted_design = (
            design * np.sqrt(weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < _SETTLED:
            break
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs -= step
    return coefs
