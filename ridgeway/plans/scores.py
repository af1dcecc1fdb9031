"""Queries that evaluate external classifiers from their logged scores. Duplicate records are counted once."""

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets.scores import classify_valid_scores
from ridgeway.functions.numeric import classify
from ridgeway.operators import metrics, roc
from ridgeway.operators.ordering import OrderedRows
from ridgeway.runtime.scratch import scratch_path
from ridgeway.sources.tables import SCORE_LOG
from ridgeway.streaming.models import DailyConfusion

_MODEL = ["model_id"]


def threshold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each score to a predicted class and, where the label is known, flag whether it is correct."""
    return _read_distinct_scores(spark, folder).selectExpr(
        "score_id",
        "model_id",
        f"{classify('score')} AS predicted",
        "IF(actual IN (0, 1), predicted = actual, NULL) AS correct",
    )


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's accuracy and its majority-class baseline."""
    return metrics.accuracy(
        classify_valid_scores(_read_distinct_scores(spark, folder)), _MODEL
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each classifier's predictions by actual and predicted class."""
    return metrics.confusion_matrix(
        classify_valid_scores(_read_distinct_scores(spark, folder)), _MODEL
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's exact ROC curve, dropping redundant points."""
    return roc.roc_curve(_read_ranked_thresholds(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC."""
    return roc.roc_area(_read_ranked_thresholds(spark, folder))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes TPR - FPR per classifier, and compare accuracy with the 0.5 threshold."""
    return roc.best_threshold(_read_ranked_thresholds(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each classifier's ROC AUC to within 0.003, without ranking its scores."""
    return roc.approximate_roc_area(
        classify_valid_scores(_read_distinct_scores(spark, folder)), _MODEL
    )


def approx_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each classifier's ROC curve at 101 points, without ranking its scores."""
    return roc.approximate_roc_curve(
        classify_valid_scores(_read_distinct_scores(spark, folder)), _MODEL
    )


def stream_daily_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Process the full score stream and return the confusion matrix and accuracy per classifier and day."""
    job = DailyConfusion(spark, scratch_path(spark, "daily-confusion"))
    job.catch_up(SCORE_LOG.path(folder))
    return job.read(job.DAYS)


def _read_distinct_scores(spark: SparkSession, folder: str) -> DataFrame:
    return (
        SCORE_LOG.read(spark, folder)
        .select("score_id", "model_id", "score", "actual")
        .distinct()
    )


def _read_ranked_thresholds(spark: SparkSession, folder: str) -> OrderedRows:
    return roc.rank_score_thresholds(
        classify_valid_scores(_read_distinct_scores(spark, folder)), _MODEL
    )
