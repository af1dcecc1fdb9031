"""Queries on passengers and their survival. Duplicate passenger records are counted once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets.passengers import (
    ATTRIBUTES,
    CATEGORY_ENCODINGS,
    FEATURES,
    TARGET,
    fit_survival_model,
    fit_survival_models_by_line,
    prepare_training_data,
)
from ridgeway.functions.sql import array, literals
from ridgeway.jobs.survival import (
    predict_survival,
    prepare_passengers,
    survival_classifier,
)
from ridgeway.operators import preparation
from ridgeway.operators.logistic import fit_logistic_subsets
from ridgeway.operators.metrics import (
    ACCURACY,
    CONFUSION_MATRIX_CELLS,
    compute_confusion_matrix,
)
from ridgeway.operators.roc import rank_score_thresholds, roc_area
from ridgeway.operators.scoring import predict_class
from ridgeway.operators.splits import exact_split
from ridgeway.runtime.parallel import run_concurrently
from ridgeway.runtime.scratch import checkpoint, scratch_path, write_snapshot
from ridgeway.sources.inputs import Input
from ridgeway.sources.tables import PASSENGERS
from ridgeway.streaming.models import PassengerScoring

HOLDOUT_TRIALS = 5


def missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each column, count the passengers missing that value and those missing only that value."""
    report_df = preparation.missing_values(
        PASSENGERS.read(spark, folder).distinct(), ATTRIBUTES
    )
    return report_df.withColumnRenamed("n_rows", "n_passengers")


def complete_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct raw passenger records that have no missing values."""
    return preparation.drop_incomplete(PASSENGERS.read(spark, folder)).distinct()


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode each passenger's sex and embarkation port, and flag unknown categories."""
    code_exprs = (
        f"{preparation.category_code_expr(name, encoding)} AS {name}_code"
        for name, encoding in CATEGORY_ENCODINGS.items()
    )
    has_unknown_category = " OR ".join(
        preparation.is_unknown_category(name, encoding)
        for name, encoding in CATEGORY_ENCODINGS.items()
    )
    return (
        PASSENGERS.read(spark, folder)
        .selectExpr("passenger_id", *code_exprs, f"{has_unknown_category} AS unlisted")
        .distinct()
    )


def passenger_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the design matrix (intercept, features and label) from complete passenger records."""
    source = Input(PASSENGERS.path(folder))
    return prepare_passengers(spark, source, scratch_path(spark, "design")).read(
        "design_matrix"
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each passenger to the train or test set using an exact, reproducible 70/30 random split."""
    ids_df = write_snapshot(
        PASSENGERS.read(spark, folder).select("passenger_id").distinct()
    ).rows
    split = exact_split(ids_df, "passenger_id")
    return split.label(ids_df).selectExpr(
        "*", f"{split.n_train}L AS n_train", f"{split.n_test}L AS n_test"
    )


def survival_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the survival model on 70% of the complete records and return train and test predictions."""
    source = Input(PASSENGERS.path(folder))
    return survival_classifier(spark, source, scratch_path(spark, "classifier")).read(
        "predictions"
    )


def logit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard error, z-test and 95% confidence interval of each survival model coefficient."""
    return (
        fit_survival_model(PASSENGERS.read(spark, folder)).fitted().coefficient_tests()
    )


def logit_fit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the likelihood, pseudo R-squared and likelihood-ratio test of the survival model."""
    stats_df = (
        fit_survival_model(PASSENGERS.read(spark, folder)).fitted().fit_statistics()
    )
    return stats_df.withColumnRenamed("positives", "n_survived")


def logit_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a survival model per shipping line, with status 'no_fit' if the likelihood has no unique maximum."""
    return fit_survival_models_by_line(PASSENGERS.read(spark, folder)).coefficients(
        "n", "status"
    )


def logit_tests_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return coefficient standard errors, z-tests and 95% confidence intervals per fitted shipping line."""
    return (
        fit_survival_models_by_line(PASSENGERS.read(spark, folder))
        .fitted()
        .coefficient_tests()
    )


def logit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict survival for unlabelled passengers using the saved model."""
    source = Input(PASSENGERS.path(folder))
    return predict_survival(spark, source, scratch_path(spark, "survival")).read(
        "predictions"
    )


def logit_repeated_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the survival model on five holdout splits, training all five in shared passes over the data."""
    prepared_df = write_snapshot(
        prepare_training_data(PASSENGERS.read(spark, folder))
    ).rows
    seeds = range(1, HOLDOUT_TRIALS + 1)
    splits = run_concurrently(
        spark,
        *(
            partial(exact_split, prepared_df, "passenger_id", seed=seed)
            for seed in seeds
        ),
    )
    models = fit_logistic_subsets(
        prepared_df, FEATURES, TARGET, [f"NOT {split.is_test}" for split in splits]
    )

    assignments_df = prepared_df.selectExpr(
        "*",
        f"posexplode({array(split.is_test for split in splits)}) AS (subset, is_test)",
    )
    scored_df = predict_class(
        assignments_df.where("is_test"), models.coefficients(), FEATURES, models.by
    )
    predictions_df = checkpoint(
        scored_df.selectExpr(
            "subset", f"{TARGET} AS actual", "probability AS score", "predicted"
        )
    )
    holdout_df = predictions_df.where("predicted IS NOT NULL")
    metrics_df = compute_confusion_matrix(holdout_df, models.by).join(
        roc_area(rank_score_thresholds(holdout_df, models.by)), "subset"
    )
    return models.table.join(metrics_df, "subset", "left").selectExpr(
        "subset + 1 AS trial",
        f"bigint(array({literals(split.n_train for split in splits)})[subset]) AS n_train",
        f"bigint(array({literals(split.n_test for split in splits)})[subset]) AS n_test",
        *CONFUSION_MATRIX_CELLS,
        f"{ACCURACY} AS accuracy",
        "auc",
    )


def stream_passenger_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the full passenger stream with the saved model and return expected survivors per line."""
    coefficients_path = scratch_path(spark, "coefficients")
    fit_survival_model(
        PASSENGERS.read(spark, folder)
    ).fitted().coefficients().write.parquet(coefficients_path)
    job = PassengerScoring(
        spark, scratch_path(spark, "passenger-scores"), coefficients_path
    )
    job.catch_up(PASSENGERS.path(folder))
    return job.read(job.LINES)
