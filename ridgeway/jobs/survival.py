"""Jobs that prepare passenger data and train, evaluate and apply the survival model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ridgeway.datasets import passengers
from ridgeway.datasets.passengers import FEATURES, TARGET
from ridgeway.jobs.classification import ClassificationConfig, train_and_evaluate
from ridgeway.operators.preparation import add_intercept
from ridgeway.operators.splits import DEFAULT_TEST_FRACTION
from ridgeway.runtime.parallel import run_concurrently
from ridgeway.sources.inputs import Input, read_input, split_valid_and_rejected
from ridgeway.sources.outputs import JobOutput
from ridgeway.sources.tables import PASSENGERS

_INPUT = replace(PASSENGERS, optional=("line_id",))
_MISSING_KEY_REASON = "IF(passenger_id IS NULL, 'missing_passenger_id', NULL)"


def prepare_passengers(spark: SparkSession, source: Input, output: str) -> JobOutput:
    """Build a numeric design matrix from passenger records.

    Writes `design_matrix` and `quarantine`.
    """
    prepared_df, rejected_df = _read_training_data(spark, source)
    out = JobOutput(spark, output, "prepare_passengers", [source.path], source=source)
    out.tables(
        design_matrix=lambda: add_intercept(
            prepared_df.drop("line_id"), ["passenger_id"]
        ),
        quarantine=lambda: rejected_df,
    )
    return out


def survival_classifier(
    spark: SparkSession,
    source: Input,
    output: str,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = 0,
) -> JobOutput:
    """Train and evaluate the survival model using a random train/test split of the passengers.

    Writes `model`, `coefficient_tests`, `fit_statistics`, `summary`, `predictions` for both splits, test metrics
    (`accuracy`, `confusion_matrix`, `roc_curve` and `roc_area`) and `quarantine`.
    """
    prepared_df, rejected_df = _read_training_data(spark, source)
    out = JobOutput(
        spark,
        output,
        "survival_classifier",
        [source.path],
        source=source,
        test_share=test_share,
        seed=seed,
    )
    config = ClassificationConfig(
        "passenger_id",
        FEATURES,
        TARGET,
        passengers.CATEGORY_ENCODINGS,
        test_share,
        seed,
    )
    run_concurrently(
        spark,
        lambda: train_and_evaluate(out, prepared_df, config),
        lambda: out.table("quarantine", lambda: rejected_df),
    )
    return out


def predict_survival(spark: SparkSession, source: Input, output: str) -> JobOutput:
    """Fit and save a model on all complete passenger records, then predict survival for unlabelled passengers.

    Writes `coefficients`, `predictions` and `quarantine`.
    """
    valid_df, rejected_df = split_valid_and_rejected(
        read_input(spark, source, _INPUT), _MISSING_KEY_REASON
    )
    out = JobOutput(spark, output, "predict_survival", [source.path], source=source)
    coefficients_df, _ = out.tables(
        coefficients=lambda: passengers.fit_survival_model(valid_df)
        .fitted()
        .coefficients(),
        quarantine=lambda: rejected_df,
    )
    unlabeled_df = (
        valid_df.where(f"{TARGET} IS NULL")
        .select(*passengers.KEYS, *FEATURES)
        .distinct()
    )
    out.table(
        "predictions",
        lambda: passengers.score(unlabeled_df, coefficients_df).drop("line_id"),
    )
    return out


def _read_training_data(
    spark: SparkSession, source: Input
) -> tuple[DataFrame, DataFrame]:
    raw_df = read_input(spark, source, _INPUT)
    valid_df, rejected_df = split_valid_and_rejected(
        raw_df,
        f"coalesce({_MISSING_KEY_REASON}, {passengers.training_rejection_reason(raw_df)})",
    )
    return passengers.prepare_training_data(valid_df), rejected_df.distinct()
