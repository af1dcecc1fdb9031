"""Train, summarise and evaluate a logistic classifier on a prepared DataFrame or an arbitrary CSV table."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.functions.sql import first_match, quoted
from ridgeway.operators.logistic import LogisticModels, fit_logistic
from ridgeway.operators.metrics import accuracy, confusion_matrix
from ridgeway.operators.preparation import (
    Codes,
    encode_categories,
    incomplete_conditions,
    is_unknown_category,
    select_features,
)
from ridgeway.operators.reports import summarize_logistic_models
from ridgeway.operators.roc import rank_score_thresholds, roc_area, roc_curve
from ridgeway.operators.scoring import predict_class
from ridgeway.operators.splits import DEFAULT_TEST_FRACTION, exact_split
from ridgeway.runtime.parallel import once, run_concurrently
from ridgeway.runtime.scratch import write_snapshot
from ridgeway.sources.inference import infer_csv, require_columns
from ridgeway.sources.inputs import split_valid_and_rejected
from ridgeway.sources.outputs import JobOutput

# Columns added during scoring.
_RESULT_COLUMNS = {"side", "probability", "predicted"}


@dataclass(frozen=True)
class ClassificationConfig:
    """Key, feature and label columns, category encodings, and train/test split settings."""

    key: str
    features: Sequence[str]
    label: str
    codes: Mapping[str, Codes]
    test_share: float
    seed: int


def csv_classifier(
    spark: SparkSession,
    files: str,
    output: str,
    key: str,
    label: str,
    discard: Sequence[str] = (),
    codes: Mapping[str, Codes] | None = None,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = 0,
    multi_line: bool = False,
) -> JobOutput:
    """Train a classifier on a CSV table with a header row and evaluate it on a held-out test set.

    All columns except the key, the label and those in `discard` are features; string columns need an encoding in
    `codes`. Rows with a missing value, non-finite value or unknown category in any column are quarantined.
    Writes the same tables as `survival-classifier`.
    """
    codes = codes or {}
    raw_df = infer_csv(spark, files, as_text=codes, multi_line=multi_line)
    columns = raw_df.drop("read_error", "raw_line").columns
    features = [name for name in columns if name not in (key, label, *discard)]
    require_columns(
        raw_df,
        [key, *discard, *codes],
        numeric=[name for name in (*features, label) if name not in codes],
    )
    if not features or _RESULT_COLUMNS & {
        name.lower() for name in (key, label, *features)
    }:
        raise ValueError(
            f"a classifier needs a feature, and uses no column named {', '.join(sorted(_RESULT_COLUMNS))}"
        )

    rejection_rules = incomplete_conditions(raw_df, columns) | {
        f"unlisted_{c}": is_unknown_category(c, codes[c]) for c in codes
    }
    if label not in codes:
        rejection_rules["bad_label"] = f"{quoted(label)} NOT IN (0, 1)"
    elif not set(codes[label].values()) <= {0, 1}:
        raise ValueError(f"the codes of the label {label} must be 0 or 1")
    valid_df, rejected_df = split_valid_and_rejected(
        raw_df, first_match(rejection_rules)
    )
    prepared_df = select_features(
        encode_categories(valid_df, codes, strict=False), features, label, [key]
    ).distinct()
    config = ClassificationConfig(key, features, label, codes, test_share, seed)
    out = JobOutput(
        spark, output, "csv_classifier", [files], plan=config, multi_line=multi_line
    )
    run_concurrently(
        spark,
        lambda: train_and_evaluate(out, prepared_df, config),
        lambda: out.table("quarantine", lambda: rejected_df),
    )
    return out


def train_and_evaluate(
    out: JobOutput, prepared_df: DataFrame, config: ClassificationConfig
) -> None:
    """Split uniquely keyed numeric rows into train and test sets, and write the model, predictions and test metrics."""

    @once
    def get_split_data() -> DataFrame:
        snapshot_df = write_snapshot(prepared_df).rows
        return exact_split(
            snapshot_df, config.key, config.test_share, config.seed
        ).label(snapshot_df)

    def fit() -> DataFrame:
        fitted = fit_logistic(
            get_split_data().where("side = 'train'"), config.features, config.label
        )
        return fitted.table.withColumn("codes", F.lit(json.dumps(config.codes)))

    saved_models = LogisticModels(
        out.table("model", fit), config.features, config.label
    )
    model = saved_models.fitted()

    def predict() -> DataFrame:
        scored_df = predict_class(
            get_split_data(), model.coefficients(), config.features
        )
        return scored_df.select(
            quoted(config.key), quoted(config.label), "side", "probability", "predicted"
        )

    predictions_df, *_ = out.tables(
        predictions=predict,
        coefficient_tests=model.coefficient_tests,
        fit_statistics=model.fit_statistics,
        summary=lambda: summarize_logistic_models(saved_models),
    )
    test_df = predictions_df.where(
        "side = 'test' AND predicted IS NOT NULL"
    ).selectExpr(
        f"int({quoted(config.label)}) AS actual", "probability AS score", "predicted"
    )
    get_thresholds = once(lambda: rank_score_thresholds(test_df))
    out.tables(
        accuracy=lambda: accuracy(test_df),
        confusion_matrix=lambda: confusion_matrix(test_df),
        roc_curve=lambda: roc_curve(get_thresholds()),
        roc_area=lambda: roc_area(get_thresholds()),
    )
