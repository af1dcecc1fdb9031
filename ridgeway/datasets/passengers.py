"""Ship passenger dataset and its logistic regression model of survival."""

from pyspark.sql import DataFrame

from ridgeway.functions.sql import first_match
from ridgeway.operators.logistic import (
    LogisticModels,
    fit_logistic,
    fit_logistic_groups,
)
from ridgeway.operators.preparation import (
    encode_categories,
    incomplete_conditions,
    is_unknown_category,
    select_features,
)
from ridgeway.operators.scoring import predict_class
from ridgeway.sources.tables import PASSENGERS

KEYS = ("passenger_id", "line_id")
ATTRIBUTES = tuple(name for name in PASSENGERS.columns if name not in KEYS)
FEATURES = ("pclass", "sex", "age", "sib_sp", "parch", "fare", "embarked")
TARGET = "survived"
# Ordinal encodings for sex and port of embarkation.
CATEGORY_ENCODINGS = {
    "sex": {"male": 1, "female": 0},
    "embarked": {"S": 0, "C": 1, "Q": 2},
}


def training_rejection_reason(passengers: DataFrame) -> str:
    """Return a SQL expression for the reason a row is excluded from training, or null for a valid row.

    Rows are filtered before feature selection, so a missing cabin rejects the row even though it is not a feature.
    """
    missing_checks = incomplete_conditions(passengers, ATTRIBUTES)
    return first_match(
        {
            **missing_checks,
            "bad_label": f"{TARGET} NOT IN (0, 1)",
            **_unknown_category_conditions(),
        }
    )


def scoring_rejection_reason(passengers: DataFrame) -> str:
    """Return a SQL expression for the reason a row cannot be scored, or null. Only feature columns are checked."""
    return first_match(
        {
            **incomplete_conditions(passengers, FEATURES),
            **_unknown_category_conditions(),
        }
    )


def prepare_training_data(passengers: DataFrame) -> DataFrame:
    """Return the keys, encoded features and label of the valid rows, deduplicated."""
    valid_df = passengers.where(f"{training_rejection_reason(passengers)} IS NULL")
    return select_features(
        encode_categories(valid_df, CATEGORY_ENCODINGS, strict=False),
        FEATURES,
        TARGET,
        KEYS,
    ).distinct()


def fit_survival_model(passengers: DataFrame) -> LogisticModels:
    return fit_logistic(prepare_training_data(passengers), FEATURES, TARGET)


def fit_survival_models_by_line(passengers: DataFrame) -> LogisticModels:
    return fit_logistic_groups(
        prepare_training_data(passengers), FEATURES, TARGET, ["line_id"]
    )


def score(passengers: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return the keys, survival `probability` and `predicted` class; the last two are null for unscorable rows."""
    encoded_df = encode_categories(passengers, CATEGORY_ENCODINGS, strict=False)
    return predict_class(encoded_df, coefficients, FEATURES).select(
        *KEYS, "probability", "predicted"
    )


def _unknown_category_conditions() -> dict[str, str]:
    return {
        f"unlisted_{column}": is_unknown_category(column, codes)
        for column, codes in CATEGORY_ENCODINGS.items()
    }
