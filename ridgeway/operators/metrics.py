"""Binary classification metrics. Inputs must have the 0/1 columns `actual` and `predicted`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgeway.functions.sql import array, named_exprs

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_MATRIX_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
ACCURACY = "try_divide(tn + tp, tn + fp + fn + tp)"


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `tn`, `fp`, `fn` and `tp` counts for each group."""
    counts = {
        name: f"count_if(actual = {a} AND predicted = {p})"
        for name, (a, p) in CONFUSION_MATRIX_CELLS.items()
    }
    return predictions.groupBy(*by).agg(*named_exprs(**counts))


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix in long format: four rows per group, including zero counts."""
    cells = array(
        f"struct({a} AS actual, {p} AS predicted, {name} AS n)"
        for name, (a, p) in CONFUSION_MATRIX_CELLS.items()
    )
    return compute_confusion_matrix(predictions, by).selectExpr(*by, f"inline({cells})")


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the accuracy and the majority-class `baseline` accuracy for each group."""
    return compute_confusion_matrix(predictions, by).selectExpr(
        *by,
        "tn + fp + fn + tp AS n",
        "tn + tp AS n_correct",
        f"{ACCURACY} AS accuracy",
        "try_divide(greatest(tn + fp, fn + tp), n) AS baseline",
    )
