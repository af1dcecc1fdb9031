"""Advertising dataset: spend per channel and the resulting sales."""

from pyspark.sql import DataFrame

from ridgeway.operators.linear import LinearModels, fit_linear

CHANNELS = ("tv", "radio", "newspaper")
FEATURES = ("tv", "radio")
TARGET = "units_sold"
# Sort key that determines which results are consecutive.
TIME_ORDER_COLUMNS = ("booked_at", "result_id")


def fit_sales_model(results: DataFrame, *group_cols: str) -> LinearModels:
    """Fit a linear regression of units sold on TV and radio spend."""
    return fit_linear(results, FEATURES, TARGET, group_cols)
