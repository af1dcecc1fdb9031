"""Scores from external classifiers, with ground-truth labels."""

from pyspark.sql import DataFrame

from ridgeway.functions.numeric import classify, all_finite


def classify_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite score and a 0/1 label, and add the `predicted` class."""
    valid_df = scores.where(f"{all_finite('score')} AND actual IN (0, 1)")
    return valid_df.selectExpr("*", f"{classify('score')} AS predicted")
