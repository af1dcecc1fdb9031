"""ROC curves and AUC. Inputs have a finite `score` and a 0/1 `actual`.

The exact operators rank a classifier's distinct scores across many tasks, so one very large group is not a bottleneck.
The approximate operators avoid the sort by comparing one quantile sketch per class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgeway.functions.numeric import exact_product
from ridgeway.functions.sql import named_exprs, literal
from ridgeway.operators.ordering import OrderedRows, assign_range_slices

# Each class is summarized by SKETCH_POINTS quantiles, with a relative rank error of at most 1 / SKETCH_ACCURACY.
# This bounds the error of each rate by 1/800 + 1/4000 = 0.0015, and the AUC error by twice that.
SKETCH_POINTS = 400
SKETCH_ACCURACY = 4000

_BOTH_CLASSES = "total_tp > 0 AND total_fp > 0"


def rank_score_thresholds(scores: DataFrame, by: Sequence[str] = ()) -> OrderedRows:
    """Rank each group's distinct scores in descending order, counting positives (`hits`) and negatives (`alarms`)."""
    class_counts = scores.groupBy(*by, "score").agg(
        *named_exprs(hits="count_if(actual = 1)", alarms="count_if(actual = 0)")
    )
    return assign_range_slices(
        class_counts.selectExpr("*", "-score AS descending"), ["descending"], by
    )


def roc_curve(thresholds: OrderedRows, drop_redundant: bool = True) -> DataFrame:
    """Return the ROC curve of each group that has both classes, as points numbered from the origin.

    An intermediate threshold is redundant if the next one adds the same numbers of true and false positives.
    """
    with_next_counts = thresholds.with_next("hits", "alarms")
    keep_point = (
        "NOT (hits <=> next_hits AND alarms <=> next_alarms)"
        if drop_redundant
        else "true"
    )
    cumulative = with_next_counts.with_running_sums(
        tp="hits", fp="alarms", point=f"int(is_first OR {keep_point})"
    )
    points = cumulative.rows.where(f"{_BOTH_CLASSES} AND (is_first OR {keep_point})")
    # Avoid referencing `score`, so the slice totals and the rows read the same columns and reuse one shuffle.
    point = "struct(point, -descending AS threshold, tp, fp, tp / total_tp AS tpr, fp / total_fp AS fpr)"
    origin = "struct(0L AS point, double(NULL) AS threshold, 0L AS tp, 0L AS fp, 0D AS tpr, 0D AS fpr)"
    return points.selectExpr(
        *thresholds.by,
        f"inline(IF(is_first, array({origin}, {point}), array({point})))",
    )


def roc_area(thresholds: OrderedRows) -> DataFrame:
    """Compute `auc`, the fraction of correctly ranked positive-negative pairs. Ties count as half."""
    cumulative = thresholds.with_running_sums(tp="hits").rows
    return cumulative.groupBy(*thresholds.by).agg(
        *named_exprs(
            positives="sum(hits)",
            negatives="sum(alarms)",
            auc="try_divide(sum(alarms * (tp - hits / 2)), double(sum(hits)) * sum(alarms))",
        )
    )


def best_threshold(thresholds: OrderedRows, default: float = 0.5) -> DataFrame:
    """Return the highest threshold that maximizes Youden's J (TPR - FPR), compared using exact arithmetic."""
    candidates = thresholds.with_running_sums(tp="hits", fp="alarms").rows.where(
        _BOTH_CLASSES
    )
    youden = f"{exact_product('tp', 'total_fp')} - {exact_product('fp', 'total_tp')}"
    best_per_group = candidates.groupBy(*thresholds.by, "total_tp", "total_fp").agg(
        *named_exprs(
            best=f"max(struct({youden} AS youden, score, tp, fp))",
            correct_by_default=f"sum(IF(score >= {literal(float(default))}, hits, alarms))",
        )
    )
    return best_per_group.selectExpr(
        *thresholds.by,
        "best.score AS threshold",
        "best.tp / total_tp AS tpr",
        "best.fp / total_fp AS fpr",
        "(best.tp + total_fp - best.fp) / (total_tp + total_fp) AS accuracy",
        "correct_by_default / (total_tp + total_fp) AS default_accuracy",
    )


def approximate_roc_area(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return exact class counts and an `auc` within 0.003 of the exact value, for any score distribution."""
    pair_counts = (
        f"concat({_positives_above(ties=False)}, {_positives_above(ties=True)})"
    )
    auc = f"aggregate({pair_counts}, 0, (so_far, above) -> so_far + above) / {2 * SKETCH_POINTS**2}"
    return _build_quantile_sketches(scores, by).selectExpr(
        *by, "positives", "negatives", f"{auc} AS auc"
    )


def approximate_roc_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the maximum `tpr` at each integer `fpr_percent` from 0 to 100, for groups that have both classes."""
    sketches = _build_quantile_sketches(scores, by).where(
        "positives > 0 AND negatives > 0"
    )
    steps = sketches.selectExpr(
        *by, f"array_append({_positives_above(ties=False)}, {SKETCH_POINTS}) AS above"
    )
    rates = f"transform(sequence(0, 100), f -> above[int(f * {SKETCH_POINTS} div 100)] / {SKETCH_POINTS})"
    return steps.selectExpr(*by, f"posexplode({rates}) AS (fpr_percent, tpr)")


def _build_quantile_sketches(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    probabilities = ", ".join(
        f"{(point + 0.5) / SKETCH_POINTS}D" for point in range(SKETCH_POINTS)
    )
    sketch = f"percentile_approx(IF(actual = {{}}, score, NULL), array({probabilities}), {SKETCH_ACCURACY})"
    return scores.groupBy(*by).agg(
        *named_exprs(
            positives="count_if(actual = 1)",
            negatives="count_if(actual = 0)",
            positive_scores=sketch.format(1),
            negative_scores=sketch.format(0),
        )
    )


def _positives_above(ties: bool) -> str:
    """Return SQL for an array that counts the positive quantiles above each negative quantile, highest first."""
    tie_breaker = -1 if ties else 1
    merged = f"""sort_array(concat(
        transform(positive_scores, s -> struct(-s AS descending, {tie_breaker} AS side)),
        transform(negative_scores, s -> struct(-s AS descending, 0 AS side))))"""
    negative_indices = f"array_compact(transform({merged}, (entry, place) -> IF(entry.side = 0, place, NULL)))"
    return f"transform({negative_indices}, (place, negatives_above) -> place - negatives_above)"
