"""DuckDB SQL equivalents of the `ridgeway.plans.scores` queries, excluding the approximate ones."""

_USED = """
used AS (
    SELECT DISTINCT *, (score >= 0.5)::INT AS predicted FROM score_log WHERE isfinite(score) AND actual IN (0, 1))"""

_THRESHOLDS = f"""{_USED},
counted AS (
    SELECT model_id, score, count(*) FILTER (actual = 1) AS ones, count(*) FILTER (actual = 0) AS zeros
    FROM used GROUP BY model_id, score),
thresholds AS (
    SELECT *, sum(ones) OVER downward AS tp, sum(zeros) OVER downward AS fp, row_number() OVER downward AS place,
           lead(ones) OVER downward = ones AND lead(zeros) OVER downward = zeros AS repeats,
           sum(ones) OVER (PARTITION BY model_id) AS p, sum(zeros) OVER (PARTITION BY model_id) AS n
    FROM counted WINDOW downward AS (PARTITION BY model_id ORDER BY score DESC))"""

THRESHOLD_SCORES = """
SELECT DISTINCT score_id, model_id, CASE WHEN isfinite(score) THEN (score >= 0.5)::INT END AS predicted,
       CASE WHEN actual IN (0, 1) THEN predicted = actual END AS correct
FROM score_log"""

MODEL_ACCURACY = f"""
WITH {_USED}
SELECT model_id, count(*) AS n, count(*) FILTER (predicted = actual) AS n_correct, n_correct / n AS accuracy,
       greatest(avg(actual), 1 - avg(actual)) AS baseline
FROM used GROUP BY model_id"""

CONFUSION_MATRIX = f"""
WITH {_USED},
cells AS (
    SELECT model_id, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT model_id FROM used))
SELECT model_id, actual, predicted, count(score_id) AS n
FROM cells LEFT JOIN used USING (model_id, actual, predicted) GROUP BY ALL"""

ROC_CURVE = f"""
WITH {_THRESHOLDS}
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY score DESC) AS point, score AS threshold,
       tp::BIGINT AS tp, fp::BIGINT AS fp, tp / p AS tpr, fp / n AS fpr
FROM thresholds WHERE p > 0 AND n > 0 AND (place = 1 OR repeats IS NOT TRUE)
UNION ALL
SELECT DISTINCT model_id, 0, NULL, 0, 0, 0, 0 FROM thresholds WHERE p > 0 AND n > 0"""

ROC_AUC = f"""
WITH {_THRESHOLDS}
SELECT model_id, p::BIGINT AS positives, n::BIGINT AS negatives,
       sum(ones * (n - fp + zeros / 2)) / nullif(p * n, 0) AS auc
FROM thresholds GROUP BY model_id, p, n"""

BEST_THRESHOLD = f"""
WITH {_THRESHOLDS},
defaults AS (SELECT model_id, avg((predicted = actual)::INT) AS default_accuracy FROM used GROUP BY model_id)
SELECT model_id, score AS threshold, tp / p AS tpr, fp / n AS fpr, (tp + n - fp) / (p + n) AS accuracy,
       default_accuracy
FROM thresholds JOIN defaults USING (model_id) WHERE p > 0 AND n > 0
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY tp * n - fp * p DESC, score DESC) = 1"""

STREAM_DAILY_CONFUSION = f"""
WITH {_USED}
SELECT model_id, scored_at::DATE AS day,
       count(*) FILTER (actual = 0 AND predicted = 0) AS tn, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
       count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
       avg((actual = predicted)::INT) AS accuracy
FROM used GROUP BY model_id, day"""
