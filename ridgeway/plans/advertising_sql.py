"""DuckDB reference queries for `ridgeway.plans.advertising`."""

_VALID_ROW_FILTER = "isfinite(tv) AND isfinite(radio) AND isfinite(units_sold)"

# Solves the two normal equations per `brand_id` using Cramer's rule. Expects an input relation named `used`.
_MODELS_CTE = """
sums AS (
    SELECT brand_id, avg(tv) AS mean_t, avg(radio) AS mean_r, avg(units_sold) AS mean_y,
           var_pop(tv) AS tt, var_pop(radio) AS rr, var_pop(units_sold) AS yy, covar_pop(tv, radio) AS tr,
           covar_pop(tv, units_sold) AS ty, covar_pop(radio, units_sold) AS ry
    FROM used GROUP BY brand_id
    HAVING count(*) >= 4 AND min(tv) < max(tv) AND min(radio) < max(radio)
       AND min(units_sold) < max(units_sold) AND pow(corr(tv, radio), 2) <= 0.999999),
models AS (
    SELECT brand_id, (ty * rr - ry * tr) / (tt * rr - tr * tr) AS coef_tv,
           (ry * tt - ty * tr) / (tt * rr - tr * tr) AS coef_radio,
           mean_y - coef_tv * mean_t - coef_radio * mean_r AS intercept,
           (coef_tv * ty + coef_radio * ry) / yy AS r2
    FROM sums)"""

COLUMN_RANGES = """
WITH cells AS (
    SELECT brand_id, unnest(['tv', 'radio', 'newspaper', 'units_sold']) AS column_name,
           unnest([tv, radio, newspaper, units_sold]) AS v
    FROM ad_results)
SELECT brand_id, column_name, count(*) FILTER (isfinite(v)) AS n,
       min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value
FROM cells GROUP BY brand_id, column_name"""

PEARSON_CORRELATION = """
WITH pairs AS (
    SELECT brand_id,
           unnest(['tv', 'tv', 'tv', 'radio', 'radio', 'newspaper']) AS column_a,
           unnest(['radio', 'newspaper', 'units_sold', 'newspaper', 'units_sold', 'units_sold']) AS column_b,
           unnest([tv, tv, tv, radio, radio, newspaper]) AS a,
           unnest([radio, newspaper, units_sold, newspaper, units_sold, units_sold]) AS b
    FROM ad_results),
measured AS (
    SELECT brand_id, column_a, column_b, count(*) AS n,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS corr
    FROM pairs WHERE isfinite(a) AND isfinite(b) GROUP BY brand_id, column_a, column_b)
SELECT brand_id, column_a, column_b, coalesce(n, 0) AS n, corr
FROM (SELECT DISTINCT brand_id, column_a, column_b FROM pairs)
LEFT JOIN measured USING (brand_id, column_a, column_b)"""

MULTIPLE_REGRESSION_JOB = f"""
WITH used AS (SELECT * REPLACE (0 AS brand_id) FROM ad_results WHERE {_VALID_ROW_FILTER}), {_MODELS_CTE},
ranges AS (
    SELECT brand_id, count(*) AS n, min(tv) AS t0, max(tv) AS t1, min(radio) AS r0, max(radio) AS r1
    FROM used GROUP BY brand_id),
points AS (SELECT *, unnest(range(10000)) AS point FROM models JOIN ranges USING (brand_id))
SELECT (point // 100)::INT AS i, (point % 100)::INT AS j,
       t0 + i * (t1 - t0) / 99 AS tv, r0 + j * (r1 - r0) / 99 AS radio,
       intercept + coef_tv * tv + coef_radio * radio AS predicted, n, intercept, coef_tv, coef_radio, r2
FROM points"""

OLS_MULTIPLE = f"""
WITH used AS (SELECT * FROM ad_results WHERE {_VALID_ROW_FILTER}), {_MODELS_CTE},
brands AS (SELECT brand_id, count(*) FILTER ({_VALID_ROW_FILTER}) AS n FROM ad_results GROUP BY brand_id)
SELECT brand_id, n, CASE WHEN r2 IS NULL THEN 'no_fit' ELSE 'ok' END AS status, intercept, coef_tv, coef_radio, r2
FROM brands LEFT JOIN models USING (brand_id)"""

LINEAR_PREDICT = f"""
WITH used AS (SELECT * FROM ad_results WHERE {_VALID_ROW_FILTER}), {_MODELS_CTE}
SELECT result_id, brand_id,
       CASE WHEN isfinite(tv) AND isfinite(radio)
            THEN intercept + coef_tv * tv + coef_radio * radio END AS predicted,
       CASE WHEN isfinite(units_sold) THEN units_sold - predicted END AS residual
FROM (SELECT DISTINCT * FROM ad_results) LEFT JOIN models USING (brand_id)"""

PREDICTION_GRID = """
WITH lines AS (
    SELECT brand_id, min(tv) AS low, max(tv) AS high,
           regr_intercept(units_sold, tv) AS intercept, regr_slope(units_sold, tv) AS slope
    FROM ad_results WHERE isfinite(tv) AND isfinite(units_sold) GROUP BY brand_id HAVING low < high),
points AS (SELECT *, unnest(range(100))::INT AS point FROM lines)
SELECT brand_id, point, low + point * (high - low) / 99 AS tv, intercept + slope * tv AS predicted FROM points"""

STREAM_BRAND_MODELS = f"""
WITH used AS (SELECT DISTINCT * FROM ad_results WHERE {_VALID_ROW_FILTER}), {_MODELS_CTE},
brands AS (SELECT brand_id, count(*) AS n, max(booked_at) AS last_booked_at FROM used GROUP BY brand_id)
SELECT brand_id, n, last_booked_at, intercept, coef_tv, coef_radio FROM brands LEFT JOIN models USING (brand_id)"""
