"""DuckDB SQL equivalents of the `ridgeway.plans.series` queries. Gradient descent is computed iteratively here."""

_POINTS_CTE = """
points AS (
    SELECT series_id, x::DOUBLE AS x, y::DOUBLE AS y FROM xy_points WHERE x IS NOT NULL AND y IS NOT NULL)"""

_DESCENT_CTE = f"""{_POINTS_CTE},
runs AS (
    SELECT series_id, count(*) AS n, avg(x * x) AS xx, avg(x * y) AS xy, avg(y * y) AS yy,
           unnest([1, 3, 10, 30]) AS rate_thousandths
    FROM points GROUP BY series_id),
steps AS (
    SELECT *, 0 AS step, 1::DOUBLE AS theta, (xx - 2 * xy + yy) / 2 AS cost, 'inf'::DOUBLE AS gain FROM runs
    UNION ALL
    SELECT series_id, n, xx, xy, yy, rate_thousandths, step + 1, moved,
           (moved * moved * xx - 2 * moved * xy + yy) / 2, (theta - moved) * ((theta + moved) * xx / 2 - xy)
    FROM (SELECT *, theta - rate_thousandths / 1000 * (theta * xx - xy) AS moved FROM steps WHERE gain > 0.0001)),
ends AS (
    SELECT *, step - (gain < -1e-9)::INT AS iterations,
           CASE WHEN gain < -1e-9 THEN 'diverged' ELSE 'converged' END AS status
    FROM steps WHERE gain <= 0.0001)"""

SQUARED_ERROR_COST = f"""
WITH {_POINTS_CTE}, tried AS (SELECT *, unnest(range(21))::INT AS candidate FROM points)
SELECT series_id, candidate, -5 + candidate / 2 AS theta, count(*) AS n,
       sum(pow((-5 + candidate / 2) * x - y, 2)) / (2 * count(*)) AS cost
FROM tried GROUP BY series_id, candidate"""

GRADIENT_DESCENT_JOB = f"""
WITH RECURSIVE {_DESCENT_CTE}
SELECT series_id, n, theta, cost, iterations, status FROM ends WHERE rate_thousandths = 10"""

GRADIENT_DESCENT_TRACE = f"""
WITH RECURSIVE {_DESCENT_CTE} SELECT series_id, step, theta, cost FROM steps WHERE rate_thousandths = 10"""

LEARNING_RATE_SWEEP = f"""
WITH RECURSIVE {_DESCENT_CTE}
SELECT series_id, rate_thousandths, theta, cost, iterations, status, xy / nullif(xx, 0) AS exact_theta FROM ends"""
