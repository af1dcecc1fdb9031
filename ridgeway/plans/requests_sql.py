"""DuckDB SQL equivalents of the `ridgeway.plans.requests` queries."""

from ridgeway.plans.road_map_sql import ROADS_CTE

_TRIM_PATTERN = r"^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$"

# CTEs ending in `requests`: trimmed, deduplicated requests with coordinates and a validation status.
REQUESTS_CTE = f"""
stripped AS (
    SELECT DISTINCT * REPLACE (regexp_replace(origin, '{_TRIM_PATTERN}', '', 'g') AS origin,
                               regexp_replace(goal, '{_TRIM_PATTERN}', '', 'g') AS goal)
    FROM route_requests),
requests AS (
    SELECT stripped.*, a.x AS origin_x, a.y AS origin_y, b.x AS goal_x, b.y AS goal_y,
           pow(a.x - b.x, 2) + pow(a.y - b.y, 2) AS squared_line,
           CASE WHEN a.town IS NULL THEN 'unknown_origin' WHEN b.town IS NULL THEN 'unknown_goal'
                WHEN origin = goal THEN 'same_endpoints' ELSE 'ok' END AS status
    FROM stripped LEFT JOIN towns a ON a.town = origin LEFT JOIN towns b ON b.town = goal)"""

VALIDATE_REQUESTS = (
    f"WITH {REQUESTS_CTE} SELECT request_id, origin, goal, status FROM requests"
)

SESSION_REFUSALS = f"""
WITH {REQUESTS_CTE}
SELECT session_id, count(*) AS requests, count(*) FILTER (status = 'unknown_origin') AS unknown_origin,
       count(*) FILTER (status = 'unknown_goal') AS unknown_goal,
       count(*) FILTER (status = 'same_endpoints') AS same_endpoints,
       last(status ORDER BY asked_at, request_id) AS last_status
FROM requests GROUP BY session_id"""

EDGE_LOOKUP = f"""
WITH {ROADS_CTE}, {REQUESTS_CTE}
SELECT request_id, distance, distance IS NOT NULL AS is_direct
FROM requests LEFT JOIN roads ON src = origin AND dst = goal"""

STRAIGHT_LINE_DISTANCE = f"""
WITH {REQUESTS_CTE}
SELECT request_id, origin, goal, sqrt(squared_line) AS straight_line FROM requests WHERE squared_line IS NOT NULL"""

BEST_CANDIDATES = f"""
WITH {ROADS_CTE}, {REQUESTS_CTE},
candidates AS (
    SELECT *, pow(x - goal_x, 2) + pow(y - goal_y, 2) AS squared
    FROM requests JOIN roads ON src = origin JOIN towns ON town = dst WHERE status = 'ok')
SELECT request_id, (count(*) OVER (PARTITION BY request_id))::INT AS n_candidates, dst AS next_town,
       sqrt(squared) AS score, distance AS road_distance, squared < squared_line AS improves
FROM candidates QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY squared, dst) = 1"""

STREAM_REQUEST_VALIDATION = f"""
WITH {REQUESTS_CTE}
SELECT asked_at::DATE AS day, status, count(*) AS requests,
       count(*) FILTER (received_at > asked_at + INTERVAL 1 HOUR) AS late_requests
FROM requests GROUP BY day, status"""
