"""DuckDB SQL equivalent of hill climbing, the only `ridgeway.plans.routes` query that needs no open list."""

from ridgeway.plans.requests_sql import REQUESTS_CTE
from ridgeway.plans.road_map_sql import ROADS_CTE

HILL_CLIMB_ROUTES = f"""
WITH RECURSIVE {ROADS_CTE}, {REQUESTS_CTE},
climbs AS (
    SELECT request_id, goal, goal_x, goal_y, [origin] AS names, squared_line AS squared, 0::BIGINT AS cost
    FROM requests WHERE squared_line IS NOT NULL
    UNION ALL
    SELECT request_id, goal, goal_x, goal_y, list_append(names, dst),
           pow(x - goal_x, 2) + pow(y - goal_y, 2) AS nearer, cost + distance
    FROM climbs JOIN roads ON src = names[-1] JOIN towns ON town = dst
    WHERE nearer < squared
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY nearer, dst) = 1)
SELECT request_id, CASE WHEN names[-1] = goal THEN 'ok' ELSE 'stuck' END AS status,
       array_to_string(names, ' → ') AS path, (len(names) - 1)::INT AS hops, cost
FROM climbs QUALIFY len(names) = max(len(names)) OVER (PARTITION BY request_id)"""
