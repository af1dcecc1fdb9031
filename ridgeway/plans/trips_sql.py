"""DuckDB SQL equivalents of the `ridgeway.plans.trips` queries that need no graph search."""

from ridgeway.plans.requests_sql import REQUESTS_CTE
from ridgeway.plans.road_map_sql import ROADS_CTE

_LEGS_CTE = f"""{ROADS_CTE},
reported AS (SELECT DISTINCT * FROM trips),
numbered AS (SELECT *, unnest(range(1, len(visited)))::INT AS leg FROM reported),
legs AS (
    SELECT trip_id, started_at, leg, visited[leg] AS from_town, visited[leg + 1] AS to_town, distance
    FROM numbered LEFT JOIN roads ON src = visited[leg] AND dst = visited[leg + 1]),
costs AS (
    SELECT trip_id, count(leg)::INT AS legs, (count(leg) - count(distance))::INT AS missing_legs,
           CASE WHEN missing_legs = 0 AND max(len(visited)) > 0 THEN coalesce(sum(distance), 0)::BIGINT END AS cost
    FROM reported LEFT JOIN legs USING (trip_id) GROUP BY trip_id)"""

PATH_COST = f"WITH {_LEGS_CTE} SELECT * FROM costs"

ROUTE_LEGS = f"""
WITH {_LEGS_CTE}
SELECT * EXCLUDE (started_at),
       CASE WHEN bool_and(distance IS NOT NULL) OVER so_far
            THEN (sum(distance) OVER so_far)::BIGINT END AS cost_so_far
FROM legs WINDOW so_far AS (PARTITION BY trip_id ORDER BY leg)"""

FORMAT_ROUTES = """
SELECT DISTINCT trip_id,
       CASE WHEN len(visited) > 0 THEN array_to_string([coalesce(name, '?') FOR name IN visited], ' → ')
            ELSE 'No valid path found.' END AS route_text,
       coalesce(len(visited), 0)::INT AS n_towns
FROM trips"""

EXPAND_FRONTIER = f"""
WITH {_LEGS_CTE}
SELECT trip_id, dst AS next_town, distance AS step_distance, cost + distance AS cost
FROM reported JOIN costs USING (trip_id) JOIN roads ON src = visited[-1]
WHERE costs.cost IS NOT NULL AND NOT list_contains(visited, dst)"""

TRIP_AUDIT = f"""
WITH {_LEGS_CTE}, {REQUESTS_CTE}
SELECT trip_id, reported.request_id,
       CASE WHEN requests.request_id IS NULL THEN 'no_request'
            WHEN coalesce(len(visited), 0) = 0 THEN 'empty'
            WHEN NOT coalesce(visited[1] = origin, false) THEN 'wrong_start'
            WHEN NOT coalesce(visited[-1] = goal, false) THEN 'wrong_end'
            WHEN missing_legs > 0 THEN 'missing_road'
            WHEN list_unique(visited) < len(visited) THEN 'repeated_town'
            ELSE 'ok' END AS verdict
FROM reported JOIN costs USING (trip_id) LEFT JOIN requests ON requests.request_id = reported.request_id"""

STREAM_ROAD_USAGE = f"""
WITH {_LEGS_CTE}
SELECT date_trunc('week', started_at)::DATE AS week_start, least(from_town, to_town) AS town_a,
       greatest(from_town, to_town) AS town_b, count(*) AS passages, count(DISTINCT trip_id) AS n_trips
FROM legs WHERE distance IS NOT NULL GROUP BY ALL"""
