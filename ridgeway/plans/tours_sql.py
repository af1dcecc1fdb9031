"""DuckDB SQL equivalents of the `ridgeway.plans.tours` queries that need no search algorithm."""

_PLACES_CTE = """
entries AS (SELECT tour_id, unnest(map_entries(locations)) AS entry FROM tours),
places AS (
    SELECT tour_id, entry.key AS place, entry.value.x AS x, entry.value.y AS y
    FROM entries WHERE x IS NOT NULL AND y IS NOT NULL)"""

_STOPS_CTE = f"""{_PLACES_CTE},
mentions AS (SELECT tour_id, unnest(stops) AS place, generate_subscripts(stops, 1) AS mention FROM tours),
usable AS (
    SELECT tour_id, place, x, y, count(*) OVER (PARTITION BY tour_id) AS n,
           (row_number() OVER (PARTITION BY tour_id ORDER BY min(mention)) - 1)::INT AS seq
    FROM mentions JOIN places USING (tour_id, place) GROUP BY tour_id, place, x, y)"""

VERTICES_FROM_COORDS = f"""
WITH {_PLACES_CTE}
SELECT place, places.x, places.y, count(*) AS n_tours,
       CASE WHEN town IS NULL THEN 'unknown' WHEN places.x = towns.x AND places.y = towns.y THEN 'same'
            ELSE 'moved' END AS on_map
FROM places LEFT JOIN towns ON town = place GROUP BY ALL"""

DISTANCE_MATRIX = f"""
WITH {_PLACES_CTE}
SELECT tour_id, a.place AS place_a, b.place AS place_b, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance
FROM places a JOIN places b USING (tour_id)"""

TOUR_COST = f"""
WITH {_STOPS_CTE},
lengths AS (
    SELECT a.tour_id, count(*) AS n, sum(sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2))) AS tour_length
    FROM usable a JOIN usable b ON a.tour_id = b.tour_id AND b.seq = (a.seq + 1) % a.n GROUP BY a.tour_id)
SELECT tour_id, coalesce(n, 0)::INT AS n_stops, (coalesce(len(stops), 0) - n_stops)::INT AS n_skipped, tour_length
FROM tours LEFT JOIN lengths USING (tour_id)"""

REVERSE_SEGMENT = f"""
WITH {_STOPS_CTE},
moves AS (
    SELECT *, coalesce(cut_a BETWEEN 0 AND n - 1 AND cut_b BETWEEN 0 AND n - 1, false) AS applied
    FROM usable JOIN tours USING (tour_id))
SELECT tour_id, seq AS old_seq, place AS stop,
       CASE WHEN applied AND seq BETWEEN least(cut_a, cut_b) AND greatest(cut_a, cut_b)
            THEN cut_a + cut_b - seq ELSE seq END AS new_seq,
       applied
FROM moves"""
