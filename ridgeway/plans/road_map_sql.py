"""DuckDB SQL equivalents of the `ridgeway.plans.road_map` queries."""

# CTEs ending in `roads(src, dst, distance)`, which contains both directions of every road.
ROADS_CTE = """
from_maps AS (SELECT town, unnest(map_entries(neighbour_map)) AS entry FROM road_lists),
from_lists AS (SELECT town, unnest(neighbour_list) AS entry FROM road_lists),
entries AS (
    SELECT town AS src, entry.key AS dst, entry.value AS distance, 'map' AS form FROM from_maps
    UNION ALL
    SELECT town, entry.neighbour, entry.distance, 'list' FROM from_lists),
links AS (
    SELECT * FROM entries
    WHERE distance > 0 AND src != dst AND src IN (SELECT town FROM towns) AND dst IN (SELECT town FROM towns)),
roads AS MATERIALIZED (
    SELECT src, dst, min(distance) AS distance
    FROM (SELECT src, dst, distance FROM links UNION ALL SELECT dst, src, distance FROM links)
    GROUP BY src, dst)"""

EDGES_FROM_ADJACENCY = f"""
WITH {ROADS_CTE}
SELECT entries.*,
       CASE WHEN a.town IS NULL THEN 'unknown_src' WHEN b.town IS NULL THEN 'unknown_dst'
            WHEN src = dst THEN 'loop' WHEN distance > 0 THEN 'ok' ELSE 'bad_distance' END AS status
FROM entries LEFT JOIN towns a ON a.town = src LEFT JOIN towns b ON b.town = dst"""

UNDIRECTED_EDGES = f"""
WITH {ROADS_CTE}
SELECT least(src, dst) AS town_a, greatest(src, dst) AS town_b, min(distance) AS distance,
       max(distance) AS max_distance, count(*) AS entries, count(DISTINCT src) = 2 AS both_ends
FROM links GROUP BY town_a, town_b"""

ROAD_MAP_JOB = f"""
WITH {ROADS_CTE}
SELECT roads.*, a.x AS src_x, a.y AS src_y, b.x AS dst_x, b.y AS dst_y
FROM roads JOIN towns a ON a.town = src JOIN towns b ON b.town = dst"""

VERTEX_LIST = f"""
WITH {ROADS_CTE},
names AS (SELECT town FROM towns UNION SELECT town FROM road_lists UNION SELECT dst FROM entries)
SELECT town, row_number() OVER (ORDER BY town) AS position, town IN (SELECT town FROM towns) AS known,
       (SELECT count(*) FROM roads WHERE src = town)::INT AS degree
FROM names WHERE town IS NOT NULL"""

HEURISTIC_AUDIT = f"""
SELECT src AS town_a, dst AS town_b, distance,
       sqrt(pow(src_x - dst_x, 2) + pow(src_y - dst_y, 2)) AS straight_line, distance / straight_line AS ratio
FROM ({ROAD_MAP_JOB}) WHERE src < dst AND distance < straight_line"""

ROAD_COMPONENTS = f"""
WITH RECURSIVE {ROADS_CTE},
reach(component, town) AS (
    SELECT town, town FROM towns
    UNION
    SELECT component, dst FROM reach JOIN roads ON src = town WHERE component < dst),
named AS (SELECT town, min(component) AS component FROM reach GROUP BY town)
SELECT *, count(*) OVER (PARTITION BY component) AS n_towns FROM named"""

RECONSTRUCT_PATHS = """
WITH RECURSIVE downward AS (
    SELECT town, feeder IS NULL AS rooted, [town] AS names
    FROM towns WHERE feeder IS NULL OR feeder NOT IN (SELECT town FROM towns)
    UNION ALL
    SELECT towns.town, rooted, list_append(names, towns.town) FROM downward JOIN towns ON feeder = downward.town),
traced AS (SELECT town, rooted, CASE WHEN rooted THEN names END AS names FROM towns LEFT JOIN downward USING (town))
SELECT town, CASE rooted WHEN true THEN 'ok' WHEN false THEN 'dangling' ELSE 'cycle' END AS status,
       names[1] AS root, (len(names) - 1)::INT AS depth, list_aggregate(names, 'string_agg', ' → ') AS path
FROM traced"""
