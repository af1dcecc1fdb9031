"""DuckDB reference queries for the non-stochastic queries in `ridgeway.plans.grids`."""

_CELLS_CTE = """
grid_rows AS (
    SELECT grid_id, (generate_subscripts(heights, 1) - 1)::INT AS i, unnest(heights) AS items FROM height_grids),
slots AS (
    SELECT grid_id, i, (generate_subscripts(items, 1) - 1)::INT AS j, unnest(items) AS height FROM grid_rows),
cells AS MATERIALIZED (SELECT * FROM slots WHERE height IS NOT NULL)"""

_NEIGHBOURS_CTE = f"""{_CELLS_CTE},
looks AS (SELECT *, i + unnest([-1, 1, 0, 0]) AS to_i, j + unnest([0, 0, -1, 1]) AS to_j FROM cells),
neighbours AS (
    SELECT looks.*, cells.height AS to_height
    FROM looks LEFT JOIN cells ON cells.grid_id = looks.grid_id AND cells.i = to_i AND cells.j = to_j)"""

GRID_TO_CELLS = f"WITH {_CELLS_CTE} SELECT * FROM cells"

GRID_LOCAL_PEAKS = f"""
WITH {_NEIGHBOURS_CTE}
SELECT grid_id, i, j, height, count(*) FILTER (to_height = height) = 0 AS is_strict,
       height = max(height) OVER (PARTITION BY grid_id) AS is_summit
FROM neighbours GROUP BY grid_id, i, j, height HAVING count(*) FILTER (to_height > height) = 0"""

GRID_BASINS = f"""
WITH RECURSIVE {_NEIGHBOURS_CTE},
moves AS MATERIALIZED (
    SELECT * FROM neighbours WHERE to_height > height
    QUALIFY row_number() OVER (PARTITION BY grid_id, i, j ORDER BY to_height DESC, to_i, to_j) = 1),
members AS (
    SELECT grid_id, i AS peak_i, j AS peak_j, height, i, j, 0 AS climb
    FROM cells ANTI JOIN moves USING (grid_id, i, j)
    UNION ALL
    SELECT m.grid_id, peak_i, peak_j, m.height, moves.i, moves.j, climb + 1
    FROM members m JOIN moves ON moves.grid_id = m.grid_id AND to_i = m.i AND to_j = m.j)
SELECT grid_id, peak_i, peak_j, height, count(*) AS n_cells, max(climb) AS longest_climb,
       count(*) FILTER (i = start_i AND j = start_j) > 0 AS holds_start
FROM members JOIN height_grids USING (grid_id) GROUP BY grid_id, peak_i, peak_j, height"""
