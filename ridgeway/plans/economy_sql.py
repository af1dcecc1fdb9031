"""DuckDB reference queries for `ridgeway.plans.economy`."""

_FIELD = """(?:"(?:[^"]|"")*"|[^",]*)"""
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_CELLS_CTE = f"""
texts AS (
    SELECT *, string_split(regexp_replace(csv_text, '^' || chr(65279), ''), chr(10)) AS parts
    FROM economy_files),
all_lines AS (
    SELECT file_id, area_id, issued_at, generate_subscripts(parts, 1) AS line_no,
           regexp_replace(unnest(parts), chr(13) || '$', '') AS line
    FROM texts),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(,{_FIELD})*') THEN [
               CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)] END AS fields
    FROM all_lines WHERE line != ''),
headers AS (
    SELECT file_id, line_no AS header_no, fields AS header FROM lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
accepted AS (
    SELECT * FROM lines JOIN headers USING (file_id) WHERE line_no > header_no AND len(fields) = len(header)),
raw_cells AS (
    SELECT file_id, area_id, issued_at, line_no, header, generate_subscripts(fields, 1) AS place,
           unnest(fields) AS field
    FROM accepted),
cells AS (
    SELECT *, CASE WHEN regexp_full_match(trim(field, ' '), '{_DECIMAL}')
                        AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END AS number
    FROM raw_cells)"""

_RECORDS_CTE = f"""{_CELLS_CTE},
records AS (
    SELECT file_id, area_id, issued_at, line_no::INT AS line_no,
           nullif(max(field) FILTER (place = 1), '') AS row_key,
           max(number) FILTER (place = list_position(header, 'GNP.deflator')) AS gnp_deflator,
           max(number) FILTER (place = list_position(header, 'GNP')) AS gnp,
           max(number) FILTER (place = list_position(header, 'Unemployed')) AS unemployed,
           max(number) FILTER (place = list_position(header, 'Armed.Forces')) AS armed_forces,
           max(number) FILTER (place = list_position(header, 'Population')) AS population,
           max(number) FILTER (place = list_position(header, 'Year')) AS year,
           max(number) FILTER (place = list_position(header, 'Employed')) AS employed
    FROM cells GROUP BY file_id, area_id, issued_at, line_no)"""

_FIGURES_CTE = f"""{_RECORDS_CTE},
figures AS (
    SELECT * REPLACE (TRY_CAST(row_key AS INT) AS year), count(*) OVER (PARTITION BY area_id, row_key) AS versions
    FROM records WHERE regexp_full_match(row_key, '[0-9]{{4}}')
    QUALIFY row_number() OVER (
        PARTITION BY area_id, row_key ORDER BY issued_at DESC, file_id DESC, line_no DESC) = 1)"""

_AREA_MODELS_CTE = f"""{_FIGURES_CTE},
area_lines AS (
    SELECT area_id, regr_intercept(gnp, employed) AS intercept, regr_slope(gnp, employed) AS slope,
           CASE WHEN min(gnp) < max(gnp) THEN corr(gnp, employed) END AS corr
    FROM figures WHERE gnp IS NOT NULL AND employed IS NOT NULL
    GROUP BY area_id HAVING min(employed) < max(employed)),
areas AS (
    SELECT area_id, max(issued_at) AS last_issued_at, count(gnp + employed) AS n FROM figures GROUP BY area_id)"""

CSV_SCAN = f"WITH {_RECORDS_CTE} SELECT * EXCLUDE (area_id, issued_at) FROM records"

CSV_COLUMN_TYPES = f"""
WITH {_CELLS_CTE},
named AS (SELECT file_id, generate_subscripts(header, 1) AS place, unnest(header) AS column_name FROM headers),
judged AS (SELECT *, trim(field, ' ') NOT IN ('', 'NA') AS filled FROM named LEFT JOIN cells USING (file_id, place))
SELECT file_id, (place - 1)::INT AS position, column_name, count(field) AS n_records,
       count(*) FILTER (NOT filled) AS n_missing,
       CASE WHEN count(*) FILTER (filled) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(trim(field, ' '), '[+-]?[0-9]+')) FILTER (filled) THEN 'integer'
            WHEN bool_and(number IS NOT NULL) FILTER (filled) THEN 'float'
            ELSE 'text' END AS inferred_type
FROM judged GROUP BY file_id, place, column_name"""

ECONOMY_UPSERT = f"""
WITH {_FIGURES_CTE}
SELECT area_id, year, file_id, gnp_deflator, gnp, unemployed, armed_forces, population, employed, versions
FROM figures"""

SIMPLE_REGRESSION_JOB = f"""
WITH {_RECORDS_CTE},
fit AS (
    SELECT count(*) AS n, min(employed) AS low, max(employed) AS high,
           CASE WHEN min(gnp) < max(gnp) THEN corr(gnp, employed) END AS corr,
           regr_intercept(gnp, employed) AS intercept, regr_slope(gnp, employed) AS slope
    FROM records WHERE gnp IS NOT NULL AND employed IS NOT NULL),
points AS (SELECT *, unnest(range(100))::INT AS point FROM fit WHERE low < high)
SELECT point, low + point * (high - low) / 99 AS employed, intercept + slope * employed AS predicted_gnp,
       n, corr, intercept, slope
FROM points"""

OLS_SIMPLE = f"""
WITH {_AREA_MODELS_CTE}
SELECT area_id, n, intercept, slope, corr, corr * corr AS r2 FROM areas LEFT JOIN area_lines USING (area_id)"""

STREAM_AREA_MODELS = f"""
WITH {_AREA_MODELS_CTE}
SELECT area_id, last_issued_at, n, intercept, slope FROM areas LEFT JOIN area_lines USING (area_id)"""
