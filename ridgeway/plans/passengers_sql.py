"""DuckDB SQL equivalents of the `ridgeway.plans.passengers` queries that need no fitted model."""

MISSING_VALUE_REPORT = """
WITH flagged AS (
    SELECT [survived IS NULL, pclass IS NULL, full_name IS NULL, sex IS NULL, age IS NULL OR isnan(age),
            sib_sp IS NULL, parch IS NULL, ticket IS NULL, fare IS NULL OR isnan(fare), cabin IS NULL,
            embarked IS NULL]::INT[] AS gaps
    FROM (SELECT DISTINCT * FROM passengers)),
cells AS (SELECT generate_subscripts(gaps, 1) AS place, unnest(gaps) AS gap, list_sum(gaps) AS total FROM flagged),
names AS (
    SELECT unnest(range(1, 12)) AS place,
           unnest(['survived', 'pclass', 'full_name', 'sex', 'age', 'sib_sp', 'parch', 'ticket', 'fare',
                   'cabin', 'embarked']) AS column_name)
SELECT column_name, count(*) FILTER (gap = 1) AS n_missing,
       count(*) FILTER (gap = 1 AND total = 1) AS n_only_missing,
       count(gap) AS n_passengers, count(*) FILTER (total = 0) AS n_complete
FROM names LEFT JOIN cells USING (place) GROUP BY column_name"""

COMPLETE_PASSENGERS = """
SELECT DISTINCT * FROM passengers WHERE COLUMNS(*) IS NOT NULL AND isfinite(age) AND isfinite(fare)"""

ENCODE_CATEGORIES = """
SELECT DISTINCT passenger_id,
       CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS sex_code,
       CASE embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS embarked_code,
       (sex IS NOT NULL AND sex_code IS NULL) OR (embarked IS NOT NULL AND embarked_code IS NULL) AS unlisted
FROM passengers"""

PASSENGER_DESIGN_MATRIX = f"""
SELECT passenger_id, 1::DOUBLE AS intercept, pclass::DOUBLE AS pclass, sex_code::DOUBLE AS sex, age,
       sib_sp::DOUBLE AS sib_sp, parch::DOUBLE AS parch, fare, embarked_code::DOUBLE AS embarked, survived
FROM ({COMPLETE_PASSENGERS}) JOIN ({ENCODE_CATEGORIES}) USING (passenger_id)
WHERE survived IN (0, 1) AND NOT unlisted"""
