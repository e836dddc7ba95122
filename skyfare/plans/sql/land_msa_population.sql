-- Yearly population per metro and micro area from the right release (DuckDB dialect).
WITH areas AS (
    SELECT * FROM metro_population
    WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
),
src AS (SELECT cbsa, name, vintage, COLUMNS('^popestimate') FROM areas),
long AS (
    SELECT * FROM src UNPIVOT INCLUDE NULLS (pop FOR label IN (COLUMNS('^popestimate')))
),
newest AS (SELECT max(vintage) AS v FROM metro_population WHERE vintage <= 2023),
y AS (SELECT *, CAST(regexp_extract(label, '(\d{4})', 1) AS INTEGER) AS yr FROM long),
chosen AS (
    SELECT y.* FROM y, newest
    WHERE ((yr < 2020 AND vintage = 2019) OR (yr >= 2020 AND vintage = newest.v)) AND yr BETWEEN 2010 AND 2023
),
every AS (SELECT vintage, CAST(regexp_extract(label, '(\d{4})', 1) AS INTEGER) AS yr FROM
          (SELECT vintage, COLUMNS('^popestimate') FROM metro_population) UNPIVOT (pop FOR label IN (COLUMNS('^popestimate')))),
present AS (SELECT DISTINCT vintage, yr FROM every),
kept AS (SELECT chosen.* FROM chosen JOIN present USING (vintage, yr))
SELECT cbsa AS CBSA_CODE, name AS CBSA_NAME, yr AS YEAR,
       CASE WHEN regexp_matches(regexp_replace(pop, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
             AND TRY_CAST(regexp_replace(pop, '^\s+|\s+$', '', 'g') AS DOUBLE) = floor(TRY_CAST(regexp_replace(pop, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN CAST(TRY_CAST(regexp_replace(pop, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS POPULATION
FROM kept
