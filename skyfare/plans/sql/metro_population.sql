-- The panel's yearly metro-area population from the newest release (DuckDB dialect).
WITH rows AS (
    SELECT * FROM metro_population
    WHERE vintage = (SELECT max(vintage) FROM metro_population)
      AND lsad IN ('M1', 'Metropolitan Statistical Area')
),
long AS (
    UNPIVOT (SELECT cbsa, name, COLUMNS('^popestimate') FROM rows)
    ON COLUMNS('^popestimate') INTO NAME label VALUE pop
)
SELECT TRY_CAST(cbsa AS INTEGER) AS CBSA, name AS NAME,
       TRY_CAST(regexp_replace(pop, '^\s+|\s+$', '', 'g') AS DOUBLE) AS population,
       CAST(regexp_extract(label, '(\d{4})', 1) AS SMALLINT) AS year
FROM long
WHERE regexp_matches(regexp_replace(pop, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
