-- Dated value lines of every text file (DuckDB dialect).
WITH s AS (
    SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM series_lines
), f AS (
    SELECT file_name, line_no, regexp_split_to_array(t, '\s+') AS p FROM s
    WHERE regexp_matches(t, '^\d{4}-\d{2}-\d{2}')
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       CAST(try_strptime(p[1], '%Y-%m-%d') AS DATE) AS date,
       CASE WHEN regexp_matches(coalesce(p[2], ''), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
            THEN TRY_CAST(p[2] AS DOUBLE) END AS value
FROM f
