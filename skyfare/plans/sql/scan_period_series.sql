-- Series, year, period, value records of the flat price-index file (DuckDB dialect).
WITH l AS (
    SELECT file_name, line_no, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p
    FROM series_lines WHERE contains(file_name, 'cpi_flat')
), body AS (
    SELECT l.* FROM l
    WHERE line_no <> (SELECT min(line_no) FROM series_lines s WHERE s.file_name = l.file_name)
      AND len(p) >= 4
)
SELECT CAST(line_no AS INTEGER) AS line_no, trim(p[1]) AS series_id, CAST(p[2] AS INTEGER) AS year,
       p[3] AS period, CAST(p[4] AS DOUBLE) AS value
FROM body
WHERE regexp_matches(p[2], '^[+-]?\d+$')
  AND regexp_matches(p[4], '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
