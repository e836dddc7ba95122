-- Aircraft type code -> description from comma or tab delimited lookup payloads (DuckDB dialect).
WITH accepted AS (
    SELECT path, content FROM raw_files
    WHERE (lower(path) LIKE '%.tsv' OR lower(path) LIKE '%.csv' OR lower(path) LIKE '%.txt')
      AND contains(lower(path), 'aircraft')
),
lines AS (
    SELECT path, unnest(string_split(replace(decode(content), chr(13), ''), chr(10))) AS line,
           unnest(generate_series(1, len(string_split(replace(decode(content), chr(13), ''), chr(10))))) AS line_no
    FROM accepted
),
kept AS (SELECT * FROM lines WHERE trim(line) <> ''),
heads AS (SELECT path, CASE WHEN contains(line, chr(9)) THEN chr(9) ELSE ',' END AS sep FROM kept WHERE line_no = 1),
body AS (
    SELECT k.path, trim(split_part(k.line, h.sep, 1)) AS code,
           trim(substr(k.line, length(split_part(k.line, h.sep, 1)) + 2)) AS description
    FROM kept k JOIN heads h USING (path) WHERE k.line_no > 1
)
SELECT path, code, TRY_CAST(code AS INTEGER) AS aircraft_type, description FROM body
