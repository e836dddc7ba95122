-- Archives must start with the ZIP magic bytes, workbooks must reach 10,000 bytes (DuckDB dialect).
WITH r AS (
    SELECT path,
           CASE WHEN lower(path) LIKE '%.zip' AND substring(hex(content), 1, 8) <> '504B0304' THEN 'not_zip'
                WHEN lower(path) LIKE '%.xlsx' AND octet_length(content) < 10000 THEN 'too_small' END AS reason
    FROM raw_files
)
SELECT path, reason IS NULL AS ok, reason FROM r
