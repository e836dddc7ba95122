-- Files unrecorded or differing from their registry entry, by hash and by size (DuckDB dialect).
SELECT 'sha256' AS by, path, CASE WHEN recorded IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM raw_files
WHERE recorded IS NULL OR recorded.sha256 IS NULL OR recorded.sha256 = '' OR recorded.sha256 <> sha256(content)
UNION ALL
SELECT 'size', path, CASE WHEN recorded IS NULL THEN 'new' ELSE 'changed' END
FROM raw_files
WHERE recorded IS NULL OR recorded.size IS NULL OR recorded.size <> octet_length(content)
