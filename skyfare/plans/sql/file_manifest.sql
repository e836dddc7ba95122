-- Size, SHA-256 and SHA-256 of the first MiB of every payload (DuckDB dialect).
SELECT path, CAST(octet_length(content) AS BIGINT) AS size, sha256(content) AS sha256,
       sha256(unhex(substring(hex(content), 1, 2097152))) AS hash_1mb, fetched_at AS recorded_at
FROM raw_files
