-- One row per distinct fare record (DuckDB dialect).
SELECT DISTINCT * FROM fare_markets
