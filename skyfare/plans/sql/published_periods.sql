-- Periods of each source published as of 2023-02-15 (DuckDB dialect).
SELECT 'fare_markets' AS source, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CAST(year AS INTEGER) * 4 + quarter - 1 < 2023 * 4 + 0 AS published
FROM (SELECT DISTINCT year, quarter FROM fare_markets)
UNION ALL
SELECT 'segment_traffic', CAST(year AS INTEGER), CAST(NULL AS INTEGER), year <= 2022 FROM (SELECT DISTINCT year FROM segment_traffic)
UNION ALL
SELECT 'fuel_filings', CAST(year AS INTEGER), CAST(NULL AS INTEGER), year <= 2022 FROM (SELECT DISTINCT year FROM fuel_filings)
