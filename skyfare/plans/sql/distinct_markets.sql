-- Distinct directional markets (DuckDB dialect).
SELECT DISTINCT market_id FROM ({fare_products}) ORDER BY market_id
