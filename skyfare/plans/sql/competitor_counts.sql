-- Distinct operating carriers per market and quarter (DuckDB dialect).
SELECT market_id, year, quarter, CAST(count(DISTINCT op_carrier) AS INTEGER) AS n_carriers
FROM ({fare_products}) GROUP BY ALL
