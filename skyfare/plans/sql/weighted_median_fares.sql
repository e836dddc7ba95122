-- Passenger-weighted lower median fare per product (DuckDB dialect).
SELECT year, quarter, market_id, op_carrier, n_connections, wtd_median_fare
FROM ({fare_products})
