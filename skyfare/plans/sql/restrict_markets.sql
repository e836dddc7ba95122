-- Products of the five markets with most passengers overall (DuckDB dialect).
WITH p AS ({fare_products}),
top AS (SELECT market_id FROM p GROUP BY ALL ORDER BY sum(passengers) DESC, market_id LIMIT 5)
SELECT year, quarter, market_id, op_carrier, n_connections, passengers FROM p WHERE market_id IN (SELECT market_id FROM top)
