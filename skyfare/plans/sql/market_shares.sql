-- Each product's share of its market-quarter passengers (DuckDB dialect).
WITH p AS ({fare_products})
SELECT year, quarter, market_id, op_carrier, n_connections, passengers,
       sum(passengers) OVER (PARTITION BY market_id, year, quarter) AS mkt_total_pax,
       least(greatest(passengers / sum(passengers) OVER (PARTITION BY market_id, year, quarter), 0.0), 1.0) AS share_inside
FROM p
