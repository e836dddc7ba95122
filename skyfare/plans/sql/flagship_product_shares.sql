-- Product weighted median fares and shares with the merger-overlap flag (DuckDB dialect).
WITH p AS ({fare_products}),
ov AS (SELECT market_id, CAST(bool_or(op_carrier = 'UA') AND bool_or(op_carrier = 'AA') AS TINYINT) AS ua_aa_overlap
       FROM p GROUP BY ALL)
SELECT year, quarter, p.market_id, op_carrier, n_connections, passengers, wtd_median_fare,
       least(greatest(passengers / sum(passengers) OVER (PARTITION BY p.market_id, year, quarter), 0.0), 1.0) AS share_inside,
       ua_aa_overlap
FROM p JOIN ov USING (market_id)
