-- Herfindahl index of carrier passenger shares per market and quarter (DuckDB dialect).
WITH c AS (SELECT market_id, year, quarter, op_carrier, sum(passengers) AS pax FROM ({fare_products}) GROUP BY ALL),
s AS (SELECT *, sum(pax) OVER (PARTITION BY market_id, year, quarter) AS total FROM c)
SELECT market_id, year, quarter, CAST(count(*) AS INTEGER) AS n_carriers, any_value(total) AS total_pax,
       10000.0 * sum((pax / total) * (pax / total)) AS hhi,
       arg_min(op_carrier, (-pax, op_carrier)) AS top_carrier
FROM s GROUP BY ALL
