-- Share of products and passengers with a capacity match, per quarter (DuckDB dialect).
WITH p AS ({fare_products}),
c AS (SELECT DISTINCT year, quarter, carrier, market_id FROM ({route_capacity})),
j AS (SELECT p.*, c.carrier IS NOT NULL AS m FROM p LEFT JOIN c
      ON p.year = c.year AND p.quarter = c.quarter AND p.op_carrier = c.carrier AND p.market_id = c.market_id)
SELECT year, quarter, count(*) AS n_products, count(*) FILTER (WHERE m) AS n_matched,
       coalesce(sum(passengers) FILTER (WHERE m), 0) / sum(passengers) AS pax_matched_share
FROM j GROUP BY ALL
