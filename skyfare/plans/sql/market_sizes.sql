-- Population-based size of each market and year (DuckDB dialect).
WITH pop AS (SELECT CBSA_CODE AS cbsa, YEAR AS year, max(POPULATION) AS pop FROM ({land_msa_population}) GROUP BY ALL),
located AS (SELECT a.city_market_id, pop.year, pop.pop FROM market_areas a JOIN pop USING (cbsa)),
m AS (SELECT DISTINCT market_id, year, origin_mkt_id, dest_mkt_id FROM ({fare_products}))
SELECT m.market_id, m.year, o.pop AS origin_pop, d.pop AS dest_pop,
       CASE WHEN o.pop > 0 AND d.pop > 0 THEN sqrt(CAST(o.pop AS DOUBLE) * CAST(d.pop AS DOUBLE)) END AS market_size
FROM m
LEFT JOIN located o ON o.city_market_id = m.origin_mkt_id AND o.year = m.year
LEFT JOIN located d ON d.city_market_id = m.dest_mkt_id AND d.year = m.year
