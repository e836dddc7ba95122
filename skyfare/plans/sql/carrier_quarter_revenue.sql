-- Sampled revenue, passengers, RPM and yield per carrier and quarter (DuckDB dialect).
WITH k AS (SELECT *, CASE WHEN isnan(market_distance) THEN NULL ELSE market_distance END AS d FROM ({kept_fares}))
SELECT operating_carrier AS op_carrier, CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter,
       sum(passengers) AS passengers, sum(market_fare * passengers) AS revenue,
       coalesce(sum(d * passengers), 0) AS rpm,
       CASE WHEN coalesce(sum(d * passengers), 0) = 0 THEN NULL ELSE sum(market_fare * passengers) / sum(d * passengers) END AS yield
FROM k GROUP BY ALL
