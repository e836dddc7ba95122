-- Carrier concentration of originating passengers per airport and year (DuckDB dialect).
WITH p AS (SELECT CAST(year AS SMALLINT) AS year, origin, operating_carrier AS c, sum(passengers) AS pax
           FROM ({kept_fares}) GROUP BY ALL),
s AS (SELECT *, sum(pax) OVER (PARTITION BY year, origin) AS total FROM p)
SELECT year, origin AS airport, CAST(count(*) AS INTEGER) AS n_carriers, any_value(total) AS total_pax,
       10000.0 * sum((pax / total) * (pax / total)) AS hhi, arg_min(c, (-pax, c)) AS top_carrier,
       max(pax / total) AS top_share
FROM s GROUP BY ALL
