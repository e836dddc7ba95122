-- Passenger-weighted fare quartiles and Gini coefficient per product, by all pairs (DuckDB dialect).
WITH k AS (
    SELECT CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter,
           CAST(origin_city_market_id AS VARCHAR) || '_' || CAST(dest_city_market_id AS VARCHAR) AS market_id,
           operating_carrier AS op_carrier, CAST(num_changes AS TINYINT) AS n_connections,
           market_fare AS fare, passengers AS w
    FROM ({kept_fares})
),
v AS (SELECT year, quarter, market_id, op_carrier, n_connections, fare, sum(w) AS w FROM k GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY year, quarter, market_id, op_carrier, n_connections ORDER BY fare
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
                sum(w) OVER (PARTITION BY year, quarter, market_id, op_carrier, n_connections) AS tot FROM v),
q AS (SELECT year, quarter, market_id, op_carrier, n_connections,
             min(fare) FILTER (WHERE cum >= 0.25 * tot) AS p25_fare,
             min(fare) FILTER (WHERE cum >= 0.5 * tot) AS wtd_median_fare,
             min(fare) FILTER (WHERE cum >= 0.75 * tot) AS p75_fare,
             sum(w * fare) AS s, any_value(tot) AS tot
      FROM c GROUP BY ALL),
g AS (SELECT a.year, a.quarter, a.market_id, a.op_carrier, a.n_connections, sum(a.w * b.w * abs(a.fare - b.fare)) AS mad
      FROM v a JOIN v b USING (year, quarter, market_id, op_carrier, n_connections) GROUP BY ALL)
SELECT q.year, q.quarter, q.market_id, q.op_carrier, q.n_connections, p25_fare, wtd_median_fare, p75_fare,
       p75_fare / p25_fare AS p75_p25_ratio,
       CASE WHEN tot * s = 0 THEN NULL ELSE mad / (2 * tot * s) END AS fare_gini
FROM q JOIN g USING (year, quarter, market_id, op_carrier, n_connections)
