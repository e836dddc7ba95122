-- Panel keyed also by airports, with hub flags (DuckDB dialect).
WITH k AS (
    SELECT CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter,
           CAST(origin_city_market_id AS VARCHAR) || '_' || CAST(dest_city_market_id AS VARCHAR) AS market_id,
           origin, dest, operating_carrier AS op_carrier, CAST(num_changes AS TINYINT) AS n_connections,
           passengers, market_fare AS fare
    FROM ({kept_fares})
),
v AS (SELECT year, quarter, market_id, origin, dest, op_carrier, n_connections, fare, sum(passengers) AS w FROM k GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY year, quarter, market_id, origin, dest, op_carrier, n_connections ORDER BY fare) AS cum,
                sum(w) OVER (PARTITION BY year, quarter, market_id, origin, dest, op_carrier, n_connections) AS tot FROM v),
p AS (SELECT year, quarter, market_id, origin, dest, op_carrier, n_connections, any_value(tot) AS passengers,
             min(fare) FILTER (WHERE 2 * cum >= tot) AS wtd_median_fare
      FROM c GROUP BY ALL),
h(carrier, hub_airport) AS (VALUES {hub_pairs})
SELECT year, quarter, market_id, origin, dest, op_carrier, n_connections, passengers, wtd_median_fare,
       least(greatest(passengers / sum(passengers) OVER (PARTITION BY market_id, year, quarter), 0.0), 1.0) AS share_inside,
       CAST(EXISTS (SELECT 1 FROM h WHERE h.carrier = op_carrier AND h.hub_airport = origin) AS TINYINT) AS origin_is_hub,
       CAST(EXISTS (SELECT 1 FROM h WHERE h.carrier = op_carrier AND h.hub_airport = dest) AS TINYINT) AS dest_is_hub,
       CAST(EXISTS (SELECT 1 FROM h WHERE h.carrier = op_carrier AND h.hub_airport = origin)
            AND EXISTS (SELECT 1 FROM h WHERE h.carrier = op_carrier AND h.hub_airport = dest) AS TINYINT) AS hub_to_hub
FROM p
