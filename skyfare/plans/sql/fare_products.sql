-- Carrier-market-quarter products from clean fare records (DuckDB dialect).
WITH kept AS (
    SELECT CAST(year AS SMALLINT) AS year,
           CAST(quarter AS TINYINT) AS quarter,
           CAST(origin_city_market_id AS VARCHAR) || '_' || CAST(dest_city_market_id AS VARCHAR) AS market_id,
           CAST(origin_city_market_id AS INTEGER) AS origin_mkt_id,
           CAST(dest_city_market_id AS INTEGER) AS dest_mkt_id,
           operating_carrier AS op_carrier,
           CAST(num_changes AS TINYINT) AS n_connections,
           passengers, market_fare AS fare,
           CASE WHEN isnan(market_miles_flown) THEN NULL ELSE market_miles_flown END AS miles,
           CASE WHEN isnan(nonstop_miles) THEN NULL ELSE nonstop_miles END AS nonstop,
           CASE WHEN isnan(market_distance) THEN NULL ELSE market_distance END AS distance
    FROM fare_markets
    WHERE origin_country = 'US' AND dest_country = 'US'
      AND market_fare >= 20 AND market_fare <= 5000 AND NOT isnan(market_fare)
      AND passengers >= 1 AND NOT isnan(passengers)
      AND bulkfares = 0 AND roundtrip = 1
      AND year IS NOT NULL AND quarter IS NOT NULL
      AND origin_city_market_id IS NOT NULL AND dest_city_market_id IS NOT NULL
      AND operating_carrier IS NOT NULL AND num_changes IS NOT NULL
),
per_fare AS (
    SELECT year, quarter, market_id, origin_mkt_id, dest_mkt_id, op_carrier, n_connections,
           fare, sum(passengers) AS w
    FROM kept GROUP BY ALL
),
running AS (
    SELECT *, sum(w) OVER (PARTITION BY year, quarter, market_id, origin_mkt_id, dest_mkt_id, op_carrier, n_connections ORDER BY fare) AS cum,
              sum(w) OVER (PARTITION BY year, quarter, market_id, origin_mkt_id, dest_mkt_id, op_carrier, n_connections) AS tot
    FROM per_fare
),
wmed AS (
    SELECT year, quarter, market_id, origin_mkt_id, dest_mkt_id, op_carrier, n_connections,
           min(fare) AS wtd_median_fare
    FROM running WHERE 2 * cum >= tot GROUP BY ALL
),
stats AS (
    SELECT year, quarter, market_id, origin_mkt_id, dest_mkt_id, op_carrier, n_connections,
           sum(passengers) AS passengers,
           sum(fare * passengers) / sum(passengers) AS avg_fare,
           quantile_cont(fare, 0.1) AS p10_fare,
           median(miles) AS mkt_miles,
           median(nonstop) AS nonstop_miles,
           median(distance) AS mkt_distance,
           count(*) AS n_itineraries
    FROM kept GROUP BY ALL
)
SELECT s.year, s.quarter, s.market_id, s.origin_mkt_id, s.dest_mkt_id, s.op_carrier, s.n_connections,
       s.passengers, w.wtd_median_fare, s.avg_fare, s.p10_fare, s.mkt_miles, s.nonstop_miles,
       s.mkt_distance, s.n_itineraries,
       CAST(s.op_carrier IN ('WN', 'NK', 'F9', 'G4', 'SY', 'B6') AS TINYINT) AS is_lcc,
       CAST(s.op_carrier IN ('UA', 'AA', 'DL', 'AS') AS TINYINT) AS is_legacy,
       CAST(s.op_carrier = 'UA' AS TINYINT) AS is_ua,
       CAST(s.op_carrier = 'AA' AS TINYINT) AS is_aa,
       CAST(s.op_carrier = 'DL' AS TINYINT) AS is_dl,
       CAST(s.op_carrier = 'WN' AS TINYINT) AS is_wn
FROM stats s
JOIN wmed w USING (year, quarter, market_id, origin_mkt_id, dest_mkt_id, op_carrier, n_connections)
