-- Code lookups from the codes and names the traffic and fare tables carry (DuckDB dialect).
WITH pairs AS (
    SELECT 'airport' AS lookup, CAST(origin_airport_id AS VARCHAR) AS code, origin AS description FROM segment_traffic
    UNION ALL SELECT 'city_market', CAST(origin_city_market_id AS VARCHAR), origin_city_name FROM segment_traffic
    UNION ALL SELECT 'airport', CAST(origin_airport_id AS VARCHAR), origin FROM market_traffic
    UNION ALL SELECT 'city_market', CAST(origin_city_market_id AS VARCHAR), origin_city_name FROM market_traffic
    UNION ALL SELECT 'airport', CAST(origin_airport_id AS VARCHAR), origin FROM fare_markets
    UNION ALL SELECT 'state_fips', origin_state_abr, CAST(origin_state_fips AS VARCHAR) FROM fare_markets
    UNION ALL SELECT 'airport', CAST(dest_airport_id AS VARCHAR), dest FROM segment_traffic
    UNION ALL SELECT 'city_market', CAST(dest_city_market_id AS VARCHAR), dest_city_name FROM segment_traffic
    UNION ALL SELECT 'airport', CAST(dest_airport_id AS VARCHAR), dest FROM market_traffic
    UNION ALL SELECT 'city_market', CAST(dest_city_market_id AS VARCHAR), dest_city_name FROM market_traffic
    UNION ALL SELECT 'airport', CAST(dest_airport_id AS VARCHAR), dest FROM fare_markets
    UNION ALL SELECT 'state_fips', dest_state_abr, CAST(dest_state_fips AS VARCHAR) FROM fare_markets
    UNION ALL SELECT 'carrier', unique_carrier, unique_carrier_name FROM segment_traffic
    UNION ALL SELECT 'carrier', unique_carrier, unique_carrier_name FROM market_traffic
),
counted AS (
    SELECT lookup, code, description, count(*) AS n FROM pairs
    WHERE code IS NOT NULL AND description IS NOT NULL GROUP BY ALL
)
SELECT lookup, code, arg_min(description, (-n, description)) AS description, sum(n) AS n_rows
FROM counted GROUP BY ALL
