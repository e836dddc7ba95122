-- What each carrier's routes cost to fly (DuckDB dialect).
WITH f AS (
    SELECT year, quarter, unique_carrier AS carrier, aircraft_type, passengers,
           CAST(origin_city_market_id AS VARCHAR) || '_' || CAST(dest_city_market_id AS VARCHAR) AS market_id,
           coalesce(seats * distance, 0) AS miles
    FROM segment_traffic
    WHERE class IN ('F', 'G') AND unique_carrier IS NOT NULL AND origin_city_market_id IS NOT NULL AND dest_city_market_id IS NOT NULL
),
j AS (SELECT f.*, u.cost_per_asm FROM f LEFT JOIN ({carrier_costs}) u USING (year, quarter, carrier, aircraft_type))
SELECT year, quarter, carrier, market_id, sum(miles) AS seat_miles,
       coalesce(sum(miles) FILTER (WHERE cost_per_asm IS NOT NULL), 0) AS costed_seat_miles,
       sum(miles * cost_per_asm) AS cost,
       sum(miles * cost_per_asm) / nullif(sum(passengers) FILTER (WHERE cost_per_asm IS NOT NULL), 0) AS cost_per_pax
FROM j GROUP BY ALL
