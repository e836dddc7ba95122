-- Quarterly scheduled capacity per carrier and city-market pair (DuckDB dialect).
WITH agg AS (
    SELECT CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter,
           unique_carrier AS carrier,
           CAST(origin_city_market_id AS INTEGER) AS origin_mkt_id,
           CAST(dest_city_market_id AS INTEGER) AS dest_mkt_id,
           coalesce(sum(seats), 0) AS seats,
           coalesce(sum(passengers), 0) AS passengers_t100,
           coalesce(sum(departures_performed), 0) AS dep_performed,
           coalesce(sum(departures_scheduled), 0) AS dep_scheduled,
           avg(distance) AS distance_t100,
           avg(air_time) AS air_time
    FROM segment_traffic
    WHERE class IN ('F', 'G') AND year IS NOT NULL AND quarter IS NOT NULL
      AND unique_carrier IS NOT NULL AND origin_city_market_id IS NOT NULL
      AND dest_city_market_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN seats = 0 THEN NULL ELSE least(greatest(passengers_t100 / seats, 0.0), 1.0) END AS load_factor,
       dep_performed / 13.0 AS weekly_freq,
       CAST(origin_mkt_id AS VARCHAR) || '_' || CAST(dest_mkt_id AS VARCHAR) AS market_id
FROM agg
