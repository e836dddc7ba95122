-- Ticket revenue shared out over flights, against each route's operating cost (DuckDB dialect).
WITH t AS (
    SELECT DISTINCT ON (mkt_id) mkt_id, 10 * market_fare * passengers AS earned
    FROM fare_markets WHERE NOT isnan(market_fare) AND market_fare BETWEEN 20 AND 5000
),
f AS (
    SELECT *, sum(distance) OVER w AS miles, count(*) OVER w AS n, min(coalesce(distance > 0, false)) OVER w AS measured
    FROM fare_coupons WINDOW w AS (PARTITION BY mkt_id)
),
r AS (
    SELECT f.year, f.quarter, operating_carrier AS carrier,
           CAST(origin_city_num AS VARCHAR) || '_' || CAST(dest_city_num AS VARCHAR) AS market_id,
           sum(earned * CASE WHEN measured THEN distance / miles ELSE 1.0 / n END) AS revenue
    FROM f JOIN t USING (mkt_id)
    WHERE operating_carrier IS NOT NULL AND origin_city_num IS NOT NULL AND dest_city_num IS NOT NULL GROUP BY ALL
)
SELECT year, quarter, carrier, market_id, revenue, seat_miles, costed_seat_miles, cost,
       CASE WHEN costed_seat_miles >= seat_miles THEN revenue - cost END AS profit
FROM r FULL JOIN ({route_operating_costs}) USING (year, quarter, carrier, market_id)
