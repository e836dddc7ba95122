-- One record per trip with its fare, its ticket's flags and its flights (DuckDB dialect).
WITH m AS (
    SELECT DISTINCT ON (mkt_id) mkt_id, itin_id, year, quarter, origin, dest, passengers, bulkfares,
           CASE WHEN isnan(market_fare) THEN NULL ELSE market_fare END AS market_fare
    FROM fare_markets
),
c AS (
    SELECT mkt_id, [arg_min(origin, seq_num)] || list(dest ORDER BY seq_num) AS airports,
           list(operating_carrier ORDER BY seq_num) AS carriers
    FROM fare_coupons GROUP BY ALL
)
SELECT m.* EXCLUDE (bulkfares), t.roundtrip, t.online, t.dollar_cred,
       CASE WHEN isnan(t.itin_fare) THEN NULL ELSE t.itin_fare END AS itin_fare,
       CASE WHEN isnan(t.itin_yield) THEN NULL ELSE t.itin_yield END AS itin_yield, c.airports, c.carriers,
       coalesce(t.dollar_cred = 1 AND bulkfares = 0 AND market_fare BETWEEN 20 AND 5000, false) AS fare_ok
FROM m LEFT JOIN fare_tickets t USING (itin_id) LEFT JOIN c USING (mkt_id)
