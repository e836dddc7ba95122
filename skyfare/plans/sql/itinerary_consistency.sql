-- Agreement of coupons, market records and tickets per itinerary (DuckDB dialect).
WITH c AS (SELECT itin_id, count(*) AS n_coupons FROM (SELECT DISTINCT itin_id, mkt_id, seq_num FROM fare_coupons) GROUP BY ALL),
m AS (SELECT itin_id, count(DISTINCT mkt_id) AS n_markets, CAST(sum(market_coupons) AS BIGINT) AS market_coupon_sum
      FROM (SELECT DISTINCT itin_id, mkt_id, market_coupons FROM fare_markets) GROUP BY ALL),
t AS (SELECT itin_id, CAST(max(coupons) AS INTEGER) AS ticket_coupons FROM (SELECT DISTINCT * FROM fare_tickets) GROUP BY ALL),
ids AS (SELECT itin_id FROM c UNION SELECT itin_id FROM m UNION SELECT itin_id FROM t)
SELECT ids.itin_id, coalesce(n_coupons, 0) AS n_coupons, coalesce(n_markets, 0) AS n_markets, ticket_coupons,
       market_coupon_sum,
       coalesce(t.itin_id IS NOT NULL AND coalesce(n_markets, 0) >= 1 AND coalesce(n_coupons, 0) = ticket_coupons
                AND coalesce(n_coupons, 0) = market_coupon_sum, false) AS ok
FROM ids LEFT JOIN c USING (itin_id) LEFT JOIN m USING (itin_id) LEFT JOIN t ON t.itin_id = ids.itin_id
