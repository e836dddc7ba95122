-- Market weighted median fare per quarter with quarter-on-quarter and year-on-year change (DuckDB dialect).
WITH k AS (
    SELECT CAST(origin_city_market_id AS VARCHAR) || '_' || CAST(dest_city_market_id AS VARCHAR) AS market_id,
           CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter, market_fare AS fare, passengers AS w
    FROM ({kept_fares})
),
v AS (SELECT market_id, year, quarter, fare, sum(w) AS w FROM k GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY market_id, year, quarter ORDER BY fare) AS cum,
                sum(w) OVER (PARTITION BY market_id, year, quarter) AS tot FROM v),
m AS (SELECT market_id, year, quarter, CAST(year AS INTEGER) * 4 + quarter - 1 AS q,
             min(fare) FILTER (WHERE 2 * cum >= tot) AS wtd_median_fare FROM c GROUP BY ALL)
SELECT a.market_id, a.year, a.quarter, a.wtd_median_fare,
       a.wtd_median_fare / b.wtd_median_fare - 1 AS qoq_change,
       a.wtd_median_fare / y.wtd_median_fare - 1 AS yoy_change
FROM m a LEFT JOIN m b ON b.market_id = a.market_id AND b.q + 1 = a.q
LEFT JOIN m y ON y.market_id = a.market_id AND y.q + 4 = a.q
