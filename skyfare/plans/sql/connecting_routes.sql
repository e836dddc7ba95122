-- Through which airports the passengers of each airport pair travel (DuckDB dialect).
WITH t AS (
    SELECT itin_id, mkt_id, arg_min(year, seq_num) AS year, arg_min(quarter, seq_num) AS quarter,
           arg_min(origin, seq_num) AS origin, arg_max(dest, seq_num) AS dest, list(dest ORDER BY seq_num) AS stops,
           arg_min(passengers, seq_num) AS pax
    FROM fare_coupons GROUP BY ALL
),
r AS (
    SELECT year, quarter, origin, dest, array_to_string(stops[1:len(stops) - 1], '-') AS via, count(*) AS n_trips,
           sum(pax) AS passengers
    FROM t GROUP BY ALL
)
SELECT *, passengers / nullif(sum(passengers) OVER (PARTITION BY year, quarter, origin, dest), 0) AS share FROM r
