-- Passengers that the ticket sample implies against those reported (DuckDB dialect).
WITH s AS (
    SELECT year, quarter, operating_carrier AS carrier, origin, dest, 10 * sum(passengers) AS sample_pax
    FROM fare_coupons WHERE operating_carrier IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT year, quarter, unique_carrier AS carrier, origin, dest, coalesce(sum(passengers), 0) AS reported_pax
    FROM ({merge_segment_revisions}) WHERE class IN ('F', 'G') GROUP BY ALL
)
SELECT *, sample_pax / nullif(reported_pax, 0) AS ratio FROM s FULL JOIN r USING (year, quarter, carrier, origin, dest)
