-- Quarterly scheduled traffic per carrier (DuckDB dialect).
WITH a AS (
    SELECT unique_carrier AS carrier, CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter,
           coalesce(sum(seats), 0) AS seats, coalesce(sum(passengers), 0) AS passengers,
           coalesce(sum(departures_performed), 0) AS departures,
           sum(seats * distance) AS asm, sum(passengers * distance) AS rpm
    FROM segment_traffic WHERE class IN ('F', 'G') GROUP BY ALL
)
SELECT *, CASE WHEN asm = 0 THEN NULL ELSE rpm / asm END AS load_factor FROM a
