-- Landed segment traffic of the kept classes with weekly frequency and load factor (DuckDB dialect).
SELECT CAST(year AS SMALLINT) AS YEAR, CAST(month AS TINYINT) AS MONTH, unique_carrier AS UNIQUE_CARRIER,
       origin AS ORIGIN, dest AS DEST, CAST(aircraft_type AS INTEGER) AS AIRCRAFT_TYPE, class AS CLASS,
       departures_performed AS DEPARTURES_PERFORMED, seats AS SEATS, passengers AS PASSENGERS,
       round_even(departures_performed / 4.33 * 10, 0) / 10 AS FREQ_WEEKLY,
       CASE WHEN seats = 0 THEN NULL ELSE round_even(passengers / seats * 10000, 0) / 10000 END AS LOAD_FACTOR
FROM segment_traffic WHERE class IN ('F', 'G', 'L', 'Y', 'C', 'J', 'K')
