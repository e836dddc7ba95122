-- Landed on-flight market traffic of the kept classes (DuckDB dialect).
SELECT CAST(year AS SMALLINT) AS YEAR, CAST(quarter AS TINYINT) AS QUARTER, CAST(month AS TINYINT) AS MONTH,
       unique_carrier AS UNIQUE_CARRIER, origin AS ORIGIN, dest AS DEST, class AS CLASS, passengers AS PASSENGERS,
       freight AS FREIGHT, mail AS MAIL, distance AS DISTANCE, CAST(distance_group AS TINYINT) AS DISTANCE_GROUP
FROM market_traffic WHERE class IN ('F', 'G', 'L', 'Y', 'C', 'J', 'K')
