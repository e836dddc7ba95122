-- Landed market records of periods not yet written, 2018 being written (DuckDB dialect).
SELECT CAST(mkt_id AS BIGINT) AS MktID, CAST(itin_id AS BIGINT) AS ItinID, CAST(year AS SMALLINT) AS Year,
       CAST(quarter AS TINYINT) AS Quarter
FROM fare_markets WHERE NOT (year = 2018 AND quarter IN (1, 2, 3, 4))
