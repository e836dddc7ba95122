-- Narrowest integer type of each integer column of the fare records (DuckDB dialect).
WITH l AS (
    UNPIVOT (SELECT CAST(mkt_id AS BIGINT) AS mkt_id, CAST(itin_id AS BIGINT) AS itin_id,
        CAST(year AS BIGINT) AS year, CAST(quarter AS BIGINT) AS quarter,
        CAST(origin_airport_id AS BIGINT) AS origin_airport_id, CAST(origin_city_market_id AS BIGINT) AS origin_city_market_id,
        CAST(origin_state_fips AS BIGINT) AS origin_state_fips, CAST(origin_wac AS BIGINT) AS origin_wac,
        CAST(dest_airport_id AS BIGINT) AS dest_airport_id, CAST(dest_city_market_id AS BIGINT) AS dest_city_market_id,
        CAST(dest_state_fips AS BIGINT) AS dest_state_fips, CAST(dest_wac AS BIGINT) AS dest_wac,
        CAST(market_coupons AS BIGINT) AS market_coupons, CAST(num_changes AS BIGINT) AS num_changes,
        CAST(roundtrip AS BIGINT) AS roundtrip, CAST(bulkfares AS BIGINT) AS bulkfares FROM fare_markets)
    ON COLUMNS(*) INTO NAME column_name VALUE v
), a AS (SELECT column_name, min(v) AS min_value, max(v) AS max_value FROM l GROUP BY ALL)
SELECT column_name, min_value, max_value,
       CASE WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int' ELSE 'bigint' END AS narrow_type
FROM a
