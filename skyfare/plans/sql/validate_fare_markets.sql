-- Every fare record with its first failing cleaning rule (DuckDB dialect).
SELECT CAST(mkt_id AS BIGINT) AS mkt_id, CAST(itin_id AS BIGINT) AS itin_id, CAST(year AS SMALLINT) AS year,
       CAST(quarter AS TINYINT) AS quarter,
       CASE WHEN NOT coalesce(origin_country = 'US' AND dest_country = 'US', false) THEN 'non_domestic'
            WHEN NOT coalesce(market_fare >= 20 AND market_fare <= 5000 AND NOT isnan(market_fare), false) THEN 'fare_band'
            WHEN NOT coalesce(passengers >= 1 AND NOT isnan(passengers), false) THEN 'passengers'
            WHEN NOT coalesce(bulkfares = 0, false) THEN 'bulk_fare'
            WHEN NOT coalesce(roundtrip = 1, false) THEN 'not_round_trip'
            WHEN year IS NULL OR quarter IS NULL OR origin_city_market_id IS NULL OR dest_city_market_id IS NULL
                 OR operating_carrier IS NULL OR num_changes IS NULL THEN 'missing_key'
       END AS reason
FROM fare_markets
