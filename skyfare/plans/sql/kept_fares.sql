-- Fare records kept by the product filters (DuckDB dialect).
SELECT * FROM fare_markets
WHERE origin_country = 'US' AND dest_country = 'US'
  AND market_fare >= 20 AND market_fare <= 5000 AND NOT isnan(market_fare)
  AND passengers >= 1 AND NOT isnan(passengers)
  AND bulkfares = 0 AND roundtrip = 1
  AND year IS NOT NULL AND quarter IS NOT NULL
  AND origin_city_market_id IS NOT NULL AND dest_city_market_id IS NOT NULL
  AND operating_carrier IS NOT NULL AND num_changes IS NOT NULL
