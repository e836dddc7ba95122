-- Landed ticket-sample itinerary records (DuckDB dialect).
SELECT CAST(itin_id AS BIGINT) AS ItinID, CAST(coupons AS TINYINT) AS Coupons, CAST(year AS SMALLINT) AS Year,
       CAST(quarter AS TINYINT) AS Quarter, origin AS Origin, CAST(origin_city_market_id AS INTEGER) AS OriginCityNum,
       origin_state_abr AS OriginState, CAST(roundtrip AS TINYINT) AS RoundTrip, CAST(online AS TINYINT) AS OnLine,
       CAST(dollar_cred AS TINYINT) AS DollarCred, CAST(bulk_fare AS TINYINT) AS BulkFare,
       CAST(CASE WHEN isnan(passengers) THEN NULL ELSE passengers END AS INTEGER) AS Passengers,
       CASE WHEN isnan(itin_fare) THEN NULL ELSE itin_fare END AS ItinFare,
       CASE WHEN isnan(itin_yield) THEN NULL ELSE itin_yield END AS ItinYield,
       CASE WHEN isnan(distance) THEN NULL ELSE distance END AS Distance,
       CASE WHEN isnan(miles_flown) THEN NULL ELSE miles_flown END AS MilesFlown,
       reporting_carrier AS RPCarrier
FROM fare_tickets
