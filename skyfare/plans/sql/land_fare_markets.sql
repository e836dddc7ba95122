-- Landed ticket-sample market records (DuckDB dialect).
SELECT CAST(mkt_id AS BIGINT) AS MktID, CAST(itin_id AS BIGINT) AS ItinID, CAST(market_coupons AS TINYINT) AS MktCoupons,
       CAST(year AS SMALLINT) AS Year, CAST(quarter AS TINYINT) AS Quarter, origin AS Origin,
       CAST(origin_city_market_id AS INTEGER) AS OriginCityNum, origin_state_abr AS OriginState,
       CAST(origin_wac AS INTEGER) AS OriginWac, dest AS Dest, CAST(dest_city_market_id AS INTEGER) AS DestCityNum,
       dest_state_abr AS DestState, CAST(dest_wac AS INTEGER) AS DestWac, ticketing_carrier AS TkCarrier,
       operating_carrier AS OpCarrier, reporting_carrier AS RPCarrier,
       CAST(CASE WHEN isnan(passengers) THEN NULL ELSE passengers END AS INTEGER) AS Passengers,
       CASE WHEN isnan(market_fare) THEN NULL ELSE market_fare END AS MktFare,
       CASE WHEN isnan(market_distance) THEN NULL ELSE market_distance END AS MktDistance,
       CASE WHEN isnan(market_miles_flown) THEN NULL ELSE market_miles_flown END AS MktMilesFlown,
       CASE WHEN isnan(nonstop_miles) THEN NULL ELSE nonstop_miles END AS NonStopMiles,
       CAST(bulkfares AS TINYINT) AS BulkFare
FROM fare_markets
