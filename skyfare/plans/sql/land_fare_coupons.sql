-- Landed ticket-sample coupon records (DuckDB dialect).
SELECT CAST(itin_id AS BIGINT) AS ItinID, CAST(mkt_id AS BIGINT) AS MktID, CAST(seq_num AS TINYINT) AS SeqNum,
       CAST(coupons AS TINYINT) AS Coupons, CAST(year AS SMALLINT) AS Year, CAST(quarter AS TINYINT) AS Quarter,
       origin AS Origin, CAST(origin_city_num AS INTEGER) AS OriginCityNum, origin_state AS OriginState,
       CAST(origin_wac AS INTEGER) AS OriginWac, dest AS Dest, CAST(dest_city_num AS INTEGER) AS DestCityNum,
       dest_state AS DestState, CAST(dest_wac AS INTEGER) AS DestWac, trip_break AS Break, coupon_type AS CouponType,
       ticketing_carrier AS TkCarrier, operating_carrier AS OpCarrier, reporting_carrier AS RPCarrier,
       CAST(CASE WHEN isnan(passengers) THEN NULL ELSE passengers END AS INTEGER) AS Passengers, fare_class AS FareClass,
       CASE WHEN isnan(distance) THEN NULL ELSE distance END AS Distance,
       CAST(distance_group AS TINYINT) AS DistanceGroup, CAST(gateway AS TINYINT) AS Gateway
FROM fare_coupons
