-- US large and medium airports with IATA code and coordinates (DuckDB dialect).
SELECT ident AS icao, name AS airport_name, latitude_deg AS lat, longitude_deg AS lon, municipality AS city,
       iata_code AS iata
FROM airports
WHERE type IN ('large_airport', 'medium_airport') AND iso_country = 'US'
  AND iata_code IS NOT NULL AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
