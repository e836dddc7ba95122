-- Latest submission of each reported segment; full ties fall to the greater remaining columns (DuckDB dialect).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY year, month, unique_carrier, origin, dest, aircraft_type, class
        ORDER BY loaded_at DESC NULLS LAST,
                 source_file DESC NULLS LAST,
                 passengers DESC NULLS LAST,
                 quarter DESC NULLS LAST,
                 airline_id DESC NULLS LAST,
                 unique_carrier_name DESC NULLS LAST,
                 carrier DESC NULLS LAST,
                 carrier_name DESC NULLS LAST,
                 carrier_group_new DESC NULLS LAST,
                 origin_airport_id DESC NULLS LAST,
                 origin_city_market_id DESC NULLS LAST,
                 origin_city_name DESC NULLS LAST,
                 origin_state_abr DESC NULLS LAST,
                 origin_wac DESC NULLS LAST,
                 dest_airport_id DESC NULLS LAST,
                 dest_city_market_id DESC NULLS LAST,
                 dest_city_name DESC NULLS LAST,
                 dest_state_abr DESC NULLS LAST,
                 dest_wac DESC NULLS LAST,
                 departures_scheduled DESC NULLS LAST,
                 departures_performed DESC NULLS LAST,
                 payload DESC NULLS LAST,
                 seats DESC NULLS LAST,
                 freight DESC NULLS LAST,
                 mail DESC NULLS LAST,
                 distance DESC NULLS LAST,
                 ramp_to_ramp DESC NULLS LAST,
                 air_time DESC NULLS LAST) AS rn
    FROM segment_traffic
) WHERE rn = 1
