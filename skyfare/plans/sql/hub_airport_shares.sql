-- Hub carriers' share of passengers originating at their hubs, per year (DuckDB dialect).
WITH h(carrier, hub_airport) AS (VALUES {hub_pairs}),
k AS (SELECT CAST(year AS SMALLINT) AS year, origin, operating_carrier, passengers FROM ({kept_fares})),
a AS (SELECT year, origin, sum(passengers) AS airport_pax FROM k GROUP BY ALL HAVING sum(passengers) > 0),
c AS (SELECT year, origin, operating_carrier, sum(passengers) AS carrier_pax FROM k GROUP BY ALL)
SELECT h.carrier, h.hub_airport, a.year, coalesce(c.carrier_pax, 0) AS carrier_pax, a.airport_pax,
       coalesce(c.carrier_pax, 0) / a.airport_pax AS share
FROM h JOIN a ON a.origin = h.hub_airport
LEFT JOIN c ON c.year = a.year AND c.origin = h.hub_airport AND c.operating_carrier = h.carrier
