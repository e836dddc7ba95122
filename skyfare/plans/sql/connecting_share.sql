-- Share of market passengers travelling with a connection (DuckDB dialect).
SELECT market_id, year, quarter, sum(passengers) AS total_pax,
       coalesce(sum(passengers) FILTER (WHERE n_connections >= 1), 0) AS connecting_pax,
       coalesce(sum(passengers) FILTER (WHERE n_connections >= 1), 0) / sum(passengers) AS connecting_share
FROM ({fare_products}) GROUP BY ALL
