-- Twenty busiest markets per quarter (DuckDB dialect).
WITH m AS (SELECT year, quarter, market_id, sum(passengers) AS passengers,
                  CAST(count(DISTINCT op_carrier) AS INTEGER) AS n_carriers
           FROM ({fare_products}) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter ORDER BY passengers DESC, market_id) AS INTEGER) AS rank FROM m)
SELECT year, quarter, rank, market_id, passengers, n_carriers FROM r WHERE rank <= 20
