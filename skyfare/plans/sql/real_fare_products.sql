-- Product fares deflated to base-year dollars by the quarterly CPI (DuckDB dialect).
WITH c AS ({land_cpi}),
q AS (SELECT CAST(YEAR AS SMALLINT) AS year, CAST((MONTH + 2) // 3 AS TINYINT) AS quarter, avg(CPI_ALL_ITEMS_FRED) AS idx
      FROM c WHERE CPI_ALL_ITEMS_FRED IS NOT NULL GROUP BY ALL),
b AS (SELECT avg(CPI_ALL_ITEMS_FRED) AS base FROM c WHERE YEAR = 2018 AND CPI_ALL_ITEMS_FRED IS NOT NULL)
SELECT p.year, p.quarter, market_id, op_carrier, n_connections,
       wtd_median_fare * b.base / q.idx AS real_median_fare, avg_fare * b.base / q.idx AS real_avg_fare
FROM ({fare_products}) p LEFT JOIN q ON p.year = q.year AND p.quarter = q.quarter CROSS JOIN b
