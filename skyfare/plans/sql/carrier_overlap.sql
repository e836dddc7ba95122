-- Markets served by both merging carriers in some period (DuckDB dialect).
WITH c AS (SELECT market_id, list_sort(list(DISTINCT op_carrier)) AS carriers FROM ({fare_products}) GROUP BY ALL)
SELECT market_id, carriers,
       CAST(list_contains(carriers, 'UA') AND list_contains(carriers, 'AA') AS TINYINT) AS overlap
FROM c
