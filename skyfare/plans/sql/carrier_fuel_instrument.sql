-- Carrier quarterly fuel cost per gallon times market distance, per product (DuckDB dialect).
WITH f AS (
    SELECT unique_carrier, CAST(year AS SMALLINT) AS year, CAST((month + 2) // 3 AS TINYINT) AS quarter,
           CASE WHEN sum(tdomt_gallons) = 0 THEN NULL ELSE sum(tdomt_cost) / sum(tdomt_gallons) END AS carrier_cpg
    FROM fuel_filings WHERE month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT p.year, p.quarter, market_id, op_carrier, n_connections, f.carrier_cpg,
       f.carrier_cpg * p.mkt_distance AS carrier_fuel_iv
FROM ({fare_products}) p LEFT JOIN f ON f.unique_carrier = p.op_carrier AND f.year = p.year AND f.quarter = p.quarter
