-- Landed fuel filings with domestic cost per gallon (DuckDB dialect).
SELECT CAST(year AS SMALLINT) AS YEAR, CAST(month AS TINYINT) AS MONTH, unique_carrier AS UNIQUE_CARRIER,
       region AS REGION, tdomt_cost AS TDOMT_COST, tdomt_gallons AS TDOMT_GALLONS,
       CASE WHEN tdomt_gallons = 0 THEN NULL ELSE tdomt_cost / tdomt_gallons END AS FUEL_COST_PER_GAL_DOM
FROM fuel_filings
