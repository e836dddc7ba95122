-- Yearly median domestic fuel cost per gallon and its plausibility (DuckDB dialect).
WITH m AS (
    SELECT CAST(year AS SMALLINT) AS year,
           median(CASE WHEN tdomt_gallons = 0 THEN NULL ELSE tdomt_cost / tdomt_gallons END) AS median_cpg
    FROM fuel_filings GROUP BY ALL
)
SELECT year, median_cpg, NOT coalesce(median_cpg > 0.5 AND median_cpg < 10, false) AS suspicious FROM m
