-- Quarterly mean jet fuel price over all dated weeks (DuckDB dialect).
WITH d AS ({scan_dated_series})
SELECT CAST(year(date) AS SMALLINT) AS year, CAST(quarter(date) AS TINYINT) AS quarter,
       avg(value) AS jet_fuel_qtr_avg
FROM d WHERE contains(file_name, 'jet_fuel') AND date IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
