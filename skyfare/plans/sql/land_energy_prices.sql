-- Long daily and weekly energy price table (DuckDB dialect).
WITH d AS ({scan_dated_series}),
tagged AS (
    SELECT date, value, 'WJFUELUSGULF' AS series_id FROM d WHERE contains(file_name, 'jet_fuel')
    UNION ALL
    SELECT date, value, 'DCOILBRENTEU' FROM d WHERE contains(file_name, 'brent')
)
SELECT date AS DATE, value AS VALUE, series_id AS SERIES_ID, CAST(year(date) AS INTEGER) AS YEAR,
       CAST(month(date) AS INTEGER) AS MONTH, CAST(quarter(date) AS INTEGER) AS QUARTER
FROM tagged WHERE date IS NOT NULL AND year(date) BETWEEN 2010 AND 2023
