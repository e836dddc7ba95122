-- Monthly CPI from the dated all-items file and the flat file (DuckDB dialect).
WITH d AS ({scan_dated_series}),
fred AS (
    SELECT CAST(year(date) AS INTEGER) AS YEAR, CAST(month(date) AS INTEGER) AS MONTH,
           avg(value) AS CPI_ALL_ITEMS_FRED
    FROM d WHERE contains(file_name, 'cpi_all_items') AND date IS NOT NULL AND value IS NOT NULL
      AND year(date) BETWEEN 2010 AND 2023
    GROUP BY ALL
),
flat AS (
    SELECT year AS YEAR, CAST(substr(period, 2) AS INTEGER) AS MONTH, series_id, value
    FROM ({scan_period_series})
    WHERE regexp_matches(period, '^M\d+$') AND CAST(substr(period, 2) AS INTEGER) BETWEEN 1 AND 12
      AND year BETWEEN 2010 AND 2023
),
piv AS (
    SELECT YEAR, MONTH,
           avg(value) FILTER (WHERE series_id = 'CUUR0000SA0') AS CPI_ALL_ITEMS,
           avg(value) FILTER (WHERE series_id = 'CUSR0000SA0') AS CPI_ALL_ITEMS_SA,
           avg(value) FILTER (WHERE series_id = 'CUSR0000SETG01') AS CPI_AIR_TRANSPORT
    FROM flat WHERE series_id IN ('CUUR0000SA0', 'CUSR0000SA0', 'CUSR0000SETG01')
    GROUP BY ALL
)
SELECT coalesce(fred.YEAR, piv.YEAR) AS YEAR, coalesce(fred.MONTH, piv.MONTH) AS MONTH,
       CPI_ALL_ITEMS_FRED, CPI_ALL_ITEMS, CPI_ALL_ITEMS_SA, CPI_AIR_TRANSPORT
FROM fred FULL OUTER JOIN piv ON fred.YEAR = piv.YEAR AND fred.MONTH = piv.MONTH
