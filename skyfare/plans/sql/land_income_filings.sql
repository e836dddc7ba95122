-- Landed income filings with cost per available seat mile (DuckDB dialect).
SELECT CAST(year AS SMALLINT) AS YEAR, CAST(month AS TINYINT) AS MONTH, unique_carrier AS UNIQUE_CARRIER,
       region AS REGION, op_expenses AS OP_EXPENSES, avail_seat_miles AS AVAIL_SEAT_MILES,
       CASE WHEN avail_seat_miles = 0 THEN NULL ELSE op_expenses / avail_seat_miles END AS CASM
FROM income_filings
