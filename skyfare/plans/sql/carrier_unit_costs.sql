-- Yearly cost per seat mile and fuel cost per gallon per carrier (DuckDB dialect).
WITH i AS (SELECT unique_carrier AS carrier, CAST(year AS SMALLINT) AS year, sum(op_expenses) AS op_expenses,
                  sum(avail_seat_miles) AS avail_seat_miles FROM income_filings GROUP BY ALL),
f AS (SELECT unique_carrier AS carrier, CAST(year AS SMALLINT) AS year, sum(tdomt_cost) AS fuel_cost,
             sum(tdomt_gallons) AS fuel_gallons FROM fuel_filings GROUP BY ALL)
SELECT coalesce(i.carrier, f.carrier) AS carrier, coalesce(i.year, f.year) AS year, op_expenses, avail_seat_miles,
       CASE WHEN avail_seat_miles = 0 THEN NULL ELSE op_expenses / avail_seat_miles END AS casm,
       fuel_cost, fuel_gallons, CASE WHEN fuel_gallons = 0 THEN NULL ELSE fuel_cost / fuel_gallons END AS fuel_cpg
FROM i FULL OUTER JOIN f ON i.carrier = f.carrier AND i.year = f.year
