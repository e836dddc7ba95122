-- Aircraft operating costs with cost and fuel per available seat mile (DuckDB dialect).
SELECT CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter, unique_carrier AS carrier,
       CAST(aircraft_type AS INTEGER) AS aircraft_type, asm, fuel_cost, total_cost AS cost_total,
       fuel_qty AS fuel_qty_gallons,
       CASE WHEN asm = 0 THEN NULL ELSE fuel_cost / asm END AS fuel_cost_per_asm,
       CASE WHEN asm = 0 THEN NULL ELSE total_cost / asm END AS cost_per_asm,
       CASE WHEN asm = 0 THEN NULL ELSE fuel_qty / asm END AS fuel_gal_per_asm
FROM aircraft_costs
