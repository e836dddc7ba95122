-- Weekly jet fuel prices (DuckDB dialect).
SELECT DATE, VALUE AS FUEL_PRICE_PER_GAL, YEAR, MONTH, QUARTER
FROM ({land_energy_prices}) WHERE SERIES_ID = 'WJFUELUSGULF'
