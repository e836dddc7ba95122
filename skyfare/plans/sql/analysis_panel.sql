-- The carrier-market-quarter panel (DuckDB dialect).
WITH p AS ({fare_products}),
c AS ({route_capacity}),
f AS ({quarterly_fuel}),
ov AS (SELECT market_id, CAST(bool_or(op_carrier = 'UA') AND bool_or(op_carrier = 'AA') AS TINYINT) AS ua_aa_overlap
       FROM p GROUP BY ALL),
j AS (
    SELECT p.*, c.seats, c.dep_performed, c.weekly_freq, c.load_factor, f.jet_fuel_qtr_avg,
           f.jet_fuel_qtr_avg * p.mkt_distance AS fuel_cost_iv, ov.ua_aa_overlap
    FROM p LEFT JOIN c ON p.year = c.year AND p.quarter = c.quarter AND p.op_carrier = c.carrier AND p.market_id = c.market_id
    LEFT JOIN f ON p.year = f.year AND p.quarter = f.quarter
    JOIN ov ON ov.market_id = p.market_id
)
SELECT year, quarter, market_id, op_carrier, n_connections, passengers, wtd_median_fare, seats, dep_performed,
       weekly_freq, load_factor, jet_fuel_qtr_avg, fuel_cost_iv, ua_aa_overlap,
       CAST(count(DISTINCT op_carrier) OVER (PARTITION BY market_id, year, quarter) AS INTEGER) AS n_carriers,
       sum(passengers) OVER (PARTITION BY market_id, year, quarter) AS mkt_total_pax,
       least(greatest(passengers / sum(passengers) OVER (PARTITION BY market_id, year, quarter), 0.0), 1.0) AS share_inside,
       CASE WHEN wtd_median_fare IS NOT NULL THEN ln(greatest(wtd_median_fare, 1.0)) END AS ln_fare,
       CASE WHEN mkt_distance IS NOT NULL THEN ln(greatest(mkt_distance, 1.0)) END AS ln_distance,
       CASE WHEN weekly_freq IS NOT NULL THEN ln(greatest(weekly_freq, 0.01)) END AS ln_freq
FROM j
