-- Year-over-year change in quarterly seats per carrier and market (DuckDB dialect).
WITH c AS ({route_capacity})
SELECT a.carrier, a.market_id, a.year, a.quarter, b.seats AS seats_prev, a.seats,
       CASE WHEN b.seats = 0 THEN NULL ELSE a.seats / b.seats - 1 END AS seats_change
FROM c a JOIN c b ON a.carrier = b.carrier AND a.market_id = b.market_id AND a.quarter = b.quarter AND a.year = b.year + 1
