-- Per carrier pair and quarter, the markets both serve and their traffic there (DuckDB dialect).
WITH c AS (SELECT year, quarter, market_id, op_carrier, sum(passengers) AS pax FROM ({fare_products}) GROUP BY ALL),
t AS (SELECT year, quarter, market_id, sum(pax) AS total FROM c GROUP BY ALL),
net AS (SELECT year, quarter, op_carrier, sum(pax) AS network FROM c GROUP BY ALL),
pair AS (
    SELECT a.year, a.quarter, a.op_carrier AS carrier_a, b.op_carrier AS carrier_b, count(*) AS n_markets,
           sum(a.pax) AS passengers_a, sum(b.pax) AS passengers_b, sum(t.total) AS total_pax
    FROM c a JOIN c b USING (year, quarter, market_id) JOIN t USING (year, quarter, market_id)
    WHERE a.op_carrier < b.op_carrier GROUP BY ALL
)
SELECT pair.*, passengers_a / na.network AS share_a, passengers_b / nb.network AS share_b
FROM pair
JOIN net na ON na.year = pair.year AND na.quarter = pair.quarter AND na.op_carrier = carrier_a
JOIN net nb ON nb.year = pair.year AND nb.quarter = pair.quarter AND nb.op_carrier = carrier_b
