-- Carriers that serve both cities of a market but not the route, per quarter (DuckDB dialect).
WITH s AS (SELECT DISTINCT year, quarter, market_id, origin_mkt_id AS o, dest_mkt_id AS d, op_carrier AS c FROM ({fare_products})),
city AS (SELECT DISTINCT year, quarter, o AS city, c FROM s UNION SELECT DISTINCT year, quarter, d, c FROM s),
m AS (SELECT year, quarter, market_id, o, d, count(DISTINCT c) AS n_carriers, max(c = 'UA') AS ua, max(c = 'AA') AS aa FROM s GROUP BY ALL),
able AS (
    SELECT m.year, m.quarter, m.market_id, x.c
    FROM m
    JOIN city x ON x.year = m.year AND x.quarter = m.quarter AND x.city = m.o
    JOIN city y ON y.year = m.year AND y.quarter = m.quarter AND y.city = m.d AND y.c = x.c
    WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.year = m.year AND s.quarter = m.quarter AND s.c = x.c
                      AND ((s.o = m.o AND s.d = m.d) OR (s.o = m.d AND s.d = m.o)))
),
found AS (SELECT year, quarter, market_id, list_sort(list(DISTINCT c)) AS potential_carriers FROM able GROUP BY ALL)
SELECT m.year, m.quarter, m.market_id, CAST(n_carriers AS INTEGER) AS n_carriers,
       CAST(coalesce(len(potential_carriers), 0) AS INTEGER) AS n_potential,
       coalesce(potential_carriers, []) AS potential_carriers,
       CAST((ua AND list_contains(coalesce(potential_carriers, []), 'AA'))
            OR (aa AND list_contains(coalesce(potential_carriers, []), 'UA')) AS TINYINT) AS merger_loss
FROM m LEFT JOIN found USING (year, quarter, market_id)
