-- Carrier entries and exits between consecutive quarters with data (DuckDB dialect).
WITH pr AS (SELECT DISTINCT market_id, op_carrier, CAST(year AS INTEGER) * 4 + quarter - 1 AS q FROM ({fare_products})),
qs AS (SELECT DISTINCT q FROM pr),
ok AS (SELECT q FROM qs WHERE q - 1 IN (SELECT q FROM qs)),
ev AS (
    SELECT coalesce(c.market_id, p.market_id) AS market_id, coalesce(c.op_carrier, p.op_carrier) AS op_carrier,
           coalesce(c.q, p.q + 1) AS q, CASE WHEN p.q IS NULL THEN 'entry' ELSE 'exit' END AS event
    FROM pr c FULL OUTER JOIN pr p ON c.market_id = p.market_id AND c.op_carrier = p.op_carrier AND c.q = p.q + 1
    WHERE c.q IS NULL OR p.q IS NULL
)
SELECT market_id, op_carrier, CAST(q // 4 AS SMALLINT) AS year, CAST(q % 4 + 1 AS TINYINT) AS quarter, event
FROM ev WHERE q IN (SELECT q FROM ok)
