-- Traits of each product's rivals and stablemates, and its carrier's fares elsewhere, pair by pair (DuckDB dialect).
WITH p AS (SELECT *, row_number() OVER () AS id FROM ({fare_products})),
near AS (
    SELECT a.id, count(*) FILTER (WHERE b.op_carrier = a.op_carrier) AS own_products,
           count(*) FILTER (WHERE b.op_carrier <> a.op_carrier) AS rival_products,
           sum(b.n_connections) FILTER (WHERE b.op_carrier = a.op_carrier) AS own_connections,
           sum(b.n_connections) FILTER (WHERE b.op_carrier <> a.op_carrier) AS rival_connections,
           sum(b.mkt_miles) FILTER (WHERE b.op_carrier = a.op_carrier) AS own_miles,
           sum(b.mkt_miles) FILTER (WHERE b.op_carrier <> a.op_carrier) AS rival_miles,
           count(*) FILTER (WHERE b.op_carrier <> a.op_carrier AND b.is_lcc = 1) AS rival_lcc
    FROM p a JOIN p b ON a.market_id = b.market_id AND a.year = b.year AND a.quarter = b.quarter AND a.id <> b.id
    GROUP BY a.id
),
far AS (
    SELECT a.id, CAST(sum(CAST(b.avg_fare * b.passengers AS DECIMAL(38, 6))) AS DOUBLE) / sum(b.passengers) AS fare_elsewhere
    FROM p a JOIN p b ON a.op_carrier = b.op_carrier AND a.n_connections = b.n_connections AND a.year = b.year
                     AND a.quarter = b.quarter AND a.market_id <> b.market_id
    WHERE b.avg_fare IS NOT NULL GROUP BY a.id
)
SELECT p.year, p.quarter, p.market_id, p.op_carrier, p.n_connections,
       coalesce(own_products, 0) AS own_products, coalesce(rival_products, 0) AS rival_products,
       CAST(coalesce(own_connections, 0) AS BIGINT) AS own_connections,
       CAST(coalesce(rival_connections, 0) AS BIGINT) AS rival_connections,
       coalesce(own_miles, 0.0) AS own_miles, coalesce(rival_miles, 0.0) AS rival_miles,
       coalesce(rival_lcc, 0) AS rival_lcc, fare_elsewhere
FROM p LEFT JOIN near USING (id) LEFT JOIN far USING (id)
