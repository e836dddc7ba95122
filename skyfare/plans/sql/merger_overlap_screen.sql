-- Market-quarters where both merging carriers fly, with the implied HHI change (DuckDB dialect).
WITH c AS (SELECT market_id, year, quarter, op_carrier, sum(passengers) AS pax FROM ({fare_products}) GROUP BY ALL),
s AS (SELECT *, pax / sum(pax) OVER (PARTITION BY market_id, year, quarter) AS share FROM c),
m AS (SELECT market_id, year, quarter, count(*) AS n, 10000.0 * sum(share * share) AS hhi_pre,
             max(share) FILTER (WHERE op_carrier = 'UA') AS ua_share,
             max(share) FILTER (WHERE op_carrier = 'AA') AS aa_share
      FROM s GROUP BY ALL)
SELECT market_id, year, quarter, ua_share, aa_share, hhi_pre, 20000.0 * ua_share * aa_share AS delta_hhi,
       hhi_pre + 20000.0 * ua_share * aa_share AS hhi_post, CAST(n - 1 AS INTEGER) AS n_carriers_post
FROM m WHERE ua_share IS NOT NULL AND aa_share IS NOT NULL
