-- Share of operating carrier passengers ticketed by another carrier (DuckDB dialect).
SELECT operating_carrier AS op_carrier, CAST(year AS SMALLINT) AS year, CAST(quarter AS TINYINT) AS quarter,
       sum(passengers) AS passengers,
       coalesce(sum(passengers) FILTER (WHERE ticketing_carrier <> operating_carrier), 0) AS other_ticketed_pax,
       coalesce(sum(passengers) FILTER (WHERE ticketing_carrier <> operating_carrier), 0) / sum(passengers) AS share
FROM ({kept_fares}) WHERE ticketing_carrier IS NOT NULL GROUP BY ALL
