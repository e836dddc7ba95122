-- One-row summary of the analysis panel (DuckDB dialect).
WITH p AS ({analysis_panel})
SELECT count(*) AS n_rows, 34 AS n_columns, count(DISTINCT market_id) AS n_markets,
       count(DISTINCT market_id) FILTER (WHERE ua_aa_overlap = 1) AS n_overlap_markets,
       list_sort(list(DISTINCT year)) AS years, list_sort(list(DISTINCT quarter)) AS quarters,
       list_sort(list(DISTINCT op_carrier)) AS carriers
FROM p
