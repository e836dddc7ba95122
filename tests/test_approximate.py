"""Approximate jobs stay inside their stated error bounds, checked against exact brute force."""

from collections import defaultdict

import duckdb

from skyfare import jobs


def test_fare_quantiles_within_rank_band(spark, sf001):
    got = {(r["market_id"], r["year"], r["quarter"]): r for r in jobs.approx_fare_quantiles(spark, sf001).collect()}
    fares = defaultdict(list)
    for r in jobs.keyed(spark, sf001).select("market_id", "year", "quarter", "fare").collect():
        fares[(r["market_id"], r["year"], r["quarter"])].append(r["fare"])
    assert set(got) == set(fares)
    for key, values in fares.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        for p, col in ((0.5, "median_fare"), (0.9, "p90_fare")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (key, col)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (key, col)


def test_distinct_itineraries_within_five_percent(spark, sf001):
    got = {(r["op_carrier"], r["year"]): r["n_itineraries"]
           for r in jobs.approx_distinct_itineraries(spark, sf001).collect()}
    exact = {(c, y): n for c, y, n in duckdb.sql(
        f"SELECT operating_carrier, year, count(DISTINCT itin_id) FROM '{sf001}/fare_markets.parquet' "
        "WHERE operating_carrier IS NOT NULL GROUP BY ALL").fetchall()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)
