"""Market structure properties on products built from hand-made fare records."""

from pyspark.sql import functions as F

from skyfare.plans.products import fare_products
from skyfare.plans import markets, panel

FARE_SCHEMA = ("year smallint, quarter tinyint, origin string, dest string, origin_city_market_id int, "
               "dest_city_market_id int, origin_country string, dest_country string, operating_carrier string, "
               "ticketing_carrier string, passengers double, market_fare double, market_distance double, "
               "market_miles_flown double, nonstop_miles double, num_changes tinyint, roundtrip tinyint, "
               "bulkfares tinyint")


def fare(y, q, o, d, c, pax, f, changes=0, country="US", bulk=0, rt=1, tk=None):
    return (y, q, f"A{o}", f"A{d}", o, d, country, "US", c, tk or c, pax, f, 500.0, 510.0, 480.0, changes, rt, bulk)


def sample(spark):
    rows = [
        fare(2019, 1, 1, 2, "UA", 2.0, 100.0), fare(2019, 1, 1, 2, "UA", 2.0, 100.0),  # a repeated row counts twice
        fare(2019, 1, 1, 2, "AA", 1.0, 300.0), fare(2019, 1, 1, 2, "AA", 1.0, 200.0, changes=1),
        fare(2019, 2, 1, 2, "UA", 3.0, 150.0),
        fare(2019, 2, 2, 1, "DL", 1.0, 90.0, tk="UA"),
        fare(2019, 2, 2, 1, "DL", 1.0, 10.0),  # below the fare band
        fare(2019, 2, 2, 1, "DL", 1.0, float("nan")),
        fare(2019, 2, 2, 1, "DL", 1.0, 120.0, country="CA"),
        fare(2019, 2, 2, 1, "DL", 1.0, 120.0, bulk=1),
        fare(2019, 2, 2, 1, "DL", 1.0, 120.0, rt=0),
        fare(2019, 2, 2, 1, None, 1.0, 120.0),
    ]
    return spark.createDataFrame(rows, FARE_SCHEMA)


def test_products_filter_and_count_repeats(spark):
    p = {(r["market_id"], r["quarter"], r["op_carrier"], r["n_connections"]): r
         for r in fare_products(sample(spark)).collect()}
    assert set(p) == {("1_2", 1, "UA", 0), ("1_2", 1, "AA", 0), ("1_2", 1, "AA", 1), ("1_2", 2, "UA", 0),
                      ("2_1", 2, "DL", 0)}
    ua = p[("1_2", 1, "UA", 0)]
    assert ua["passengers"] == 4.0 and ua["n_itineraries"] == 2 and ua["is_ua"] == 1 and ua["is_legacy"] == 1


def test_shares_sum_to_one(spark):
    s = markets.market_shares(fare_products(sample(spark)))
    sums = s.groupBy("market_id", "year", "quarter").agg(F.sum("share_inside").alias("t")).collect()
    assert all(abs(r["t"] - 1.0) < 1e-12 for r in sums)


def test_overlap_any_period_and_hhi(spark):
    prods = fare_products(sample(spark))
    ov = {r["market_id"]: r["overlap"] for r in markets.carrier_overlap(prods).collect()}
    assert ov == {"1_2": 1, "2_1": 0}
    h = {(r["market_id"], r["quarter"]): r for r in markets.market_hhi(prods).collect()}
    q1 = h[("1_2", 1)]
    assert q1["n_carriers"] == 2 and abs(q1["hhi"] - 10000 * ((4 / 6) ** 2 + (2 / 6) ** 2)) < 1e-9
    assert q1["top_carrier"] == "UA"
    assert h[("2_1", 2)]["hhi"] == 10000.0


def test_entry_exit_between_consecutive_quarters(spark):
    ev = {(r["market_id"], r["op_carrier"], r["quarter"]): r["event"]
          for r in markets.market_entry_exit(fare_products(sample(spark))).collect()}
    assert ev == {("1_2", "AA", 2): "exit", ("2_1", "DL", 2): "entry"}


def test_restrict_fares_exact_pairs(spark):
    kept = markets.restrict_fares(sample(spark), ["2_1", "2_1", "bogus", "1_1"])
    assert {r["origin_city_market_id"] for r in kept.collect()} == {2}


def test_codeshare_share(spark):
    cs = {(r["op_carrier"], r["quarter"]): r for r in markets.codeshare_share(panel.keyed_fares(sample(spark))).collect()}
    assert cs[("DL", 2)]["share"] == 1.0
    assert cs[("UA", 1)]["share"] == 0.0
