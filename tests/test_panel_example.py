"""The panel of a few made-up records, worked out by hand.

It has fares at both bounds and just outside, both market directions, a carrier
without capacity, a quarter without a fuel price, and an overlap flag that stays
in a quarter when only one of the two carriers flies.
"""

import datetime as dt

from skyfare.plans import panel
from skyfare.plans.products import fare_products

FARES = """
1 1 2 UA 0 100 1 0 1 US
1 1 2 UA 0 200 1 0 1 US
1 1 2 UA 0 300 2 0 1 US
1 1 2 UA 1 20 2 0 1 US
1 1 2 AA 0 5000 2 0 1 US
1 1 2 WN 0 150 2 0 1 US
2 1 2 UA 0 250 5 0 1 US
1 2 1 OO 0 400 3 0 1 US
1 1 2 DL 0 19.99 1 0 1 US
1 1 2 DL 0 5000.01 1 0 1 US
1 1 2 DL 0 - 1 0 1 US
1 1 2 DL 0 100 0 0 1 US
1 1 2 DL 0 100 1 1 1 US
1 1 2 DL 0 100 1 0 0 US
1 1 2 DL 0 100 1 0 1 PR
1 1 2 - 0 100 1 0 1 US
"""
SEGMENTS = [(1, "UA", "F", 1000, 800, 13), (1, "UA", "G", 1000, 700, 13), (1, "UA", "L", 500, 500, 5), (1, "AA", "F", 100, 120, 0),
            (1, "WN", "F", 0, 0, 13)]
FUEL = [(dt.date(2023, 1, 6), 3.0), (dt.date(2023, 2, 3), 2.0), (dt.date(2023, 4, 7), None)]

COLUMNS = ["quarter", "market_id", "op_carrier", "n_connections", "passengers", "wtd_median_fare", "avg_fare", "p10_fare", "n_itineraries",
           "seats", "weekly_freq", "load_factor", "fuel_cost_iv", "ua_aa_overlap", "n_carriers", "share_inside", "ln_freq"]
PANEL = [
    (1, "1_2", "AA", 0, 2, 5000, 5000, 5000, 1, 100, 0, 1, 2500, 1, 3, 0.2, -4.6052),
    (1, "1_2", "UA", 0, 4, 200, 225, 120, 3, 2000, 2, 0.75, 2500, 1, 3, 0.4, 0.6931),
    (1, "1_2", "UA", 1, 2, 20, 20, 20, 1, 2000, 2, 0.75, 2500, 1, 3, 0.2, 0.6931),
    (1, "1_2", "WN", 0, 2, 150, 150, 150, 1, 0, 1, None, 2500, 1, 3, 0.2, 0),
    (1, "2_1", "OO", 0, 3, 400, 400, 400, 1, None, None, None, 2500, 0, 1, 1, None),
    (2, "1_2", "UA", 0, 5, 250, 250, 250, 1, None, None, None, None, 1, 1, 1, None),
]


def test_panel_equals_the_worked_example(spark):
    rows = []
    for line in FARES.split("\n")[1:-1]:
        quarter, origin, dest, carrier, changes, fare, passengers, bulk, round_trip, country = (None if v == "-" else v for v in line.split())
        rows.append((2023, int(quarter), "A", "B", int(origin), int(dest), "US", country, carrier, carrier, float(passengers),
                     None if fare is None else float(fare), 1000.0, 1000.0, 1000.0, int(changes), int(round_trip), int(bulk)))
    kinds = ["smallint", "tinyint", "string", "string", "int", "int", "string", "string", "string", "string", *["double"] * 5, *["tinyint"] * 3]
    fares = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(panel.FARE_COLUMNS, kinds)))
    segments = spark.createDataFrame([(2023, q, c, 1, 2, k, float(s), float(p), float(d), float(d), 1000.0, 60.0) for q, c, k, s, p, d in SEGMENTS],
                                     "year int, quarter int, unique_carrier string, origin_city_market_id int, dest_city_market_id int, class string, "
                                     "seats double, passengers double, departures_performed double, departures_scheduled double, distance double, "
                                     "air_time double")
    fuel = panel.quarterly_fuel(spark.createDataFrame(FUEL, "DATE date, VALUE double"))
    found = panel.analysis_panel(fare_products(fares), panel.route_capacity(segments), fuel)
    got = sorted(tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in found.select(*COLUMNS).collect())
    assert got == PANEL
