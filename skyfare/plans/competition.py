"""Inputs and screens of merger studies: market sizes, fare instruments, network overlap and possible entrants.

All work on fare products. Pairs and comparisons are built inside one market
and quarter, where few carriers meet, never between all products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import flag, safe_ratio

PERIOD = ["year", "quarter"]


def market_sizes(products: DataFrame, population: DataFrame, areas: DataFrame) -> DataFrame:
    """Population-based size of each market and year: the geometric mean of both ends' metro populations.

    ``population`` has one or more counts per area and year; the largest counts.
    The size is NULL where an end has no area, or no count above 0.
    """
    count = (population.groupBy(F.col("CBSA_CODE").alias("cbsa"), F.col("YEAR").cast("smallint").alias("year"))
             .agg(F.max("POPULATION").alias("pop")))
    located = areas.join(count, "cbsa").select("city_market_id", "year", "pop")
    markets = products.select("market_id", "year", "origin_mkt_id", "dest_mkt_id").distinct()
    for end in ("origin", "dest"):
        markets = markets.join(located.select(F.col("city_market_id").alias(f"{end}_mkt_id"), "year", F.col("pop").alias(f"{end}_pop")),
                               [f"{end}_mkt_id", "year"], "left")
    known = (F.col("origin_pop") > 0) & (F.col("dest_pop") > 0)
    size = F.when(known, F.sqrt(F.col("origin_pop").cast("double") * F.col("dest_pop").cast("double")))
    return markets.select("market_id", "year", "origin_pop", "dest_pop", size.alias("market_size"))


def fare_instruments(products: DataFrame) -> DataFrame:
    """Traits of each product's rivals and stablemates, and its carrier's fares in other markets.

    A total over a group minus the row's own part is what the others have. Rows
    are counted, so that an empty rest is told from one that sums to nothing.
    """
    market = Window.partitionBy("market_id", *PERIOD)
    carrier = Window.partitionBy("market_id", *PERIOD, "op_carrier")
    value = {"products": F.lit(1), "connections": F.coalesce(F.col("n_connections").cast("bigint"), F.lit(0)),
             "lcc": F.coalesce(F.col("is_lcc").cast("bigint"), F.lit(0))}
    out = products
    for name, column in value.items():
        out = out.withColumn(f"own_{name}", F.sum(column).over(carrier) - column)
        out = out.withColumn(f"rival_{name}", F.sum(column).over(market) - F.sum(column).over(carrier))
    # Miles are not whole numbers: sums of the others themselves, as differences would carry rounding along.
    miles = F.struct("op_carrier", "n_connections", F.coalesce("mkt_miles", F.lit(0.0)).alias("miles"))
    out = out.withColumn("_all", F.collect_list(miles).over(market))
    own = lambda p: p["op_carrier"] == F.col("op_carrier")
    total = lambda part: F.aggregate(F.filter("_all", part), F.lit(0.0), lambda s, p: s + p["miles"])
    out = (out.withColumn("own_miles", total(lambda p: own(p) & (p["n_connections"] != F.col("n_connections"))))
           .withColumn("rival_miles", total(lambda p: ~own(p))).drop("_all"))
    return out.join(fares_elsewhere(products), [*PERIOD, "market_id", "op_carrier", "n_connections"], "left").select(
        *PERIOD, "market_id", "op_carrier", "n_connections", "own_products", "rival_products", "own_connections",
        "rival_connections", "own_miles", "rival_miles", "rival_lcc", "fare_elsewhere")


def fares_elsewhere(products: DataFrame) -> DataFrame:
    """Per product, the passenger-weighted mean fare of the same carrier's like products in all other markets.

    A carrier's totals are one row per quarter and connection count, joined back
    to its products; no group of products is gathered.
    """
    like = [*PERIOD, "op_carrier", "n_connections"]
    known = F.col("avg_fare").isNotNull()
    weight = F.when(known, F.col("passengers")).cast("decimal(38,0)")
    # Exact sums, so that taking one's own part away leaves no trace of it. Money has few decimals; what lies behind them is rounding.
    paid = (F.col("avg_fare") * F.col("passengers")).cast("decimal(38,6)")
    totals = products.groupBy(*like).agg(F.count("avg_fare").alias("n"), F.sum(weight).alias("all_passengers"),
                                         F.sum(paid).alias("all_paid"))
    rest = F.col("all_passengers") - F.coalesce(weight, F.lit(0))
    mean = (F.col("all_paid") - F.coalesce(paid, F.lit(0))).cast("double") / rest.cast("double")
    others = F.col("n") - F.when(known, 1).otherwise(0)
    return products.join(totals, like).select(*PERIOD, "market_id", "op_carrier", "n_connections",
                                              F.when((others > 0) & (rest > 0), mean).alias("fare_elsewhere"))


def carrier_passengers(products: DataFrame) -> DataFrame:
    """``(year, quarter, market_id, op_carrier, pax)`` over all connection counts."""
    return products.groupBy(*PERIOD, "market_id", "op_carrier").agg(F.sum("passengers").alias("pax"))


def carrier_network_overlap(products: DataFrame) -> DataFrame:
    """Per pair of carriers and quarter, the markets both serve and how much of either's traffic is there."""
    served = carrier_passengers(products)
    everywhere = served.groupBy(*PERIOD, "op_carrier").agg(F.sum("pax").alias("network"))
    market = served.groupBy(*PERIOD, "market_id").agg(
        F.array_sort(F.collect_list(F.struct("op_carrier", "pax"))).alias("carriers"), F.sum("pax").alias("total"))
    # The carriers of one market are few; each meets those after it.
    first = market.select(*PERIOD, "total", "carriers", F.posexplode("carriers").alias("at", "a"))
    later = F.explode(F.slice("carriers", F.col("at") + 2, F.size("carriers"))).alias("b")
    pairs = (first.where(F.col("at") + 1 < F.size("carriers")).select(*PERIOD, "total", "a", later)
             .groupBy(*PERIOD, F.col("a.op_carrier").alias("carrier_a"), F.col("b.op_carrier").alias("carrier_b"))
             .agg(F.count(F.lit(1)).alias("n_markets"), F.sum("a.pax").alias("passengers_a"), F.sum("b.pax").alias("passengers_b"),
                  F.sum("total").alias("total_pax")))
    for side in ("a", "b"):
        whole = everywhere.select(*PERIOD, F.col("op_carrier").alias(f"carrier_{side}"), F.col("network").alias(f"network_{side}"))
        pairs = pairs.join(whole, [*PERIOD, f"carrier_{side}"])
    return pairs.select(*PERIOD, "carrier_a", "carrier_b", "n_markets", "passengers_a", "passengers_b", "total_pax",
                        safe_ratio("passengers_a", "network_a").alias("share_a"),
                        safe_ratio("passengers_b", "network_b").alias("share_b"))


def potential_competition(products: DataFrame, merging: Sequence[str] = C.MERGING_CARRIERS) -> DataFrame:
    """Per market and quarter, the carriers that serve both its cities but not the route, and whether a merger removes one."""
    served = products.select(*PERIOD, "origin_mkt_id", "dest_mkt_id", "op_carrier").distinct()
    ends = F.explode(F.array("origin_mkt_id", "dest_mkt_id")).alias("city")
    in_city = served.select(*PERIOD, ends, "op_carrier").groupBy(*PERIOD, "city").agg(F.collect_set("op_carrier").alias("in_city"))
    # Both directions of a route have the same possible entrants.
    low, high = F.least("origin_mkt_id", "dest_mkt_id"), F.greatest("origin_mkt_id", "dest_mkt_id")
    on_route = served.groupBy(*PERIOD, low.alias("low"), high.alias("high")).agg(F.collect_set("op_carrier").alias("on_route"))
    for end in ("low", "high"):
        on_route = on_route.join(in_city.withColumnsRenamed({"city": end, "in_city": f"in_{end}"}), [*PERIOD, end])
    able = F.array_sort(F.array_except(F.array_intersect("in_low", "in_high"), "on_route"))
    routes = on_route.select(*PERIOD, "low", "high", able.alias("potential_carriers"))
    markets = (products.groupBy(*PERIOD, "market_id", low.alias("low"), high.alias("high"))
               .agg(F.collect_set("op_carrier").alias("carriers")).join(routes, [*PERIOD, "low", "high"]))
    one, other = merging
    has = lambda column, carrier: F.array_contains(column, carrier)
    loss = (has("carriers", one) & has("potential_carriers", other)) | (has("carriers", other) & has("potential_carriers", one))
    return markets.select(*PERIOD, "market_id", F.size("carriers").alias("n_carriers"),
                          F.size("potential_carriers").alias("n_potential"), "potential_carriers", flag(loss).alias("merger_loss"))
