"""Trips and routes rebuilt from flight coupons, and what routes earn and cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import market_id, nan_to_null, safe_ratio
from skyfare.operators.cleaning import fare_in_band, service_classes
from skyfare.plans.quality import latest_per_grain
from skyfare.plans.supporting import carrier_costs

PERIOD = ["year", "quarter"]
ROUTE = [*PERIOD, "carrier", "market_id"]
#: The ticket sample holds one ticket in ten.
SAMPLE_FACTOR = 10


def ordered_coupons(*columns: str) -> Column:
    """A trip's coupons as an array of ``columns``, in flight order."""
    return F.array_sort(F.collect_list(F.struct("seq_num", *columns))).alias("coupons")


def connecting_routes(coupons: DataFrame) -> DataFrame:
    """Through which airports the passengers of each airport pair travel, per quarter."""
    trips = coupons.groupBy("itin_id", "mkt_id").agg(ordered_coupons("dest", "origin", *PERIOD, "passengers"))
    first, stops = F.col("coupons")[0], F.col("coupons.dest")
    trips = trips.select(first["year"].alias("year"), first["quarter"].alias("quarter"), first["origin"].alias("origin"),
                         F.element_at(stops, -1).alias("dest"),
                         F.array_join(F.slice(stops, 1, F.size(stops) - 1), "-").alias("via"), first["passengers"].alias("pax"))
    pair = [*PERIOD, "origin", "dest"]
    routes = trips.groupBy(*pair, "via").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("pax").alias("passengers"))
    total = routes.groupBy(*pair).agg(F.sum("passengers").alias("total"))
    return routes.join(total, pair).select(*pair, "via", "n_trips", "passengers", safe_ratio("passengers", "total").alias("share"))


def sample_traffic_check(coupons: DataFrame, segments: DataFrame) -> DataFrame:
    """Passengers that the ticket sample implies against those reported, per carrier, route and quarter."""
    key = [*PERIOD, "carrier", "origin", "dest"]
    sample = (coupons.where("operating_carrier is not null").withColumnRenamed("operating_carrier", "carrier")
              .groupBy(*key).agg((SAMPLE_FACTOR * F.sum("passengers")).alias("sample_pax")))
    reported = (service_classes(latest_per_grain(segments), C.PANEL_SERVICE_CLASSES).withColumnRenamed("unique_carrier", "carrier_code")
                .groupBy(*PERIOD, F.col("carrier_code").alias("carrier"), "origin", "dest")
                .agg(F.coalesce(F.sum("passengers"), F.lit(0.0)).alias("reported_pax")))
    return sample.join(reported, key, "full").select(*key, "sample_pax", "reported_pax",
                                                     safe_ratio("sample_pax", "reported_pax").alias("ratio"))


def route_operating_costs(segments: DataFrame, costs: DataFrame) -> DataFrame:
    """What each carrier's routes cost to fly, from its aircraft types' costs per seat mile.

    Rows without a unit cost add to ``seat_miles`` only; nothing is estimated for them.
    """
    unit = carrier_costs(costs).select(*PERIOD, "carrier", "aircraft_type", "cost_per_asm").where("cost_per_asm is not null")
    flown = (service_classes(segments, C.PANEL_SERVICE_CLASSES)
             .dropna(subset=[*PERIOD, "unique_carrier", "origin_city_market_id", "dest_city_market_id"])
             .select(*PERIOD, F.col("unique_carrier").alias("carrier"), market_id("origin_city_market_id", "dest_city_market_id").alias("market_id"),
                     "aircraft_type", "passengers", F.coalesce(F.col("seats") * F.col("distance"), F.lit(0.0)).alias("miles")))
    # One row per aircraft type and route before the join.
    flown = flown.groupBy(*ROUTE, "aircraft_type").agg(F.sum("miles").alias("miles"), F.sum("passengers").alias("pax"))
    costed = F.col("cost_per_asm").isNotNull()
    routes = flown.join(unit, [*PERIOD, "carrier", "aircraft_type"], "left").groupBy(*ROUTE).agg(
        F.sum("miles").alias("seat_miles"), F.coalesce(F.sum(F.when(costed, F.col("miles"))), F.lit(0.0)).alias("costed_seat_miles"),
        F.sum(F.col("miles") * F.col("cost_per_asm")).alias("cost"), F.sum(F.when(costed, F.col("pax"))).alias("pax"))
    return routes.select(*ROUTE, "seat_miles", "costed_seat_miles", "cost", safe_ratio("cost", "pax").alias("cost_per_pax"))


def trip_records(fares: DataFrame, coupons: DataFrame, tickets: DataFrame) -> DataFrame:
    """One record per trip: its fare, its ticket's flags and the airports and carriers of its flights."""
    own = ["itin_id", *PERIOD, "origin", "dest", "passengers"]
    trips = fares.select("mkt_id", *own, nan_to_null("market_fare").alias("market_fare"), "bulkfares").dropDuplicates(["mkt_id"])
    flights = coupons.groupBy("mkt_id").agg(ordered_coupons("origin", "dest", "operating_carrier"))
    flights = flights.select("mkt_id", F.concat(F.array(F.col("coupons")[0]["origin"]), F.col("coupons.dest")).alias("airports"),
                             F.col("coupons.operating_carrier").alias("carriers"))
    ticket = tickets.select("itin_id", "roundtrip", "online", "dollar_cred", nan_to_null("itin_fare").alias("itin_fare"),
                            nan_to_null("itin_yield").alias("itin_yield"))
    ok = (F.col("dollar_cred") == 1) & (F.col("bulkfares") == 0) & fare_in_band("market_fare", C.FARE_LOW, C.FARE_HIGH)
    return (trips.join(ticket, "itin_id", "left").join(flights, "mkt_id", "left")
            .select("mkt_id", *own, "market_fare", "roundtrip", "online", "dollar_cred", "itin_fare", "itin_yield", "airports",
                    "carriers", F.coalesce(ok, F.lit(False)).alias("fare_ok")))


def route_revenues(fares: DataFrame, coupons: DataFrame) -> DataFrame:
    """Fares shared out over the flights taken: by distance, or equally where a distance is missing."""
    trips = (fares.where(fare_in_band("market_fare", C.FARE_LOW, C.FARE_HIGH)).dropDuplicates(["mkt_id"])
             .select("mkt_id", (SAMPLE_FACTOR * F.col("market_fare") * F.col("passengers")).alias("earned")))
    route = market_id("origin_city_num", "dest_city_num").alias("market_id")
    flights = coupons.select("mkt_id", *PERIOD, F.col("operating_carrier").alias("carrier"), route, "distance")
    whole = flights.groupBy("mkt_id").agg(F.sum("distance").alias("miles"), F.count(F.lit(1)).alias("n"),
                                          F.min(F.coalesce(F.col("distance") > 0, F.lit(False))).alias("measured"))
    share = F.when(F.col("measured"), F.col("distance") / F.col("miles")).otherwise(1 / F.col("n"))
    return (flights.join(whole, "mkt_id").join(trips, "mkt_id").dropna(subset=ROUTE)
            .groupBy(*ROUTE).agg(F.sum(F.col("earned") * share).alias("revenue")))


def route_profits(fares: DataFrame, coupons: DataFrame, segments: DataFrame, costs: DataFrame) -> DataFrame:
    """What each carrier's routes earn against what they cost; no profit is given where part of the cost is unknown."""
    cost = route_operating_costs(segments, costs).drop("cost_per_pax")
    known = F.col("costed_seat_miles") >= F.col("seat_miles")
    return (route_revenues(fares, coupons).join(cost, ROUTE, "full")
            .select(*ROUTE, "revenue", "seat_miles", "costed_seat_miles", "cost",
                    F.when(known, F.col("revenue") - F.col("cost")).alias("profit")))
