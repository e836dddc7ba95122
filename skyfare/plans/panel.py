"""Panel jobs: fare records -> carrier-market-quarter products -> analysis panel.

A product is one directional market x quarter x operating carrier x number of
connections. The panel joins each product with its carrier's route capacity
and the quarter's jet fuel price, then adds market structure measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import clip, flag, log_floor, market_id, nan_to_null, safe_ratio
from skyfare.operators.cleaning import clean_fares, service_classes

PRODUCT_KEY = ["year", "quarter", "market_id", "origin_mkt_id", "dest_mkt_id", "op_carrier",
               "n_connections"]
PRODUCT_ID = ["year", "quarter", "market_id", "op_carrier", "n_connections"]
MARKET_QUARTER = ["market_id", "year", "quarter"]

# Columns of the product table, in order.
PRODUCT_COLUMNS = ["year", "quarter", "market_id", "origin_mkt_id", "dest_mkt_id", "op_carrier",
                   "n_connections", "passengers", "wtd_median_fare", "avg_fare", "p10_fare",
                   "mkt_miles", "nonstop_miles", "mkt_distance", "n_itineraries", "is_lcc",
                   "is_legacy", "is_ua", "is_aa", "is_dl", "is_wn"]

# Columns of the analysis panel, in order (34).
PANEL_COLUMNS = PRODUCT_COLUMNS + ["seats", "dep_performed", "weekly_freq", "load_factor",
                                   "jet_fuel_qtr_avg", "fuel_cost_iv", "ua_aa_overlap",
                                   "n_carriers", "mkt_total_pax", "share_inside", "ln_fare",
                                   "ln_distance", "ln_freq"]

# Fare-record columns the product job reads; everything else is pruned at the scan.
FARE_COLUMNS = ["year", "quarter", "origin", "dest", "origin_city_market_id",
                "dest_city_market_id", "origin_country", "dest_country", "operating_carrier",
                "ticketing_carrier", "passengers", "market_fare", "market_distance",
                "market_miles_flown", "nonstop_miles", "num_changes", "roundtrip", "bulkfares"]


def keyed_fares(fares: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Clean fare records with the product key columns named as the panel names them."""
    return (clean_fares(fares)
            .select(F.col("year").cast("smallint").alias("year"),
                    F.col("quarter").cast("tinyint").alias("quarter"),
                    market_id("origin_city_market_id", "dest_city_market_id").alias("market_id"),
                    F.col("origin_city_market_id").cast("int").alias("origin_mkt_id"),
                    F.col("dest_city_market_id").cast("int").alias("dest_mkt_id"),
                    F.col("operating_carrier").alias("op_carrier"),
                    F.col("num_changes").cast("tinyint").alias("n_connections"),
                    *[F.col(k) for k in extra_keys],
                    F.col("ticketing_carrier"),
                    F.col("passengers").cast("double").alias("passengers"),
                    F.col("market_fare").cast("double").alias("fare"),
                    nan_to_null("market_miles_flown").alias("miles"),
                    nan_to_null("nonstop_miles").alias("nonstop"),
                    nan_to_null("market_distance").alias("distance")))


def route_capacity(segments: DataFrame) -> DataFrame:
    """Quarterly scheduled capacity per carrier and directional city-market pair."""
    seg = service_classes(segments, C.PANEL_SERVICE_CLASSES)
    seg = seg.dropna(subset=["year", "quarter", "unique_carrier", "origin_city_market_id",
                             "dest_city_market_id"])
    keys = [F.col("year").cast("smallint").alias("year"),
            F.col("quarter").cast("tinyint").alias("quarter"),
            F.col("unique_carrier").alias("carrier"),
            F.col("origin_city_market_id").cast("int").alias("origin_mkt_id"),
            F.col("dest_city_market_id").cast("int").alias("dest_mkt_id")]

    def total(c: str, name: str):
        return F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(name)

    agg = (seg.groupBy(*keys)
           .agg(total("seats", "seats"), total("passengers", "passengers_t100"),
                total("departures_performed", "dep_performed"),
                total("departures_scheduled", "dep_scheduled"),
                F.avg(nan_to_null("distance")).alias("distance_t100"),
                F.avg(nan_to_null("air_time")).alias("air_time")))
    return agg.select(
        "year", "quarter", "carrier", "origin_mkt_id", "dest_mkt_id", "seats", "passengers_t100",
        "dep_performed", "dep_scheduled", "distance_t100", "air_time",
        clip(safe_ratio("passengers_t100", "seats"), 0.0, 1.0).alias("load_factor"),
        (F.col("dep_performed") / F.lit(C.WEEKS_PER_QUARTER)).alias("weekly_freq"),
        market_id("origin_mkt_id", "dest_mkt_id").alias("market_id"))


def capacity_yoy(capacity: DataFrame) -> DataFrame:
    """Seats against the same carrier, market and quarter a year earlier.

    Rows without a previous-year match are left out; the change is NULL when
    the previous seats are 0.
    """
    cur = capacity.select("carrier", "market_id", "year", "quarter", "seats")
    prev = capacity.select("carrier", "market_id", (F.col("year") + 1).cast("smallint").alias("year"),
                           "quarter", F.col("seats").alias("seats_prev"))
    out = cur.join(prev, ["carrier", "market_id", "year", "quarter"])
    return out.select("carrier", "market_id", "year", "quarter", "seats_prev", "seats",
                      (safe_ratio("seats", F.when(F.col("seats_prev") != 0, F.col("seats_prev")))
                       - F.lit(1.0)).alias("seats_change"))


def carrier_traffic_quarterly(segments: DataFrame) -> DataFrame:
    """Quarterly scheduled seats, passengers, departures, seat miles and load factor per carrier."""
    seg = service_classes(segments, C.PANEL_SERVICE_CLASSES)

    def total(c, name):
        return F.coalesce(F.sum(c), F.lit(0.0)).alias(name)

    agg = (seg.groupBy(F.col("unique_carrier").alias("carrier"),
                       F.col("year").cast("smallint").alias("year"),
                       F.col("quarter").cast("tinyint").alias("quarter"))
           .agg(total(F.col("seats"), "seats"), total(F.col("passengers"), "passengers"),
                total(F.col("departures_performed"), "departures"),
                F.sum(F.col("seats") * F.col("distance")).alias("asm"),
                F.sum(F.col("passengers") * F.col("distance")).alias("rpm")))
    return agg.withColumn("load_factor",
                          safe_ratio("rpm", F.when(F.col("asm") != 0, F.col("asm"))))


def quarterly_fuel(weekly: DataFrame, date_col: str = "DATE", price_col: str = "VALUE") -> DataFrame:
    """Quarterly mean of a weekly price series; NULL prices and dates are dropped first."""
    w = weekly.where(F.col(date_col).isNotNull() & F.col(price_col).isNotNull()
                     & ~F.isnan(price_col))
    return (w.groupBy(F.year(date_col).cast("smallint").alias("year"),
                      F.quarter(date_col).cast("tinyint").alias("quarter"))
            .agg(F.avg(price_col).alias("jet_fuel_qtr_avg")))


def hub_table(spark: SparkSession, hubs: dict[str, list[str]] | None = None) -> DataFrame:
    """The curated carrier -> hub airport map as rows ``(carrier, hub_airport, is_hub)``."""
    hubs = C.HUB_AIRPORTS if hubs is None else hubs
    rows = [(c, list(a)) for c, a in hubs.items()]
    df = spark.createDataFrame(rows, "carrier string, airports array<string>")
    return df.select("carrier", F.explode("airports").alias("hub_airport"),
                     F.lit(1).cast("tinyint").alias("is_hub"))


def carrier_overlap_flag(products: DataFrame, carriers: Sequence[str] = C.MERGING_CARRIERS,
                         out: str = "ua_aa_overlap") -> DataFrame:
    """Add ``out`` = 1 when every listed carrier has products in the market in any period."""
    by_market = Window.partitionBy("market_id")
    present = [F.max(flag(F.col("op_carrier") == F.lit(c))).over(by_market) for c in carriers]
    return products.withColumn(out, F.least(*present).cast("tinyint"))


def market_structure(products: DataFrame) -> DataFrame:
    """Add competitor count, market passengers and inside share per market and quarter.

    Products are first hash-partitioned by market, so the market-wide overlap
    window and the market-quarter windows share one exchange.
    """
    by_mq = Window.partitionBy(*MARKET_QUARTER)
    return (products
            .withColumn("n_carriers", F.size(F.collect_set("op_carrier").over(by_mq)).cast("int"))
            .withColumn("mkt_total_pax", F.sum("passengers").over(by_mq))
            .withColumn("share_inside",
                        clip(safe_ratio("passengers", "mkt_total_pax"), 0.0, 1.0)))


def analysis_panel(products: DataFrame, capacity: DataFrame, fuel: DataFrame,
                   hubs: DataFrame | None = None, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The carrier-market-quarter panel (34 columns, plus hub flags when ``hubs`` is given).

    Capacity joins many-to-one on year, quarter, carrier and market (it has no
    connection count, so connecting products repeat the carrier's nonstop
    seats: do not sum ``seats`` over the panel). Fuel has one row per calendar
    quarter, so it is broadcast.
    """
    cap = capacity.select("year", "quarter", F.col("carrier").alias("op_carrier"), "market_id",
                          "seats", "dep_performed", "weekly_freq", "load_factor")
    panel = products.join(cap, on=["year", "quarter", "op_carrier", "market_id"], how="left")
    panel = panel.join(F.broadcast(fuel.select("year", "quarter", "jet_fuel_qtr_avg")),
                       on=["year", "quarter"], how="left")
    panel = panel.withColumn("fuel_cost_iv", F.col("jet_fuel_qtr_avg") * F.col("mkt_distance"))
    if hubs is not None:
        h = F.broadcast(hubs.select("carrier", "hub_airport", "is_hub"))
        o = h.select(F.col("carrier").alias("op_carrier"), F.col("hub_airport").alias("origin"),
                     F.col("is_hub").alias("origin_is_hub"))
        d = h.select(F.col("carrier").alias("op_carrier"), F.col("hub_airport").alias("dest"),
                     F.col("is_hub").alias("dest_is_hub"))
        panel = (panel.join(o, on=["op_carrier", "origin"], how="left")
                 .join(d, on=["op_carrier", "dest"], how="left")
                 .withColumn("origin_is_hub", F.coalesce("origin_is_hub", F.lit(0)).cast("tinyint"))
                 .withColumn("dest_is_hub", F.coalesce("dest_is_hub", F.lit(0)).cast("tinyint"))
                 .withColumn("hub_to_hub", ((F.col("origin_is_hub") == 1)
                                            & (F.col("dest_is_hub") == 1)).cast("tinyint")))
    panel = panel.repartition("market_id")
    panel = carrier_overlap_flag(panel)
    panel = market_structure(panel)
    panel = (panel
             .withColumn("ln_fare", log_floor("wtd_median_fare", 1.0))
             .withColumn("ln_distance", log_floor("mkt_distance", 1.0))
             .withColumn("ln_freq", log_floor("weekly_freq", 0.01)))
    cols = PANEL_COLUMNS[:6] + list(extra_keys) + PANEL_COLUMNS[6:]
    if hubs is not None:
        cols += ["origin_is_hub", "dest_is_hub", "hub_to_hub"]
    return panel.select(*cols)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast on an empty input (one-row probe, no full count)."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{what} is empty")
    return df


def panel_summary(panel: DataFrame) -> DataFrame:
    """One row: size, distinct markets, overlap markets, and the periods and carriers present."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(panel.columns)).cast("int").alias("n_columns"),
        F.countDistinct("market_id").alias("n_markets"),
        F.countDistinct(F.when(F.col("ua_aa_overlap") == 1, F.col("market_id"))).alias(
            "n_overlap_markets"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.array_sort(F.collect_set("quarter")).alias("quarters"),
        F.array_sort(F.collect_set("op_carrier")).alias("carriers"))
