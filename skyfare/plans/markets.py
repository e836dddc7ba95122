"""Market structure measures over carrier-market-quarter products and clean fare records.

Every function takes the product table of ``skyfare.plans.panel.fare_products``
(or the clean, keyed fare records of ``keyed_fares``) and returns a DataFrame.
Windows run over products, never over raw fare records: a market-quarter has
at most a few dozen products (carriers x connection counts), so a window
partition stays small even when one market holds a tenth of all tickets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import clip, flag, safe_ratio
from skyfare.operators.quantiles import weighted_distribution, weighted_lower_median

MARKET_QUARTER = ["market_id", "year", "quarter"]
PRODUCT_ID = ["year", "quarter", "market_id", "op_carrier", "n_connections"]


def with_market_shares(products: DataFrame) -> DataFrame:
    """Add ``mkt_total_pax`` and ``share_inside`` (clipped to [0, 1]) per market and quarter."""
    by_mq = Window.partitionBy(*MARKET_QUARTER)
    return (products
            .withColumn("mkt_total_pax", F.sum("passengers").over(by_mq))
            .withColumn("share_inside", clip(safe_ratio("passengers", "mkt_total_pax"), 0.0, 1.0)))


def market_shares(products: DataFrame) -> DataFrame:
    """Each product's share of its market-quarter passengers."""
    return with_market_shares(products).select(*PRODUCT_ID, "passengers", "mkt_total_pax",
                                               "share_inside")


def competitor_counts(products: DataFrame) -> DataFrame:
    """Distinct operating carriers per market and quarter."""
    return (products.groupBy(*MARKET_QUARTER)
            .agg(F.countDistinct("op_carrier").cast("int").alias("n_carriers")))


def serves_all(carriers: Column, required: Sequence[str]) -> Column:
    """1 when the array ``carriers`` holds every code of ``required``, else 0."""
    cond = F.lit(True)
    for code in required:
        cond = cond & F.array_contains(carriers, F.lit(code))
    return flag(cond)


def carrier_overlap(products: DataFrame, carriers: Sequence[str] = C.MERGING_CARRIERS) -> DataFrame:
    """Per market: sorted carriers over all periods and whether every listed carrier is there.

    The carrier list of a market is bounded by the number of carriers, so the
    set aggregation stays small whatever the market's traffic.
    """
    return (products.groupBy("market_id")
            .agg(F.array_sort(F.collect_set("op_carrier")).alias("carriers"))
            .withColumn("overlap", serves_all(F.col("carriers"), carriers)))


def distinct_markets(products: DataFrame) -> DataFrame:
    """Distinct directional markets, ordered by their text id."""
    return products.select("market_id").distinct().orderBy("market_id")


def restrict_fares(fares: DataFrame, markets: Sequence[str]) -> DataFrame:
    """Fare records whose directional market is in ``markets``, matched as exact ``"<origin>_<dest>"`` text.

    Repeated entries change nothing. The list is joined on the two city-market
    ids; an id written in another way than the records' own matches nothing.
    """
    pairs = {m: m.partition("_")[::2] for m in map(str, markets)}
    ids = [(int(o), int(d)) for m, (o, d) in pairs.items()
           if o.lstrip("-").isdecimal() and d.lstrip("-").isdecimal() and f"{int(o)}_{int(d)}" == m]
    listed = fares.sparkSession.createDataFrame(ids, "_origin long, _dest long")
    return fares.join(listed, (F.col("origin_city_market_id") == F.col("_origin"))
                      & (F.col("dest_city_market_id") == F.col("_dest")), "left_semi")


def top_markets_by_passengers(products: DataFrame, n: int) -> DataFrame:
    """The ``n`` markets with most passengers over all periods (ties by market id)."""
    return (products.groupBy("market_id").agg(F.sum("passengers").alias("_pax"))
            .orderBy(F.desc("_pax"), "market_id").limit(n).select("market_id"))


def carrier_market_pax(products: DataFrame) -> DataFrame:
    """Passengers per carrier, market and quarter (all connection counts together)."""
    return (products.groupBy(*MARKET_QUARTER, "op_carrier")
            .agg(F.sum("passengers").alias("carrier_pax")))


def carrier_shares(products: DataFrame) -> DataFrame:
    """Each carrier's share of its market-quarter passengers."""
    by_mq = Window.partitionBy(*MARKET_QUARTER)
    return (carrier_market_pax(products)
            .withColumn("total_pax", F.sum("carrier_pax").over(by_mq))
            .withColumn("share", safe_ratio("carrier_pax", "total_pax")))


def market_hhi(products: DataFrame) -> DataFrame:
    """Herfindahl index (0-10000) of carrier passenger shares per market and quarter.

    ``top_carrier`` is the carrier with most passengers, ties going to the
    smaller code: the minimum of ``(-passengers, carrier)``.
    """
    return (carrier_shares(products).groupBy(*MARKET_QUARTER)
            .agg(F.count(F.lit(1)).cast("int").alias("n_carriers"),
                 F.first("total_pax").alias("total_pax"),
                 (F.sum(F.col("share") * F.col("share")) * F.lit(10000.0)).alias("hhi"),
                 F.min(F.struct((-F.col("carrier_pax")).alias("_neg"),
                                F.col("op_carrier").alias("_c")))["_c"].alias("top_carrier")))


def merger_overlap_screen(products: DataFrame,
                          carriers: Sequence[str] = C.MERGING_CARRIERS) -> DataFrame:
    """Markets and quarters where both merging carriers fly, with the implied HHI change."""
    a, b = carriers
    shares = carrier_shares(products)
    per_mq = (shares.groupBy(*MARKET_QUARTER)
              .agg(F.count(F.lit(1)).cast("int").alias("n_carriers"),
                   (F.sum(F.col("share") * F.col("share")) * F.lit(10000.0)).alias("hhi_pre"),
                   F.max(F.when(F.col("op_carrier") == a, F.col("share"))).alias("a_share"),
                   F.max(F.when(F.col("op_carrier") == b, F.col("share"))).alias("b_share"))
              .where(F.col("a_share").isNotNull() & F.col("b_share").isNotNull()))
    delta = F.lit(2.0 * 10000.0) * F.col("a_share") * F.col("b_share")
    return per_mq.select(*MARKET_QUARTER,
                         F.col("a_share").alias(f"{a.lower()}_share"),
                         F.col("b_share").alias(f"{b.lower()}_share"),
                         "hhi_pre", delta.alias("delta_hhi"),
                         (F.col("hhi_pre") + delta).alias("hhi_post"),
                         (F.col("n_carriers") - 1).cast("int").alias("n_carriers_post"))


def quarter_index(year: str = "year", quarter: str = "quarter") -> Column:
    """Consecutive calendar quarters as consecutive integers."""
    return F.col(year).cast("int") * 4 + F.col(quarter).cast("int") - 1


def market_entry_exit(presence: DataFrame) -> DataFrame:
    """Carrier entries and exits between consecutive calendar quarters that both have data.

    ``presence`` has rows for every quarter in which a carrier serves a market:
    products, or the clean fare records they are from. A carrier's quarters in
    a market are one short list, and each end of a stretch in it is an event.
    The quarters that have data are one row each, so they are broadcast.
    """
    rows = presence.select("market_id", "op_carrier", quarter_index().alias("_q"))
    served = rows.groupBy("market_id", "op_carrier").agg(F.collect_set("_q").alias("_served"))
    entered = F.transform(F.filter("_served", lambda q: ~F.array_contains("_served", q - 1)),
                          lambda q: F.struct(q.alias("q"), F.lit("entry").alias("event")))
    left = F.transform(F.filter("_served", lambda q: ~F.array_contains("_served", q + 1)),
                       lambda q: F.struct((q + 1).alias("q"), F.lit("exit").alias("event")))
    periods = rows.select("_q").distinct()
    both = periods.join(F.broadcast(periods.select((F.col("_q") + 1).alias("_q"))), "_q", "left_semi")
    events = served.select("market_id", "op_carrier", F.explode(F.concat(entered, left)).alias("_e"))
    return (events.select("market_id", "op_carrier", F.col("_e.q").alias("_q"), "_e.event")
            .join(F.broadcast(both), "_q", "left_semi")
            .select("market_id", "op_carrier", F.floor(F.col("_q") / 4).cast("smallint").alias("year"),
                    (F.col("_q") % 4 + 1).cast("tinyint").alias("quarter"), "event"))


def top_markets(products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest markets of each quarter by passengers (ties by market id).

    The rank filter lets Spark cut each quarter to its top ``n`` inside every
    task before the shuffle (window group limit), so only ``n`` rows per task
    and quarter move.
    """
    per_market = (products.groupBy("year", "quarter", "market_id")
                  .agg(F.sum("passengers").alias("passengers"),
                       F.countDistinct("op_carrier").cast("int").alias("n_carriers")))
    w = Window.partitionBy("year", "quarter").orderBy(F.desc("passengers"), "market_id")
    return (per_market.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("year", "quarter", F.col("rank").cast("int"), "market_id", "passengers",
                    "n_carriers"))


def connecting_share(products: DataFrame) -> DataFrame:
    """Share of each market-quarter's passengers travelling with at least one connection."""
    return (products.groupBy(*MARKET_QUARTER)
            .agg(F.sum("passengers").alias("total_pax"),
                 F.coalesce(F.sum(F.when(F.col("n_connections") >= 1, F.col("passengers"))),
                            F.lit(0.0)).alias("connecting_pax"))
            .withColumn("connecting_share", safe_ratio("connecting_pax", "total_pax")))


def codeshare_share(keyed: DataFrame) -> DataFrame:
    """Share of each operating carrier's passengers ticketed by another carrier, per quarter."""
    rows = keyed.where(F.col("ticketing_carrier").isNotNull())
    other = F.when(F.col("ticketing_carrier") != F.col("op_carrier"), F.col("passengers"))
    return (rows.groupBy("op_carrier", "year", "quarter")
            .agg(F.sum("passengers").alias("passengers"),
                 F.coalesce(F.sum(other), F.lit(0.0)).alias("other_ticketed_pax"))
            .withColumn("share", safe_ratio("other_ticketed_pax", "passengers")))


def carrier_quarter_revenue(keyed: DataFrame) -> DataFrame:
    """Sampled passengers, revenue, revenue passenger miles and yield per carrier and quarter."""
    return (keyed.groupBy("op_carrier", "year", "quarter")
            .agg(F.sum("passengers").alias("passengers"),
                 F.sum(F.col("fare") * F.col("passengers")).alias("revenue"),
                 F.coalesce(F.sum(F.col("distance") * F.col("passengers")), F.lit(0.0))
                 .alias("rpm"))
            .withColumn("yield", safe_ratio("revenue", "rpm")))


def hub_airport_shares(keyed: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each hub carrier's share of the passengers originating at its hub airports, per year.

    ``hubs`` is the curated (carrier, hub_airport) table; it is a fixed list of
    a few dozen pairs, so it is broadcast and also prunes the fare records to
    hub origins before the aggregation.
    """
    pairs = hubs.select("carrier", "hub_airport").distinct()
    airports = F.broadcast(pairs.select(F.col("hub_airport").alias("origin")).distinct())
    at_hubs = keyed.join(airports, "origin", "left_semi")
    per_carrier = (at_hubs.groupBy("year", "origin", "op_carrier")
                   .agg(F.sum("passengers").alias("carrier_pax")))
    per_airport = (per_carrier.groupBy("year", "origin")
                   .agg(F.sum("carrier_pax").alias("airport_pax"))
                   .where(F.col("airport_pax") > 0))
    out = (F.broadcast(pairs).join(per_airport, F.col("hub_airport") == F.col("origin"))
           .drop("origin"))
    pc = per_carrier.select(F.col("year").alias("_y"), F.col("origin").alias("_o"),
                            F.col("op_carrier").alias("_c"), "carrier_pax")
    out = out.join(pc, (out.year == pc._y) & (out.hub_airport == pc._o) & (out.carrier == pc._c),
                   "left")
    return out.select("carrier", "hub_airport", "year",
                      F.coalesce("carrier_pax", F.lit(0.0)).alias("carrier_pax"), "airport_pax",
                      (F.coalesce("carrier_pax", F.lit(0.0)) / F.col("airport_pax")).alias("share"))


def capacity_coverage(products: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per quarter: products, products with a capacity match, and the matched passenger share."""
    cap = (capacity.select("year", "quarter", F.col("carrier").alias("op_carrier"), "market_id")
           .distinct().withColumn("_m", F.lit(True)))
    joined = products.join(cap, ["year", "quarter", "op_carrier", "market_id"], "left")
    matched = F.col("_m").isNotNull()
    return (joined.groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.count(F.when(matched, F.lit(1))).alias("n_matched"),
                 F.coalesce(F.sum(F.when(matched, F.col("passengers"))), F.lit(0.0)).alias("_mp"),
                 F.sum("passengers").alias("_tp"))
            .select("year", "quarter", "n_products", "n_matched",
                    safe_ratio("_mp", "_tp").alias("pax_matched_share")))


def carrier_quarter_fuel_cost(fuel: DataFrame) -> DataFrame:
    """Carrier quarterly domestic fuel cost per gallon from monthly filings (all regions)."""
    q = ((F.col("month").cast("int") + 2) / 3).cast("int")
    return (fuel.where(F.col("month").between(1, 12))
            .groupBy(F.col("unique_carrier").alias("op_carrier"),
                     F.col("year").cast("smallint").alias("year"), q.cast("tinyint").alias("quarter"))
            .agg(F.sum("tdomt_cost").alias("_cost"), F.sum("tdomt_gallons").alias("_gal"))
            .select("op_carrier", "year", "quarter",
                    safe_ratio("_cost", F.when(F.col("_gal") != 0, F.col("_gal"))).alias("carrier_cpg")))


def carrier_fuel_instrument(products: DataFrame, fuel: DataFrame) -> DataFrame:
    """Each product's carrier fuel cost per gallon and that cost times market distance."""
    cpg = carrier_quarter_fuel_cost(fuel)
    return (products.join(cpg, ["op_carrier", "year", "quarter"], "left")
            .select(*PRODUCT_ID, "carrier_cpg",
                    (F.col("carrier_cpg") * F.col("mkt_distance")).alias("carrier_fuel_iv")))


def quarterly_price_index(cpi: DataFrame, column: str = "CPI_ALL_ITEMS_FRED",
                          base_year: int = 2018) -> DataFrame:
    """Quarterly mean of a monthly index and its ratio to the base year's mean."""
    m = cpi.where(F.col(column).isNotNull())
    per_q = (m.groupBy(F.col("YEAR").cast("smallint").alias("year"),
                       ((F.col("MONTH") + 2) / 3).cast("int").cast("tinyint").alias("quarter"))
             .agg(F.avg(column).alias("_index")))
    base = m.where(F.col("YEAR") == base_year).agg(F.avg(column)).scalar()
    return per_q.withColumn("_base", base)


def real_fare_products(products: DataFrame, cpi: DataFrame, base_year: int = 2018) -> DataFrame:
    """Product fares in constant base-year dollars, deflated by the quarterly CPI.

    The quarterly index has one row per calendar quarter of the CPI table, so
    it is broadcast.
    """
    idx = quarterly_price_index(cpi, base_year=base_year)
    deflator = F.col("_base") / F.col("_index")
    return (products.join(F.broadcast(idx), ["year", "quarter"], "left")
            .select(*PRODUCT_ID, (F.col("wtd_median_fare") * deflator).alias("real_median_fare"),
                    (F.col("avg_fare") * deflator).alias("real_avg_fare")))


def approx_fare_quantiles(keyed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fares per market and quarter.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a busy market costs no more memory than a quiet one; the rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("fare", [0.5, 0.9], accuracy)
    return (keyed.groupBy(*MARKET_QUARTER)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*MARKET_QUARTER, "n", F.get("_q", 0).alias("median_fare"),
                    F.get("_q", 1).alias("p90_fare")))


def approx_distinct_itineraries(fares: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct itineraries per operating carrier and year (HyperLogLog++)."""
    return (fares.where(F.col("operating_carrier").isNotNull())
            .groupBy(F.col("operating_carrier").alias("op_carrier"),
                     F.col("year").cast("smallint").alias("year"))
            .agg(F.approx_count_distinct("itin_id", rsd).cast("double").alias("n_itineraries")))


def fare_dispersion(keyed: DataFrame) -> DataFrame:
    """Passenger-weighted fare quartiles, interquartile ratio and Gini coefficient per product.

    Fare dispersion within a carrier's product is a standard measure of price
    discrimination; it is computed exactly in the same bounded window as the
    weighted median (one row per distinct fare of a product).
    """
    d = weighted_distribution(keyed, PRODUCT_ID, "fare", "passengers", (0.25, 0.5, 0.75))
    return d.select(*PRODUCT_ID, F.col("q25").alias("p25_fare"), F.col("q50").alias("wtd_median_fare"),
                    F.col("q75").alias("p75_fare"),
                    safe_ratio("q75", "q25").alias("p75_p25_ratio"), F.col("gini").alias("fare_gini"))


def airport_concentration(keyed: DataFrame) -> DataFrame:
    """Per origin airport and year: carriers, passengers, HHI of carrier shares and the leader.

    Shows how dominant the leading carrier is at each airport (hub dominance),
    from the clean fare records.
    """
    per = (keyed.groupBy("year", "origin", "op_carrier").agg(F.sum("passengers").alias("pax")))
    by_airport = Window.partitionBy("year", "origin")
    shares = (per.withColumn("total_pax", F.sum("pax").over(by_airport))
              .withColumn("share", F.col("pax") / F.col("total_pax")))
    return (shares.groupBy("year", "origin")
            .agg(F.count(F.lit(1)).cast("int").alias("n_carriers"), F.first("total_pax").alias("total_pax"),
                 (F.sum(F.col("share") * F.col("share")) * F.lit(10000.0)).alias("hhi"),
                 F.min(F.struct((-F.col("pax")).alias("_n"), F.col("op_carrier").alias("_c")))["_c"]
                 .alias("top_carrier"),
                 F.max("share").alias("top_share"))
            .withColumnRenamed("origin", "airport"))


def market_fare_trend(keyed: DataFrame) -> DataFrame:
    """Each market's passenger-weighted median fare per quarter and its change over time.

    ``qoq_change`` compares with the previous calendar quarter and
    ``yoy_change`` with the same quarter a year earlier; both are NULL when
    that quarter has no fares for the market. The median uses the bounded
    window of ``weighted_lower_median``; earlier quarters are looked up in a
    window over the market's quarters, by their distance in time.
    """
    med = weighted_lower_median(keyed, MARKET_QUARTER, "fare", "passengers", out="wtd_median_fare")
    market = Window.partitionBy("market_id").orderBy(quarter_index())
    earlier = lambda quarters: F.max("wtd_median_fare").over(market.rangeBetween(-quarters, -quarters))
    return med.select(*MARKET_QUARTER, "wtd_median_fare",
                      (safe_ratio("wtd_median_fare", earlier(1)) - F.lit(1.0)).alias("qoq_change"),
                      (safe_ratio("wtd_median_fare", earlier(4)) - F.lit(1.0)).alias("yoy_change"))
