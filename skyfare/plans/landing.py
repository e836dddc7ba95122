"""Landing jobs: raw fact tables -> typed, renamed, pruned tables partitioned by period.

Each ``land_*`` function is a pure projection (plus a class filter for the
traffic tables), so it runs as one map-only stage and its column list reaches
the Parquet scan. Writing, with per-period skip and atomic replacement, is in
``skyfare.plans.storage``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import nan_to_null, round_half_even, safe_ratio
from skyfare.operators.cleaning import service_classes

# Market records: landed name, source column, landed type.
FARE_MARKET_COLUMNS = [
    ("MktID", "mkt_id", "bigint"), ("ItinID", "itin_id", "bigint"),
    ("MktCoupons", "market_coupons", "tinyint"), ("Year", "year", "smallint"),
    ("Quarter", "quarter", "tinyint"), ("Origin", "origin", "string"),
    ("OriginCityNum", "origin_city_market_id", "int"), ("OriginState", "origin_state_abr", "string"),
    ("OriginWac", "origin_wac", "int"), ("Dest", "dest", "string"),
    ("DestCityNum", "dest_city_market_id", "int"), ("DestState", "dest_state_abr", "string"),
    ("DestWac", "dest_wac", "int"), ("TkCarrier", "ticketing_carrier", "string"),
    ("OpCarrier", "operating_carrier", "string"), ("RPCarrier", "reporting_carrier", "string"),
    ("Passengers", "passengers", "int"), ("MktFare", "market_fare", "double"),
    ("MktDistance", "market_distance", "double"), ("MktMilesFlown", "market_miles_flown", "double"),
    ("NonStopMiles", "nonstop_miles", "double"), ("BulkFare", "bulkfares", "tinyint"),
]

# Coupon records: landed name, source column, landed type.
FARE_COUPON_COLUMNS = [
    ("ItinID", "itin_id", "bigint"), ("MktID", "mkt_id", "bigint"), ("SeqNum", "seq_num", "tinyint"),
    ("Coupons", "coupons", "tinyint"), ("Year", "year", "smallint"), ("Quarter", "quarter", "tinyint"),
    ("Origin", "origin", "string"), ("OriginCityNum", "origin_city_num", "int"),
    ("OriginState", "origin_state", "string"), ("OriginWac", "origin_wac", "int"),
    ("Dest", "dest", "string"), ("DestCityNum", "dest_city_num", "int"),
    ("DestState", "dest_state", "string"), ("DestWac", "dest_wac", "int"),
    ("Break", "trip_break", "string"), ("CouponType", "coupon_type", "string"),
    ("TkCarrier", "ticketing_carrier", "string"), ("OpCarrier", "operating_carrier", "string"),
    ("RPCarrier", "reporting_carrier", "string"), ("Passengers", "passengers", "int"),
    ("FareClass", "fare_class", "string"), ("Distance", "distance", "double"),
    ("DistanceGroup", "distance_group", "tinyint"), ("Gateway", "gateway", "tinyint"),
]

# Itinerary records: landed name, source column, landed type.
FARE_TICKET_COLUMNS = [
    ("ItinID", "itin_id", "bigint"), ("Coupons", "coupons", "tinyint"), ("Year", "year", "smallint"),
    ("Quarter", "quarter", "tinyint"), ("Origin", "origin", "string"),
    ("OriginCityNum", "origin_city_market_id", "int"), ("OriginState", "origin_state_abr", "string"),
    ("RoundTrip", "roundtrip", "tinyint"), ("OnLine", "online", "tinyint"),
    ("DollarCred", "dollar_cred", "tinyint"), ("BulkFare", "bulk_fare", "tinyint"),
    ("Passengers", "passengers", "int"), ("ItinFare", "itin_fare", "double"),
    ("ItinYield", "itin_yield", "double"), ("Distance", "distance", "double"),
    ("MilesFlown", "miles_flown", "double"), ("RPCarrier", "reporting_carrier", "string"),
]

# Bookkeeping columns of the raw traffic tables that landed tables leave out.
LOAD_COLUMNS = ("source_file", "loaded_at")


def _typed(c: str, t: str, source_type: str) -> Column:
    col = F.col(c)
    floating = source_type in ("double", "float")
    if t == "double":
        return nan_to_null(col.cast("double")) if floating else col.cast("double")
    if t in ("tinyint", "smallint", "int", "bigint") and floating:
        # Whole numbers held as doubles; NaN and fractions have no integer value.
        return F.when(~F.isnan(col) & (col == F.floor(col)), col).cast(t)
    # Integer to integer casts stay exact (a 17-digit id does not survive a trip through double).
    return col.cast(t)


def project_renamed(df: DataFrame, spec: Sequence[tuple[str, str, str]],
                    domestic: Sequence[str] | None = None) -> DataFrame:
    """Select, rename and type the listed columns; NaN becomes NULL, and so does a column that ``df`` lacks.

    ``domestic`` (off by default) keeps only rows whose origin and destination
    countries are in the list; it is applied before the projection drops them.
    """
    if domestic is not None:
        df = df.where(F.col("origin_country").isin(list(domestic))
                      & F.col("dest_country").isin(list(domestic)))
    types = dict(df.dtypes)
    return df.select(*[(_typed(src, t, types[src]) if src in types else F.lit(None).cast(t)).alias(name) for name, src, t in spec])


def land_fare_markets(fares: DataFrame, domestic: Sequence[str] | None = None) -> DataFrame:
    """Ticket-sample market records, typed and renamed; every row kept by default."""
    return project_renamed(fares, FARE_MARKET_COLUMNS, domestic)


def land_fare_coupons(coupons: DataFrame) -> DataFrame:
    return project_renamed(coupons, FARE_COUPON_COLUMNS)


def land_fare_tickets(tickets: DataFrame) -> DataFrame:
    return project_renamed(tickets, FARE_TICKET_COLUMNS)


def upper_case_columns(df: DataFrame, drop: Iterable[str] = LOAD_COLUMNS) -> DataFrame:
    dropped = set(drop)
    return df.select(*[F.col(c).alias(c.upper()) for c in df.columns if c not in dropped])


def land_segment_traffic(segments: DataFrame,
                         classes: Sequence[str] = C.LANDING_SERVICE_CLASSES) -> DataFrame:
    """Monthly segment traffic of the kept classes with weekly frequency and load factor.

    ``FREQ_WEEKLY`` rounds half to even to 1 decimal and ``LOAD_FACTOR`` to 4,
    as NumPy does; the load factor is not clipped and is NULL for 0 seats.
    """
    out = upper_case_columns(service_classes(segments, classes))
    seats = F.when(F.col("SEATS") != 0, F.col("SEATS"))
    return (out
            .withColumn("FREQ_WEEKLY",
                        round_half_even(F.col("DEPARTURES_PERFORMED") / F.lit(C.WEEKS_PER_MONTH), 1))
            .withColumn("LOAD_FACTOR", round_half_even(safe_ratio("PASSENGERS", seats), 4)))


def land_market_traffic(markets: DataFrame,
                        classes: Sequence[str] = C.LANDING_SERVICE_CLASSES) -> DataFrame:
    return upper_case_columns(service_classes(markets, classes))


def land_fuel_filings(fuel: DataFrame) -> DataFrame:
    """Monthly fuel filings with domestic cost per gallon (NULL for 0 gallons)."""
    out = upper_case_columns(fuel)
    gallons = F.when(F.col("TDOMT_GALLONS") != 0, F.col("TDOMT_GALLONS"))
    return out.withColumn("FUEL_COST_PER_GAL_DOM", safe_ratio("TDOMT_COST", gallons))


def fuel_price_check(fuel: DataFrame, year: str = "year", cost: str = "tdomt_cost",
                     gallons: str = "tdomt_gallons", low: float = 0.5,
                     high: float = 10.0) -> DataFrame:
    """Yearly median cost per gallon, ``suspicious`` unless strictly inside (low, high).

    ``median`` keeps one count per distinct value of the year, merged map-side.
    """
    cpg = safe_ratio(cost, F.when(F.col(gallons) != 0, F.col(gallons)))
    med = (fuel.groupBy(F.col(year).cast("smallint").alias("year"))
           .agg(F.median(cpg).alias("median_cpg")))
    ok = (F.col("median_cpg") > low) & (F.col("median_cpg") < high)
    return med.withColumn("suspicious", ~F.coalesce(ok, F.lit(False)))


def land_income_filings(income: DataFrame) -> DataFrame:
    """Quarterly income filings with operating cost per available seat mile."""
    out = upper_case_columns(income)
    asm = F.when(F.col("AVAIL_SEAT_MILES") != 0, F.col("AVAIL_SEAT_MILES"))
    return out.withColumn("CASM", safe_ratio("OP_EXPENSES", asm))


def carrier_unit_costs(income: DataFrame, fuel: DataFrame) -> DataFrame:
    """Yearly cost per seat mile and fuel cost per gallon per carrier (full outer join)."""
    inc = (income.groupBy(F.col("unique_carrier").alias("carrier"),
                          F.col("year").cast("smallint").alias("year"))
           .agg(F.sum("op_expenses").alias("op_expenses"),
                F.sum("avail_seat_miles").alias("avail_seat_miles")))
    fl = (fuel.groupBy(F.col("unique_carrier").alias("carrier"),
                       F.col("year").cast("smallint").alias("year"))
          .agg(F.sum("tdomt_cost").alias("fuel_cost"), F.sum("tdomt_gallons").alias("fuel_gallons")))
    out = inc.join(fl, ["carrier", "year"], "full")
    return out.select(
        "carrier", "year", "op_expenses", "avail_seat_miles",
        safe_ratio("op_expenses", F.when(F.col("avail_seat_miles") != 0, F.col("avail_seat_miles")))
        .alias("casm"),
        "fuel_cost", "fuel_gallons",
        safe_ratio("fuel_cost", F.when(F.col("fuel_gallons") != 0, F.col("fuel_gallons")))
        .alias("fuel_cpg"))


def integer_columns(df: DataFrame) -> list[str]:
    ints = ("tinyint", "smallint", "int", "bigint")
    return [name for name, t in df.dtypes if t in ints]


# Integer types from narrowest to widest with their ranges.
INTEGER_RANGES = [("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1),
                  ("int", -(2**31), 2**31 - 1), ("bigint", -(2**63), 2**63 - 1)]


def column_widths(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Narrowest integer type holding each integer column, over the whole table in one pass.

    A single aggregation computes every column's min and max (combined
    map-side), then the one-row result is unpivoted into one row per column.
    """
    cols = list(columns) if columns is not None else integer_columns(df)
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("bigint")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("bigint")).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"),
                               F.col(f"{c}__max").alias("max_value")) for c in cols])
    long = wide.select(F.explode(pairs).alias("_r")).select("_r.*")
    narrow = F.lit(None).cast("string")
    for t, lo, hi in reversed(INTEGER_RANGES):
        narrow = F.when((F.col("min_value") >= lo) & (F.col("max_value") <= hi), F.lit(t)).otherwise(narrow)
    return long.withColumn("narrow_type", narrow)


def quarter_of(d: dt.date) -> int:
    return (d.month - 1) // 3 + 1


def published_periods(fare_markets: DataFrame, segments: DataFrame, fuel: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """Candidate periods of each source with whether they are published as of ``as_of``.

    Ticket samples: a quarter is published when it ends before the quarter
    holding ``as_of``. Segment traffic: whole years up to ``as_of``'s year
    once March is over, else up to the year before. Fuel filings: years up to
    the year before. ``as_of`` is an argument, never the clock.
    """
    cur_q = as_of.year * 4 + quarter_of(as_of) - 1
    seg_last = as_of.year if as_of.month > 3 else as_of.year - 1
    fuel_last = as_of.year - 1
    fares = (fare_markets.select(F.col("year").cast("int").alias("year"),
                                 F.col("quarter").cast("int").alias("quarter")).distinct()
             .select(F.lit("fare_markets").alias("source"), "year", "quarter",
                     ((F.col("year") * 4 + F.col("quarter") - 1) < cur_q).alias("published")))
    seg = (segments.select(F.col("year").cast("int").alias("year")).distinct()
           .select(F.lit("segment_traffic").alias("source"), "year",
                   F.lit(None).cast("int").alias("quarter"),
                   (F.col("year") <= seg_last).alias("published")))
    fl = (fuel.select(F.col("year").cast("int").alias("year")).distinct()
          .select(F.lit("fuel_filings").alias("source"), "year",
                  F.lit(None).cast("int").alias("quarter"),
                  (F.col("year") <= fuel_last).alias("published")))
    return fares.unionByName(seg).unionByName(fl)


def periods_frame(spark: SparkSession, periods: Iterable[tuple[int, int]],
                  names: tuple[str, str] = ("Year", "Quarter")) -> DataFrame:
    """A small table of (year, quarter) periods, such as those already written."""
    rows = sorted({(int(y), int(q)) for y, q in periods})
    return spark.createDataFrame(rows, f"{names[0]} smallint, {names[1]} tinyint")


def unwritten_periods(landed: DataFrame, written: DataFrame,
                      keys: Sequence[str] = ("Year", "Quarter")) -> DataFrame:
    """Rows of periods that have no output yet.

    ``written`` holds one row per period already written, so it is small by
    construction (one row per quarter) and broadcast.
    """
    return landed.join(F.broadcast(written.select(*keys).distinct()), list(keys), "left_anti")


def narrow_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast each number column to the narrowest type that holds all its values unchanged.

    Integers get the narrowest integer type, doubles become floats where every
    value survives it. The whole table decides, in one aggregation per kind; only
    one row per column comes back to the driver.
    """
    wanted = df.columns if columns is None else list(columns)
    whole = [c for c in integer_columns(df) if c in wanted]
    types = {r["column_name"]: r["narrow_type"] for r in column_widths(df, whole).collect()} if whole else {}
    doubles = [name for name, t in df.dtypes if t == "double" and name in wanted]
    if doubles:
        fits = df.agg(*[F.min(F.col(c).cast("float").cast("double") == F.col(c)).alias(c) for c in doubles]).first()
        types |= {c: "float" for c in doubles if fits[c]}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if types.get(c) else F.col(c) for c in df.columns])
