"""Supporting tables: energy prices, CPI, metro population, airports and carrier costs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import first_year_in, parse_integer, parse_number, safe_ratio
from skyfare.operators.reshape import unpivot_columns
from skyfare.sources.text import files_matching, monthly_periods, scan_dated_series, scan_period_series


def _dated_prices(lines: DataFrame, fragment: str, series_id: str) -> DataFrame:
    parsed = scan_dated_series(files_matching(lines, fragment))
    return (parsed.where(F.col("date").isNotNull())
            .select(F.col("date").alias("DATE"), F.col("value").alias("VALUE"),
                    F.lit(series_id).alias("SERIES_ID"),
                    F.year("date").alias("YEAR"), F.month("date").alias("MONTH"),
                    F.quarter("date").alias("QUARTER")))


def energy_prices(lines: DataFrame, start_year: int | None = 2010, end_year: int | None = 2023,
                  series: dict[str, str] | None = None) -> DataFrame:
    """Long daily and weekly price table from the dated text files.

    The series of a row comes from its file. Lines whose date is not a real
    calendar date give no row; a non-numeric value gives a NULL ``VALUE`` and
    the row stays. ``start_year`` and ``end_year`` bound ``YEAR`` inclusively.
    """
    series = C.ENERGY_SERIES if series is None else series
    out = reduce(DataFrame.unionByName,
                 [_dated_prices(lines, frag, sid) for frag, sid in series.items()])
    if start_year is not None:
        out = out.where(F.col("YEAR") >= start_year)
    if end_year is not None:
        out = out.where(F.col("YEAR") <= end_year)
    return out


def jet_fuel(prices: DataFrame) -> DataFrame:
    """Weekly jet fuel prices out of the long energy table; NULL prices are kept."""
    return (prices.where(F.col("SERIES_ID") == C.JET_FUEL_SERIES)
            .select("DATE", F.col("VALUE").alias("FUEL_PRICE_PER_GAL"), "YEAR", "MONTH", "QUARTER"))


def cpi_table(lines: DataFrame, start_year: int = 2010, end_year: int = 2023) -> DataFrame:
    """Monthly CPI: the dated all-items series joined with three series of the flat file.

    Either source may be absent; the four value columns always exist. Several
    values for one series and month are averaged. Fails only when both
    sources are missing.
    """
    dated = scan_dated_series(files_matching(lines, C.CPI_DATED_FILE))
    fred = (dated.where(F.col("date").isNotNull() & F.col("value").isNotNull())
            .groupBy(F.year("date").alias("YEAR"), F.month("date").alias("MONTH"))
            .agg(F.avg("value").alias("CPI_ALL_ITEMS_FRED"))
            .where(F.col("YEAR").between(start_year, end_year)))
    flat = monthly_periods(scan_period_series(files_matching(lines, C.CPI_FLAT_FILE)))
    ids = list(C.CPI_FLAT_SERIES)
    pivoted = (flat.where(F.col("series_id").isin(ids) & F.col("year").between(start_year, end_year))
               .groupBy(F.col("year").alias("YEAR"), F.col("month").alias("MONTH"))
               .pivot("series_id", ids).avg("value"))
    for sid, name in C.CPI_FLAT_SERIES.items():
        pivoted = pivoted.withColumnRenamed(sid, name)
    out = fred.join(pivoted, on=["YEAR", "MONTH"], how="full")
    return out.select(F.col("YEAR").cast("int"), F.col("MONTH").cast("int"), "CPI_ALL_ITEMS_FRED",
                      *[F.col(n).cast("double").alias(n) for n in C.CPI_FLAT_SERIES.values()])


def require_cpi_source(lines: DataFrame) -> None:
    """Raise when neither CPI source file is present (a cheap probe on file names)."""
    have = lines.where(F.col("file_name").contains(C.CPI_DATED_FILE)
                       | F.col("file_name").contains(C.CPI_FLAT_FILE)).limit(1).count()
    if have == 0:
        raise ValueError("no CPI source: neither the dated nor the flat file is present")


def population_long(wide: DataFrame) -> DataFrame:
    """Wide census rows -> one row per ``popestimateYYYY`` column, text kept as text."""
    year_cols = [c for c in wide.columns if c.lower().startswith("popestimate")]
    ids = [c for c in wide.columns if c not in year_cols]
    long = unpivot_columns(wide, ids, year_cols, "_label", "_pop_text")
    return long.withColumn("_year", first_year_in("_label"))


def msa_population(wide: DataFrame, start_year: int = 2010, end_year: int = 2023) -> DataFrame:
    """Yearly population per metro and micro area, each year from the right release.

    Years before 2020 come from the 2019 release; later years from the newest
    release not above ``end_year``. A year column a release lacks (NULL in all
    of its rows) gives no rows; blank or non-numeric counts stay as NULL.
    """
    areas = wide.where(F.col("lsad").isin(list(C.LANDING_AREA_LEVELS)))
    long = population_long(areas.select("cbsa", "name", "vintage",
                                        *[c for c in wide.columns
                                          if c.lower().startswith("popestimate")]))
    # The newest release as a scalar subquery: one value, computed once by Spark.
    newest = wide.where(F.col("vintage") <= end_year).agg(F.max("vintage")).scalar()
    long = long.withColumn("_newest", newest)
    chosen = long.where(
        ((F.col("_year") < C.POPULATION_SPLIT_YEAR) & (F.col("vintage") == C.PRE_CENSUS_VINTAGE))
        | ((F.col("_year") >= C.POPULATION_SPLIT_YEAR) & (F.col("vintage") == F.col("_newest"))))
    chosen = chosen.where(F.col("_year").between(start_year, end_year))
    # A release has a year's counts if any of its rows does, whatever its level; one row per release and year.
    present = (population_long(wide.select("vintage", *[c for c in wide.columns if c.lower().startswith("popestimate")]))
               .where(F.col("_pop_text").isNotNull()).select("vintage", "_year").distinct())
    chosen = chosen.join(F.broadcast(present), on=["vintage", "_year"], how="left_semi")
    return chosen.select(F.col("cbsa").alias("CBSA_CODE"), F.col("name").alias("CBSA_NAME"),
                         F.col("_year").cast("int").alias("YEAR"),
                         parse_integer("_pop_text").alias("POPULATION"))


def metro_population(wide: DataFrame) -> DataFrame:
    """The panel's yearly metro-area population from the newest release; missing counts drop."""
    newest = wide.agg(F.max("vintage")).scalar()
    rows = wide.where((F.col("vintage") == newest) & F.col("lsad").isin(list(C.PANEL_AREA_LEVELS)))
    long = population_long(rows.select("cbsa", "name", *[c for c in wide.columns
                                                         if c.lower().startswith("popestimate")]))
    return (long.select(F.col("cbsa").try_cast("int").alias("CBSA"), F.col("name").alias("NAME"),
                        parse_number("_pop_text").alias("population"),
                        F.col("_year").cast("smallint").alias("year"))
            .where(F.col("population").isNotNull()))


def airport_table(airports: DataFrame) -> DataFrame:
    """US large and medium airports with an IATA code and coordinates."""
    kept = (airports.where(F.col("type").isin(list(C.PANEL_AIRPORT_TYPES))
                           & (F.col("iso_country") == "US"))
            .dropna(subset=["iata_code", "latitude_deg", "longitude_deg"]))
    return kept.select(F.col("ident").alias("icao"), F.col("name").alias("airport_name"),
                       F.col("latitude_deg").alias("lat"), F.col("longitude_deg").alias("lon"),
                       F.col("municipality").alias("city"), F.col("iata_code").alias("iata"))


# Renames of the aircraft operating-cost columns.
COST_RENAMES = {
    "unique_carrier": "carrier",
    "flying_ops": "cost_flying_ops",
    "maintenance": "cost_maintenance",
    "total_direct": "cost_direct",
    "indirect_costs": "cost_indirect",
    "total_cost": "cost_total",
    "fuel_qty": "fuel_qty_gallons",
    "trans_related": "cost_transport",
}


def carrier_costs(costs: DataFrame) -> DataFrame:
    """Cost rows per carrier, aircraft type and quarter with per-seat-mile ratios."""
    renamed = costs.select(*[F.col(c).alias(COST_RENAMES.get(c, c)) for c in costs.columns])
    asm = F.when(F.col("asm") != 0, F.col("asm"))
    return (renamed
            .withColumn("fuel_cost_per_asm", safe_ratio("fuel_cost", asm))
            .withColumn("cost_per_asm", safe_ratio("cost_total", asm))
            .withColumn("fuel_gal_per_asm", safe_ratio("fuel_qty_gallons", asm)))


def _most_common(pairs: DataFrame) -> DataFrame:
    """Per (lookup, code): the description seen on most rows, ties to the smaller text."""
    counted = pairs.groupBy("lookup", "code", "description").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("description").alias("_d")))
    return counted.groupBy("lookup", "code").agg(best["_d"].alias("description"),
                                                 F.sum("_n").alias("n_rows"))


def traffic_code_lookups(segments: DataFrame, market_traffic: DataFrame, fares: DataFrame) -> DataFrame:
    """Airport, city-market, carrier and state code lookups as one long table.

    Built from the codes and names the traffic and fare tables carry:
    ``airport`` maps airport ids to codes, ``city_market`` city-market ids to
    city names, ``carrier`` carrier codes to names and ``state_fips`` state
    abbreviations to FIPS codes. A code seen with several descriptions keeps
    the most frequent one. All aggregation is map-side combined; no table is
    collected.
    """
    def pairs(df: DataFrame, lookup: str, code: str, desc: str) -> DataFrame:
        return (df.select(F.lit(lookup).alias("lookup"), F.col(code).cast("string").alias("code"),
                          F.col(desc).cast("string").alias("description"))
                .where(F.col("code").isNotNull() & F.col("description").isNotNull()))

    parts = []
    for side in ("origin", "dest"):
        for t in (segments, market_traffic):
            parts += [pairs(t, "airport", f"{side}_airport_id", side),
                      pairs(t, "city_market", f"{side}_city_market_id", f"{side}_city_name")]
        parts += [pairs(fares, "airport", f"{side}_airport_id", side),
                  pairs(fares, "state_fips", f"{side}_state_abr", f"{side}_state_fips")]
    for t in (segments, market_traffic):
        parts.append(pairs(t, "carrier", "unique_carrier", "unique_carrier_name"))
    return _most_common(reduce(DataFrame.unionByName, parts))
