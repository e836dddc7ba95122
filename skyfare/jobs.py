"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The folder holds the raw tables as ``<name>.parquet``. Every job reads only the
columns it needs, so Catalyst prunes the scans; none collects data to the
driver. Jobs that must write (landing, streaming) take their output folders
as arguments or use the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyfare import constants as C
from skyfare.operators.quantiles import weighted_lower_median
from skyfare.plans import (competition, demand, filings, landing, markets, merger, network, panel, quality, store, supporting,
                           trips)
from skyfare.plans import products as fare_product_plans
from skyfare.session import scratch_path
from skyfare.sources import files, text
from skyfare.sources.tables import read_table


# ---- inputs -------------------------------------------------------------------------------

def fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_markets")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_product_plans.fare_products(fares(spark, data_dir))


def keyed(spark: SparkSession, data_dir: str, extra_keys=()) -> DataFrame:
    return panel.keyed_fares(fares(spark, data_dir), extra_keys)


def capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.route_capacity(read_table(spark, data_dir, "segment_traffic"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_lines")


def energy(spark: SparkSession, data_dir: str, start_year=2010, end_year=2023) -> DataFrame:
    return supporting.energy_prices(lines(spark, data_dir), start_year, end_year)


def fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    weekly = supporting.jet_fuel(energy(spark, data_dir, None, None))
    return panel.quarterly_fuel(weekly, "DATE", "FUEL_PRICE_PER_GAL")


def cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    ln = lines(spark, data_dir)
    supporting.require_cpi_source(ln)
    return supporting.cpi_table(ln)


# ---- panel --------------------------------------------------------------------------------

def fare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products(spark, data_dir)


def weighted_median_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    k = keyed(spark, data_dir)
    return weighted_lower_median(k, ["year", "quarter", "market_id", "op_carrier", "n_connections"],
                                 "fare", "passengers", out="wtd_median_fare")


def route_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity(spark, data_dir)


def quarterly_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel(spark, data_dir)


def full_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    # Products are empty exactly when no fare record passes the cleaning rule; probing the
    # filtered scan for one row stops at the first match instead of aggregating everything.
    panel.require_rows(keyed(spark, data_dir), "fare products")
    return panel.analysis_panel(products(spark, data_dir), capacity(spark, data_dir), fuel(spark, data_dir))


def analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_panel(spark, data_dir)


def analysis_panel_with_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    extra = ("origin", "dest")
    panel.require_rows(keyed(spark, data_dir), "fare products")
    prods = fare_product_plans.fare_products(fares(spark, data_dir), extra)
    return panel.analysis_panel(prods, capacity(spark, data_dir), fuel(spark, data_dir),
                                hubs=panel.hub_table(spark), extra_keys=extra)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.panel_summary(full_panel(spark, data_dir))


def flagship_product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel.carrier_overlap_flag(products(spark, data_dir))
    p = markets.with_market_shares(p)
    return p.select("year", "quarter", "market_id", "op_carrier", "n_connections", "passengers",
                    "wtd_median_fare", "share_inside", "ua_aa_overlap")


# ---- market structure ---------------------------------------------------------------------

def market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_shares(products(spark, data_dir))


def competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.competitor_counts(products(spark, data_dir))


def carrier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.carrier_overlap(products(spark, data_dir))


def distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.distinct_markets(products(spark, data_dir))


def restrict_markets(spark: SparkSession, data_dir: str, markets_list=None, top_n: int = 5) -> DataFrame:
    """Products of a list of markets; without a list, the ``top_n`` busiest markets overall."""
    if markets_list is None:
        top = markets.top_markets_by_passengers(products(spark, data_dir), top_n)
        markets_list = [r["market_id"] for r in top.collect()]
    return fare_product_plans.fare_products(markets.restrict_fares(fares(spark, data_dir), markets_list))


def market_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_hhi(products(spark, data_dir))


def merger_overlap_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.merger_overlap_screen(products(spark, data_dir))


def market_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_entry_exit(keyed(spark, data_dir))


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.top_markets(products(spark, data_dir), 20)


def connecting_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.connecting_share(products(spark, data_dir))


def codeshare_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.codeshare_share(keyed(spark, data_dir))


def carrier_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.carrier_quarter_revenue(keyed(spark, data_dir))


def hub_airport_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.hub_airport_shares(keyed(spark, data_dir, ("origin",)), panel.hub_table(spark))


def capacity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.capacity_coverage(products(spark, data_dir), capacity(spark, data_dir))


def carrier_fuel_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.carrier_fuel_instrument(products(spark, data_dir),
                                           read_table(spark, data_dir, "fuel_filings"))


def real_fare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.real_fare_products(products(spark, data_dir), cpi(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.approx_fare_quantiles(keyed(spark, data_dir))


def approx_distinct_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.approx_distinct_itineraries(
        read_table(spark, data_dir, "fare_markets", ["operating_carrier", "year", "itin_id"]))


def capacity_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.capacity_yoy(capacity(spark, data_dir))


def carrier_traffic_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.carrier_traffic_quarterly(read_table(spark, data_dir, "segment_traffic"))


# ---- landing ------------------------------------------------------------------------------

def land_fare_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_fare_markets(fares(spark, data_dir))


def land_fare_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_fare_coupons(read_table(spark, data_dir, "fare_coupons"))


def land_fare_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_fare_tickets(read_table(spark, data_dir, "fare_tickets"))


def land_segment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_segment_traffic(read_table(spark, data_dir, "segment_traffic"))


def land_market_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_market_traffic(read_table(spark, data_dir, "market_traffic"))


def land_fuel_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_fuel_filings(read_table(spark, data_dir, "fuel_filings"))


def fuel_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.fuel_price_check(read_table(spark, data_dir, "fuel_filings"))


def land_income_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.land_income_filings(read_table(spark, data_dir, "income_filings"))


def carrier_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.carrier_unit_costs(read_table(spark, data_dir, "income_filings"),
                                      read_table(spark, data_dir, "fuel_filings"))


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.column_widths(fares(spark, data_dir))


def published_periods(spark: SparkSession, data_dir: str,
                      as_of: dt.date = dt.date(2023, 2, 15)) -> DataFrame:
    return landing.published_periods(
        read_table(spark, data_dir, "fare_markets", ["year", "quarter"]),
        read_table(spark, data_dir, "segment_traffic", ["year"]),
        read_table(spark, data_dir, "fuel_filings", ["year"]), as_of)


def incremental_period_load(spark: SparkSession, data_dir: str, written=None, force: bool = False) -> DataFrame:
    """Landed market records of the periods not yet written (default: 2018 is written); all of them with ``force``."""
    written = [(2018, q) for q in range(1, 5)] if written is None else written
    landed = landing.land_fare_markets(fares(spark, data_dir))
    return landed if force else landing.unwritten_periods(landed, landing.periods_frame(spark, written))


def land_msa_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporting.msa_population(read_table(spark, data_dir, "metro_population"))


def metro_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporting.metro_population(read_table(spark, data_dir, "metro_population"))


def land_energy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy(spark, data_dir)


def land_jet_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporting.jet_fuel(energy(spark, data_dir))


def land_cpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return cpi(spark, data_dir)


def scan_dated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.scan_dated_series(lines(spark, data_dir))


def scan_period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = text.files_matching(lines(spark, data_dir), C.CPI_FLAT_FILE)
    return text.scan_period_series(flat).drop("file_name")


def airport_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporting.airport_table(read_table(spark, data_dir, "airports"))


def carrier_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporting.carrier_costs(read_table(spark, data_dir, "aircraft_costs"))


# ---- quality ------------------------------------------------------------------------------

def validate_fare_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    v = quality.validate_fare_markets(fares(spark, data_dir))
    return v.select("mkt_id", "itin_id", "year", "quarter", "reason")


def dedupe_fare_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_rows(fares(spark, data_dir))


def merge_segment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_per_grain(read_table(spark, data_dir, "segment_traffic"))


def itinerary_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.itinerary_consistency(read_table(spark, data_dir, "fare_coupons"),
                                         fares(spark, data_dir),
                                         read_table(spark, data_dir, "fare_tickets"))




# ---- raw files ----------------------------------------------------------------------------

def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_manifest(raw_files(spark, data_dir))


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.validate_payloads(raw_files(spark, data_dir))


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_files(spark, data_dir)
    return files.changed_files(raw, "sha256").unionByName(files.changed_files(raw, "size"))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.archive_members(raw_files(spark, data_dir))


def archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.archive_headers(files.describe_archives(raw_files(spark, data_dir)))


def land_aircraft_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.land_aircraft_lookup(files.accepted_payloads(raw_files(spark, data_dir)))


def code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_files", ["path", "content"])


def land_delineation(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.land_delineation(filings.delineation_workbooks(code_files(spark, data_dir)))


def land_code_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.land_code_lookups(code_files(spark, data_dir))


def land_segment_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "segment_archives")
    return filings.land_segment_archives(filings.segment_archive_table(raw))


def land_financial_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.land_financial_archives(filings.financial_archive_table(raw_files(spark, data_dir)))


def refresh_fare_products(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take all fetched fare archives into the products kept at ``store_dir`` (default: a new store)."""
    return store.refresh_fare_products(read_table(spark, data_dir, "fare_archives"),
                                       store_dir or scratch_path(spark, "fare-store"))


# ---- route network ------------------------------------------------------------------------

def airport_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_network_components(read_table(spark, data_dir, "segment_traffic"))


def airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.airport_centrality(read_table(spark, data_dir, "segment_traffic"))


def traffic_code_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return supporting.traffic_code_lookups(read_table(spark, data_dir, "segment_traffic"),
                                           read_table(spark, data_dir, "market_traffic"),
                                           fares(spark, data_dir))


# ---- demand -------------------------------------------------------------------------------

def demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_rows(full_panel(spark, data_dir), fare_instruments(spark, data_dir), market_sizes(spark, data_dir))


def logit_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.logit_demand_fit(demand_rows(spark, data_dir))


def random_coefficient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.random_coefficient_demand(demand_rows(spark, data_dir))


def fare_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.fare_dispersion(keyed(spark, data_dir))


def airport_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.airport_concentration(keyed(spark, data_dir, ("origin",)))


def market_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.market_fare_trend(keyed(spark, data_dir))


# ---- merger studies -----------------------------------------------------------------------

def market_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.market_sizes(products(spark, data_dir), land_msa_population(spark, data_dir),
                                    read_table(spark, data_dir, "market_areas"))


def fare_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.fare_instruments(products(spark, data_dir))


def carrier_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.carrier_network_overlap(products(spark, data_dir))


def potential_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.potential_competition(products(spark, data_dir))


def merger_price_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    return merger.merger_price_simulation(products(spark, data_dir), market_sizes(spark, data_dir))


def merger_welfare(spark: SparkSession, data_dir: str) -> DataFrame:
    return merger.merger_welfare(merger_price_simulation(spark, data_dir), market_sizes(spark, data_dir))


# ---- trips and routes ---------------------------------------------------------------------

def coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fare_coupons")


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_traffic")


def aircraft_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aircraft_costs")


def connecting_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.connecting_routes(coupons(spark, data_dir))


def sample_traffic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.sample_traffic_check(coupons(spark, data_dir), segments(spark, data_dir))


def route_operating_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.route_operating_costs(segments(spark, data_dir), aircraft_costs(spark, data_dir))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_records(fares(spark, data_dir), coupons(spark, data_dir), read_table(spark, data_dir, "fare_tickets"))


def route_profits(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.route_profits(fares(spark, data_dir), coupons(spark, data_dir), segments(spark, data_dir),
                               aircraft_costs(spark, data_dir))
