"""Runnable landing and panel outputs: each job's result written where and how it is kept.

``land_all`` lands every raw table into typed period tables, ``land_archives``
and ``land_codes`` do so straight from fetched files. They skip periods that
already have output unless ``force`` is set, and replace forced periods whole,
so a repeated run writes nothing and a stopped run leaves no half-written
period. ``build_panel_store`` keeps the panel's tables in step with their input.

Each function returns a small report DataFrame (one row per output and
period written) that callers may show or store.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import jobs
from skyfare.operators.cleaning import clean_fares
from skyfare.plans import filings, landing, panel, quality, supporting
from skyfare.plans.products import fare_products
from skyfare.plans.storage import write_periods, write_table
from skyfare.plans.store import PERIOD, follow_periods, read_stored, store_whole
from skyfare.session import scratch_path
from skyfare.sources import archives, files
from skyfare.sources.tables import read_table

log = logging.getLogger(__name__)


def _report(spark: SparkSession, periods: list[tuple], output: str) -> DataFrame:
    rows = [(output, int(p[0]) if p[0] is not None else None,
             int(p[1]) if len(p) > 1 and p[1] is not None else None) for p in periods]
    return spark.createDataFrame(rows, "output string, year int, quarter int")


def quarantine_payloads(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write rejected payloads (with their reason) aside; return the accepted payloads."""
    raw = read_table(spark, data_dir, "raw_files")
    checked = files.validate_payloads(raw)
    rejected = raw.join(checked.where("NOT ok").select("path", "reason"), "path")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/payloads")
    files.file_manifest(raw).write.mode("overwrite").option("compression", "zstd").parquet(
        f"{out_dir}/manifest")
    return raw.join(checked.where("ok").select("path"), "path", "left_semi")


def land_all(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False) -> DataFrame:
    """Land every raw fact table into period-partitioned Parquet under ``out_dir``."""
    parts = []
    period = ["Year", "Quarter"]
    for name, df in (("fare_markets", jobs.land_fare_markets(spark, data_dir)),
                     ("fare_coupons", jobs.land_fare_coupons(spark, data_dir)),
                     ("fare_tickets", jobs.land_fare_tickets(spark, data_dir))):
        w = write_periods(df, f"{out_dir}/{name}", period, force, compression="snappy")
        parts.append(_report(spark, w, name))
    for name, df in (("segment_traffic", jobs.land_segment_traffic(spark, data_dir)),
                     ("market_traffic", jobs.land_market_traffic(spark, data_dir)),
                     ("fuel_filings", jobs.land_fuel_filings(spark, data_dir)),
                     ("income_filings", jobs.land_income_filings(spark, data_dir))):
        w = write_periods(df, f"{out_dir}/{name}", ["YEAR"], force, compression="snappy")
        parts.append(_report(spark, w, name))
    for name, df in (("msa_population", jobs.land_msa_population(spark, data_dir)),
                     ("energy_prices", jobs.land_energy_prices(spark, data_dir)),
                     ("jet_fuel", jobs.land_jet_fuel(spark, data_dir)),
                     ("cpi", jobs.land_cpi(spark, data_dir))):
        write_table(df, f"{out_dir}/{name}", force)
    prices = jobs.fuel_price_check(spark, data_dir)
    store_whole(prices, f"{out_dir}/fuel_price_check")
    for row in prices.collect():  # one row per year
        log.log(logging.WARNING if row["suspicious"] else logging.INFO, "fuel filings %s: median cost per gallon %s", row["year"],
                row["median_cpg"])
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def validate_and_split(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write kept fare records and quarantined ones with their reason; return counts per reason."""
    validated = quality.validate_fare_markets(jobs.fares(spark, data_dir))
    validated.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(
        f"{out_dir}/fare_markets_kept")
    validated.where("reason IS NOT NULL").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine/fare_markets")
    return quality.rejection_counts(spark.read.parquet(f"{out_dir}/quarantine/fare_markets")
                                    .unionByName(spark.read.parquet(f"{out_dir}/fare_markets_kept")
                                                 .withColumn("reason", F.lit(None).cast("string"))))


def store_cleaned(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Store fare records without repeats, segments with their latest submission only, and the panel by airport."""
    store_whole(jobs.dedupe_fare_markets(spark, data_dir), f"{out_dir}/fare_markets_distinct", PERIOD)
    store_whole(jobs.merge_segment_revisions(spark, data_dir), f"{out_dir}/segment_traffic_latest", ["year", "month"])
    store_whole(jobs.analysis_panel_with_hubs(spark, data_dir), f"{out_dir}/analysis_panel_with_hubs", PERIOD)


def land_archives(spark: SparkSession, data_dir: str, out_dir: str, force: bool = False) -> DataFrame:
    """Land segment traffic and financial filings straight from their fetched archives.

    Traffic is one table by year, filings one table per schedule by year. What
    could not be used lies beside them: ``unusable`` archives with the reason, and
    ``misfits``, values that do not fit their column's type.
    """
    parts = []
    traffic = filings.segment_archive_table(read_table(spark, data_dir, "segment_archives"))
    written = write_periods(filings.land_segment_archives(traffic), f"{out_dir}/segment_archives", ["YEAR"], force)
    parts.append(_report(spark, written, "segment_archives"))
    finances = filings.financial_archive_table(jobs.raw_files(spark, data_dir))
    landed = filings.land_financial_archives(finances)
    for schedule in filings.SCHEDULE_AMOUNTS:
        table = landed.where(F.col("SCHEDULE") == schedule).select(*filings.schedule_columns(schedule))
        written = write_periods(table, f"{out_dir}/financial_{schedule}", ["YEAR"], force)
        parts.append(_report(spark, written, f"financial_{schedule}"))
    for name, table, fields in (("segment_archives", traffic, filings.SEGMENT_FIELDS), ("financial", finances, filings.FINANCIAL_FIELDS)):
        store_whole(archives.unusable_archives(table), f"{out_dir}/unusable/{name}")
        store_whole(archives.misfits(table, fields), f"{out_dir}/misfits/{name}")
    prices = landing.fuel_price_check(landed.where("SCHEDULE = 'p12'"), "YEAR", "TDOMT_COST", "TDOMT_GALLONS")
    store_whole(prices, f"{out_dir}/fuel_price_check")
    return reduce(DataFrame.unionByName, parts)


def land_codes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every code lookup as a table with its own columns, and the area delineation; returns the workbooks' problems."""
    payloads = jobs.code_files(spark, data_dir)
    cells = filings.land_code_lookups(payloads)
    store_whole(cells, f"{out_dir}/lookup_cells")
    cells = spark.read.parquet(f"{out_dir}/lookup_cells")
    named = cells.groupBy("lookup").agg(F.array_sort(F.collect_set("column_name")).alias("columns"))
    for row in named.collect():  # one row per lookup file
        store_whole(filings.lookup_table(cells, row["lookup"], row["columns"]), f"{out_dir}/lookups/{row['lookup']}")
    workbooks = filings.delineation_workbooks(payloads)
    store_whole(filings.land_delineation(workbooks), f"{out_dir}/delineation")
    return workbooks.where("problem is not null").select("path", "problem")


def build_panel_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store all tables of the panel job under ``out_dir`` (default: a new store), and report what each holds.

    Products, capacity and aircraft costs follow their input period by period:
    changed periods are rebuilt, vanished ones emptied and others not written.
    The panel depends on all periods and is rebuilt whenever one of its tables
    may have changed. A run over unchanged input ends with the same tables.
    """
    out_dir = out_dir or scratch_path(spark, "panel-store")
    fares = jobs.fares(spark, data_dir).select(*panel.FARE_COLUMNS)
    rows = panel.require_rows(clean_fares(fares), "fare products")
    path = lambda name: f"{out_dir}/{name}"
    follow_periods(rows, fare_products, path("fare_products"))
    segments = read_table(spark, data_dir, "segment_traffic").where("year is not null and quarter is not null").select(
        *PERIOD, "unique_carrier", "origin_city_market_id", "dest_city_market_id", "class", "seats", "passengers",
        "departures_performed", "departures_scheduled", "distance", "air_time")
    follow_periods(segments, panel.route_capacity, path("route_capacity"))
    follow_periods(read_table(spark, data_dir, "aircraft_costs"), supporting.carrier_costs, path("carrier_costs"))
    whole = {"quarterly_fuel": jobs.fuel(spark, data_dir), "airport_table": jobs.airport_table(spark, data_dir),
             "metro_population": jobs.metro_population(spark, data_dir), "carrier_hubs": panel.hub_table(spark)}
    for name, table in whole.items():
        store_whole(table, path(name))
    stored = lambda name, like: read_stored(spark, path(name), like)
    full = panel.analysis_panel(stored("fare_products", fare_products(rows)), stored("route_capacity", panel.route_capacity(segments)),
                                spark.read.parquet(path("quarterly_fuel")))
    store_whole(full, path("analysis_panel"), PERIOD)

    def held(name: str, periods: list[str]) -> DataFrame:
        n = F.countDistinct(*periods) if periods else F.lit(None).cast("bigint")
        return spark.read.parquet(path(name)).agg(F.count(F.lit(1)).alias("n_rows"), n.alias("n_periods")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_periods")

    periods = {"fare_products": PERIOD, "route_capacity": PERIOD, "carrier_costs": PERIOD, "quarterly_fuel": PERIOD,
               "airport_table": [], "metro_population": ["year"], "analysis_panel": PERIOD, "carrier_hubs": []}
    return reduce(DataFrame.unionByName, [held(*item) for item in periods.items()])
