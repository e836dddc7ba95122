"""Every job runs on the small odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from skyfare import jobs

JOBS = ["fare_products", "analysis_panel", "analysis_panel_with_hubs", "panel_summary", "market_hhi",
        "market_entry_exit", "top_markets", "route_capacity", "land_fare_markets", "land_segment_traffic",
        "land_msa_population", "metro_population", "land_cpi", "land_energy_prices", "validate_fare_markets",
        "dedupe_fare_markets", "merge_segment_revisions", "itinerary_consistency", "carrier_unit_costs",
        "column_widths", "file_manifest", "archive_members", "archive_headers", "hub_airport_shares",
        "real_fare_products", "carrier_fuel_instrument", "capacity_yoy", "fuel_price_check"]


@pytest.mark.parametrize("name", JOBS)
def test_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.count() >= 0


def test_dedupe_removes_only_exact_copies(spark, odd_dir):
    fares = jobs.fares(spark, odd_dir)
    assert jobs.dedupe_fare_markets(spark, odd_dir).count() == fares.distinct().count()


def test_validation_partitions_rows(spark, odd_dir):
    v = jobs.validate_fare_markets(spark, odd_dir)
    assert v.count() == jobs.fares(spark, odd_dir).count()
    kept = v.where("reason IS NULL").count()
    assert kept == jobs.keyed(spark, odd_dir).count()
