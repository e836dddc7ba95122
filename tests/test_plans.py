"""Physical plans: scans are pruned and filtered, no Python in SQL jobs, bounded broadcasts."""

from skyfare import jobs


def plan_text(df) -> str:
    """The formatted plan that ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_products_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(jobs.fare_products(spark, sf001))
    assert "PushedFilters: [" in text and "EqualTo(roundtrip,1)" in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("itin_id" not in s and "loaded_at" not in s for s in schemas)


def test_no_python_in_panel(spark, sf001):
    text = plan_text(jobs.analysis_panel(spark, sf001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in text


def test_fuel_is_broadcast_in_panel(spark, sf001):
    text = plan_text(jobs.analysis_panel(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_top_markets_limits_before_shuffle(spark, sf001):
    text = plan_text(jobs.top_markets(spark, sf001))
    assert "WindowGroupLimit" in text


BATCH_JOBS = ["fare_products", "analysis_panel", "analysis_panel_with_hubs", "panel_summary", "flagship_product_shares",
              "market_shares", "competitor_counts", "carrier_overlap", "market_hhi", "merger_overlap_screen",
              "market_entry_exit", "top_markets", "connecting_share", "codeshare_share", "carrier_quarter_revenue",
              "hub_airport_shares", "capacity_coverage", "carrier_fuel_instrument", "real_fare_products",
              "approx_fare_quantiles", "capacity_yoy", "land_msa_population", "metro_population", "land_cpi",
              "published_periods", "incremental_period_load", "itinerary_consistency", "carrier_unit_costs",
              "column_widths", "fare_dispersion", "airport_concentration", "land_code_lookups", "changed_files"]


def test_no_cross_products(spark, sf001):
    for name in BATCH_JOBS:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_periods_reach_the_scan(spark, sf001):
    from skyfare.sources.tables import read_table
    some = read_table(spark, sf001, "fare_markets", ["year", "quarter"], periods=[2018, (2022, 1), (2022, 3)])
    assert {tuple(r) for r in some.distinct().collect()} == {*((2018, q) for q in range(1, 5)), (2022, 1), (2022, 3)}
    plan = some._jdf.queryExecution().toString()
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [Or" in plan


def test_columns_narrow_without_loss(spark):
    from skyfare.plans.landing import narrow_columns, project_renamed
    df = spark.createDataFrame([(1, 300, 0.5, 0.1, "a"), (None, 2, float("nan"), None, "b")], "a bigint, b int, c double, d double, e string")
    narrow = narrow_columns(df)
    assert [t for _, t in narrow.dtypes] == ["tinyint", "smallint", "float", "double", "string"]
    assert str(narrow.collect()[0]) == str(df.collect()[0])
    landed = project_renamed(df, [("A", "c", "int"), ("Z", "z", "double"), ("B", "b", "bigint")])
    assert [tuple(r) for r in landed.collect()] == [(None, None, 300), (None, None, 2)]
