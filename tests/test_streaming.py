"""Streaming jobs: final state equals the batch result, restarts add nothing twice."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from skyfare.plans.products import fare_products
from skyfare.plans import panel, quality
from skyfare.streaming import jobs as stream_jobs


def _arrive(df, staging, folder):
    """Write ``df`` aside, then place its files in the watched folder (as an upload would)."""
    df.write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for p in os.listdir(staging):
        if p.endswith(".parquet"):
            shutil.copy(os.path.join(staging, p), os.path.join(folder, f"{os.path.basename(staging)}-{p}"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_fare_products_stream_equals_batch(spark, sf001, tmp_path):
    fares = spark.read.parquet(f"{sf001}/fare_markets.parquet")
    src = str(tmp_path / "in")
    fares.repartitionByRange(6, "loaded_at").write.parquet(src)
    parts = sorted(p for p in os.listdir(src) if p.endswith(".parquet"))
    live = tmp_path / "live"
    live.mkdir()
    work = str(tmp_path / "work")
    cols = ["year", "quarter", "market_id", "op_carrier", "n_connections", "passengers", "wtd_median_fare",
            "p10_fare", "mkt_miles", "n_itineraries", "is_lcc"]
    # The first run sees the first files only; the second run picks up the rest.
    for p in parts[:3]:
        shutil.copy(os.path.join(src, p), live / p)
    stream_jobs.run_fare_products(spark, str(live), fares.schema, work)
    for p in parts[3:]:
        shutil.copy(os.path.join(src, p), live / p)
    out = stream_jobs.run_fare_products(spark, str(live), fares.schema, work)
    again = stream_jobs.run_fare_products(spark, str(live), fares.schema, work)
    want = _rows(fare_products(fares), cols)
    assert _rows(out, cols) == want
    assert _rows(again, cols) == want


def test_segment_upsert_stream_equals_batch(spark, sf001, tmp_path):
    seg = spark.read.parquet(f"{sf001}/segment_traffic.parquet").cache()
    src = str(tmp_path / "seg")
    seg.orderBy(F.desc("loaded_at")).repartition(4).write.parquet(src)
    out = stream_jobs.run_segment_upsert(spark, src, seg.schema, str(tmp_path / "w"))
    assert out.schema.names == seg.schema.names
    cols = quality.SEGMENT_GRAIN + ["passengers", "seats", "loaded_at", "source_file"]
    assert _rows(out, cols) == _rows(quality.latest_per_grain(seg), cols)


def test_load_monitor_counts_late_rows(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    schema = "source_file string, year smallint, quarter tinyint, loaded_at timestamp"
    a = spark.createDataFrame([("f1", 2019, 1, t), ("f1", 2019, 1, t), ("f1", 2018, 4, t)], schema)
    late = spark.createDataFrame([("f1", 2019, 2, t + dt.timedelta(days=200))], schema)
    src = str(tmp_path / "arr")
    _arrive(a, str(tmp_path / "x"), src)
    out1 = stream_jobs.run_load_monitor(spark, src, a.schema, str(tmp_path / "w"))
    assert [tuple(r) for r in out1.collect()] == [("f1", 3, 2, t, t)]
    _arrive(late, str(tmp_path / "y"), src)
    out2 = stream_jobs.run_load_monitor(spark, src, a.schema, str(tmp_path / "w"))
    assert [tuple(r) for r in out2.collect()] == [("f1", 4, 3, t, t + dt.timedelta(days=200))]


def test_compacted_counts_give_the_same_products(spark, sf001, tmp_path):
    from skyfare.plans.products import product_counts, products_from_counts
    from skyfare.streaming.changelog import batch_writer, compact, read_batches
    fares = spark.read.parquet(f"{sf001}/fare_markets.parquet")
    target = str(tmp_path / "counts")
    write = batch_writer(target, product_counts)
    write(fares.where("quarter < 3"), 0)
    write(fares.where("quarter >= 3"), 1)
    write(fares.where("quarter >= 3"), 1)  # a replayed batch replaces itself
    small = compact(spark, target, stream_jobs.combined_counts, str(tmp_path / "compact"))
    assert small.count() <= read_batches(spark, target).count()
    cols = ["year", "quarter", "market_id", "op_carrier", "n_connections", "passengers", "p10_fare"]
    assert _rows(products_from_counts(small), cols) == _rows(fare_products(fares), cols)
