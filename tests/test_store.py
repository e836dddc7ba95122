"""Stored tables against fresh ones after their input has changed."""

import datetime as dt
import io
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from skyfare import jobs
from skyfare.plans import outputs
from skyfare.plans.store import PERIOD, fingerprints, follow_periods, refresh_fare_products
from skyfare.sources.archives import open_member

TABLES = ["fare_products", "route_capacity", "carrier_costs", "quarterly_fuel", "airport_table", "metro_population", "analysis_panel",
          "carrier_hubs"]


def rows(df):
    return sorted((tuple(r[c] for c in sorted(df.columns)) for r in df.collect()), key=str)


def files_of(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if p.is_file()}


def test_fingerprints_see_values_and_nulls_but_not_order(spark):
    make = lambda *values: spark.createDataFrame([(1, *v) for v in values], "k int, a int, b int")
    mark = lambda df: fingerprints(df, ["k"])[(1,)]
    base = mark(make((1, None), (2, 3)))
    assert base == mark(make((2, 3), (1, None)).repartition(2))
    assert len({base, mark(make((None, 1), (2, 3))), mark(make((1, None), (2, 3), (2, 3))), mark(make((1, 0), (2, 3)))}) == 4


def test_vanished_periods_hold_no_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    table = spark.createDataFrame([(2018, 1, 5), (2018, 2, 6)], "year smallint, quarter tinyint, v int")
    assert follow_periods(table, lambda d: d, path)[1] == []
    assert follow_periods(table.where("quarter = 1"), lambda d: d, path) == ([], [(2018, 2)])
    assert [tuple(r) for r in spark.read.parquet(path).select("v", *PERIOD).collect()] == [(5, 2018, 1)]


def plain_contents(fetches):
    """Each url's current fetch, and when a quarter's content last changed, by a loop over the fetches."""
    current, changed = {}, {}
    for f in sorted(fetches, key=lambda f: (f["fetched_at"], f["fetch_id"])):
        archive, _ = open_member(f["content"] and bytes(f["content"]), r"Market.*\.csv\Z")
        if archive is None or (f["url"] in current and current[f["url"]]["content"] == f["content"]):
            continue
        current[f["url"]] = f
        changed[f["year"], f["quarter"]] = f["fetched_at"]
    return current, changed


def test_refreshed_products_follow_the_current_contents(spark, sf001, tmp_path):
    fetches = spark.read.parquet(f"{sf001}/fare_archives.parquet")
    at_once = refresh_fare_products(fetches, str(tmp_path / "one"))
    whole = rows(at_once)
    step = str(tmp_path / "many")
    for batch in ("fetch_id <= 12", "fetch_id <= 20", "fetch_id <= 1000", "fetch_id <= 1000"):
        last = refresh_fare_products(fetches.where(batch), step)
    assert rows(last) == whole and len(whole) > 100

    current, changed = plain_contents(fetches.collect())
    assert {(r["year"], r["quarter"]): r["rebuilt_at"] for r in at_once.collect()} == {
        k: t for k, t in changed.items() if k in {(r["year"], r["quarter"]) for r in at_once.collect()}}
    records = []
    for f in current.values():
        archive, name = open_member(bytes(f["content"]), r"Market.*\.csv\Z")
        lines = [line.split(",") for line in archive.read(name).decode().splitlines()]
        for line in lines[1:]:
            of = {k: v or None for k, v in zip(lines[0], line)} | {"YEAR": f["year"], "QUARTER": f["quarter"]}
            records.append({"ROUNDTRIP": "1"} | of)
    schema = spark.read.parquet(f"{sf001}/fare_markets.parquet").select(*outputs.panel.FARE_COLUMNS).schema
    text = spark.createDataFrame([tuple(str(r[c.upper()]) if r.get(c.upper()) is not None else None for c in schema.names) for r in records],
                                 ", ".join(f"{c} string" for c in schema.names))
    typed = text.select(*[F.expr(f"try_cast(try_cast({f.name} as double) as {f.dataType.simpleString()})" if f.dataType.simpleString() != "string"
                                 else f.name).alias(f.name) for f in schema])
    assert rows(outputs.fare_products(typed)) == rows(at_once.drop("rebuilt_at"))


def test_fetches_that_replace_nothing(spark, tmp_path):
    # Made-up fetches: one record, an error page, the same bytes, no records left, a column missing, another quarter.
    head = "ORIGIN_CITY_MARKET_ID,DEST_CITY_MARKET_ID,OPERATING_CARRIER,NUM_CHANGES,ORIGIN_COUNTRY,DEST_COUNTRY,BULKFARES,PASSENGERS,MARKET_FARE,ROUNDTRIP"
    line = "1,2,UA,0,US,US,0,3,100,"

    def packed(*lines, header=head, name="x Market.csv"):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.writestr(zipfile.ZipInfo(name), "\n".join([header, *lines]) + "\n")
        return bytearray(buffer.getvalue())

    at = lambda day: dt.datetime(2024, 1, day)
    full = packed(line + "1")
    fetches = [(1, "a", 2020, 1, at(1), full), (2, "a", 2020, 1, at(2), bytearray(b"<html>")), (3, "a", 2020, 1, at(3), full),
               (4, "b", 2020, 2, at(4), packed(line + "1")), (5, "b", 2020, 2, at(5), packed()),
               (6, "c", 2020, 3, at(6), packed(line[:-1], header=head.removesuffix(",ROUNDTRIP"))), (7, "c", 2020, 3, at(7), packed(line + "0", name="x market.csv"))]
    df = spark.createDataFrame(fetches, "fetch_id long, url string, year smallint, quarter tinyint, fetched_at timestamp, content binary")
    want = [(1, 3.0, at(1)), (3, 3.0, at(6))]
    pick = lambda found: sorted((r["quarter"], r["passengers"], r["rebuilt_at"]) for r in found.collect())
    assert pick(refresh_fare_products(df, str(tmp_path / "a"))) == want
    assert refresh_fare_products(df.where("fetch_id = 2"), str(tmp_path / "c")).count() == 0
    for k in range(1, 8):
        found = refresh_fare_products(df.where(f"fetch_id = {k}"), str(tmp_path / "b"))
    assert pick(found) == want
    judged = {r["fetch_id"]: (r["problem"], r["replaced"]) for r in spark.read.parquet(str(tmp_path / "b" / "fetches")).collect()}
    assert judged == {1: (None, True), 2: ("not_zip", False), 3: (None, False), 4: (None, True), 5: (None, True), 6: (None, True), 7: ("no_member", False)}
