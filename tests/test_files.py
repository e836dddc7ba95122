"""Payload fingerprints, checks and archive reading against Python's own hashlib and zipfile."""

import datetime as dt
import hashlib
import io
import zipfile

from skyfare.plans import filings
from skyfare.sources import files

SCHEMA = ("path string, content binary, fetched_at timestamp, "
          "recorded struct<size: bigint, sha256: string, hash_1mb: string, recorded_at: timestamp>")


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def payloads(spark):
    t = dt.datetime(2024, 1, 1)
    big = b"x" * (files.C.FIRST_MIB + 10)
    same = zip_bytes([("a.CSV", "A, B ,C\n1,2,3\n4,5,6\n\n")])
    rows = [
        ("one.zip", same, t, (len(same), hashlib.sha256(same).hexdigest(), None, t)),
        ("two.zip", zip_bytes([("readme.html", "<p>made up</p>"), ("x.csv", "H\n1\n")]), t, None),
        ("none.zip", zip_bytes([("notes.txt", "no table")]), t, (3, "", None, t)),
        # An error page saved under an archive name, made up for the test.
        ("page.zip", b"<!DOCTYPE html><html>busy</html>", t, (35, "00", None, t)),
        ("empty.zip", b"", t, None),
        ("small.xlsx", b"PK\x03\x04tiny", t, None),
        ("big.bin", big, t, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_manifest_matches_hashlib(spark):
    raw = payloads(spark)
    want = {p: (len(c), hashlib.sha256(c).hexdigest(), hashlib.sha256(c[:files.C.FIRST_MIB]).hexdigest())
            for p, c in ((r["path"], bytes(r["content"])) for r in raw.collect())}
    got = {r["path"]: (r["size"], r["sha256"], r["hash_1mb"]) for r in files.file_manifest(raw).collect()}
    assert got == want


def test_validate_payloads(spark):
    got = {r["path"]: r["reason"] for r in files.validate_payloads(payloads(spark)).collect()}
    assert got == {"one.zip": None, "two.zip": None, "none.zip": None, "page.zip": "not_zip",
                   "empty.zip": "not_zip", "small.xlsx": "too_small", "big.bin": None}


def test_changed_files(spark):
    raw = payloads(spark)
    by_hash = {r["path"]: r["reason"] for r in files.changed_files(raw, "sha256").collect()}
    by_size = {r["path"]: r["reason"] for r in files.changed_files(raw, "size").collect()}
    assert by_hash == {"two.zip": "new", "none.zip": "changed", "page.zip": "changed", "empty.zip": "new",
                       "small.xlsx": "new", "big.bin": "new"}
    assert by_size == {"two.zip": "new", "none.zip": "changed", "page.zip": "changed", "empty.zip": "new",
                       "small.xlsx": "new", "big.bin": "new"}


def test_archive_members_and_headers(spark):
    d = files.describe_archives(payloads(spark))
    got = {r["path"]: (r["member"], r["n_rows"], r["error"]) for r in d.collect()}
    assert got == {"one.zip": ("a.CSV", 2, None), "two.zip": ("x.csv", 1, None),
                   "none.zip": (None, None, "no_csv"), "page.zip": (None, None, "not_zip"),
                   "empty.zip": (None, None, "not_zip")}
    heads = sorted((r["path"], r["position"], r["column"]) for r in files.archive_headers(d).collect())
    assert heads == [("one.zip", 0, "A"), ("one.zip", 1, "B"), ("one.zip", 2, "C"), ("two.zip", 0, "H")]


def test_aircraft_lookup_comma_or_tab(spark):
    # Made-up lookups: one by tabs, one by commas with a quoted field and a third column.
    rows = [("lookups/aircraft_types.tsv", b"Code\tDescription\n612\tNarrowbody A\nxx\todd\n"),
            ("lookups/aircraft_more.csv", b'Code,Description,Since\r\n0700,"Regional jet, long",1999\r\n'),
            ("lookups/airports.csv", b"Code,Description\n1,2\n")]
    raw = spark.createDataFrame(rows, "path string, content binary")
    got = {(r["code"], r["aircraft_type"], r["description"], tuple(r["more"].items())) for r in filings.land_aircraft_lookup(raw).collect()}
    assert got == {("612", 612, "Narrowbody A", ()), ("xx", None, "odd", ()), ("0700", 700, "Regional jet, long", (("SINCE", "1999"),))}


def test_damaged_member_is_reported_and_others_load(spark):
    text = "A,B\n" + "1,2\n" * 50
    whole = zip_bytes([("a.csv", text)])
    # One stored byte is changed on purpose, so that the member's checksum no longer fits.
    damaged = whole.replace(b"1,2\n", b"1,3\n", 1)
    raw = spark.createDataFrame([("bad.zip", damaged), ("good.zip", whole)], "path string, content binary")
    got = {r["path"]: (r["member"], r["n_rows"], r["error"]) for r in files.archive_members(raw).collect()}
    assert got == {"bad.zip": (None, None, "not_zip"), "good.zip": ("a.csv", 50, None)}


def test_blank_lines_inside_count_and_trailing_ones_do_not():
    for text, n in (("A\n", 0), ("A", 0), ("A\n1\n\n2\n\n \n", 3), ("A\r\n1\r\n2", 2), ("A\n" + "1,2\n" * 600_000 + "\n", 600_000)):
        assert files.count_data_lines(io.BytesIO(text.encode()))[0] == n
