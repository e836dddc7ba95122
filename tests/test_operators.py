"""Operator semantics on small frames built here, odd values included."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyfare.functions.columns import clip, log_floor, parse_integer, parse_number, round_half_even, safe_ratio
from skyfare.operators.quantiles import weighted_lower_median


def brute_lower_median(pairs):
    pairs = sorted(pairs)
    total = sum(w for _, w in pairs)
    acc = 0.0
    for v, w in pairs:
        acc += w
        if 2 * acc >= total:
            return v
    return None


def test_weighted_median_is_lower_and_observed(spark):
    df = spark.createDataFrame([("a", 100.0, 1.0), ("a", 200.0, 1.0), ("a", 300.0, 2.0)],
                               "k string, v double, w double")
    got = weighted_lower_median(df, ["k"], "v", "w").collect()
    assert got[0]["wtd_median"] == 200.0


def test_weighted_median_skips_null_and_nan(spark):
    rows = [("a", 10.0, 1.0), ("a", None, 5.0), ("a", float("nan"), 5.0), ("a", 30.0, 1.0),
            ("b", 5.0, 0.0), ("b", 7.0, 0.0)]
    df = spark.createDataFrame(rows, "k string, v double, w double")
    got = {r["k"]: r["wtd_median"] for r in weighted_lower_median(df, ["k"], "v", "w").collect()}
    assert got["a"] == 10.0
    assert got["b"] == 5.0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]),
                          st.floats(min_value=-50, max_value=5000, allow_nan=False).map(lambda v: round(v, 2)),
                          st.integers(min_value=1, max_value=9)),
                min_size=1, max_size=40))
def test_weighted_median_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(k, float(v), float(w)) for k, v, w in rows], "k string, v double, w double")
    got = {r["k"]: r["wtd_median"]
           for r in weighted_lower_median(df, ["k"], "v", "w").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        want[k] = brute_lower_median([(float(v), float(w)) for kk, v, w in rows if kk == k])
    assert got == want


def test_clip_and_log_keep_null(spark):
    df = spark.createDataFrame([(None,), (0.001,), (5.0,)], "x double")
    out = df.select(clip("x", 0.01, 1.0).alias("c"), log_floor("x", 0.01).alias("l")).collect()
    assert out[0]["c"] is None and out[0]["l"] is None
    assert out[1]["c"] == 0.01 and out[1]["l"] == pytest.approx(math.log(0.01))
    assert out[2]["c"] == 1.0


def test_safe_ratio_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    out = [r[0] for r in df.select(safe_ratio("a", F.when(F.col("b") != 0, F.col("b")))).collect()]
    assert out == [None, None, 1.5]


def test_round_half_even_like_numpy(spark):
    import numpy as np
    values = [0.125, 0.375, 2.5, 3.5, -0.125, 1.005, 0.6666666]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_number_parsing_rejects_text_spark_would_accept(spark):
    texts = ["1.00", " 12 ", "\t7\t", "NaN", "Infinity", "1d", ".", "", None, "-", "3.5", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select(parse_number("t").alias("n"), parse_integer("t").alias("i")).collect()
    assert [r["n"] for r in out] == [1.0, 12.0, 7.0, None, None, None, None, None, None, None, 3.5, 1000.0]
    assert [r["i"] for r in out] == [1, 12, 7, None, None, None, None, None, None, None, None, 1000]


def test_normalize_columns_styles(spark):
    from skyfare.operators.reshape import normalize_columns
    df = spark.createDataFrame([(1, 2)], "`Unique Carrier` int, `a/b-c ` int")
    assert normalize_columns(df, "symbols").columns == ["UNIQUE_CARRIER", "A_B_C"]
    assert normalize_columns(df, "upper").columns == ["UNIQUE CARRIER", "A/B-C "]


def test_narrow_columns(spark):
    from skyfare.plans.landing import narrow_columns
    df = spark.createDataFrame([(1, 300, 70000, None)], "a bigint, b bigint, c bigint, d bigint")
    assert [t for _, t in narrow_columns(df).dtypes] == ["tinyint", "smallint", "int", "bigint"]


def test_cluster_settings_size_partitions():
    from skyfare.session import cluster_settings
    conf = cluster_settings(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert cluster_settings(1024, 8)["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.adaptive.enabled"] == "true"


def test_read_text_lines_numbers_each_file(spark, tmp_path):
    from skyfare.sources.text import read_text_lines, scan_dated_series
    # Made-up price file: a preamble, a bad date, a missing value and stray text.
    (tmp_path / "jet_fuel.txt").write_text("Weekly prices\n2020-01-03  1.5\n\t2020-13-45 2.0\n2020-01-10 .\nnote\n")
    (tmp_path / "other.txt").write_text("2021-06-01\t3\n")
    lines = read_text_lines(spark, str(tmp_path))
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in lines.collect())
    assert got[:2] == [("jet_fuel.txt", 1, "Weekly prices"), ("jet_fuel.txt", 2, "2020-01-03  1.5")]
    assert ("other.txt", 1, "2021-06-01\t3") in got
    scanned = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], str(r["date"]), r["value"])
                     for r in scan_dated_series(lines).collect())
    assert scanned == [("jet_fuel.txt", 2, "2020-01-03", 1.5), ("jet_fuel.txt", 3, "None", 2.0),
                       ("jet_fuel.txt", 4, "2020-01-10", None), ("other.txt", 1, "2021-06-01", 3.0)]


def test_gini_of_two_fares(spark):
    from skyfare.operators.quantiles import weighted_distribution
    df = spark.createDataFrame([("a", 1.0, 5.0), ("a", 3.0, 5.0)], "k string, fare double, pax double")
    assert weighted_distribution(df, ["k"], "fare", "pax").first()["gini"] == 0.25


def test_markets_match_as_exact_text(spark):
    from skyfare.plans.markets import restrict_fares
    df = spark.createDataFrame([(1, 2), (1, 3)], "origin_city_market_id int, dest_city_market_id int")
    assert restrict_fares(df, ["1_2", "1_2", "01_3", "x"]).collect() == [(1, 2)]
    assert restrict_fares(df, []).count() == 0
