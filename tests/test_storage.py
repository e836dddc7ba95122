"""Per-period writes: skip existing periods, replace when forced, never half-write."""

from skyfare.plans import landing
from skyfare.plans.storage import write_periods, write_table


def test_skip_then_force(spark, tmp_path):
    path = str(tmp_path / "landed")
    a = spark.createDataFrame([(2018, 1, 1), (2018, 2, 2)], "Year smallint, Quarter tinyint, v int")
    assert write_periods(a, path, ["Year", "Quarter"]) == [(2018, 1), (2018, 2)]
    b = spark.createDataFrame([(2018, 2, 20), (2019, 1, 3)], "Year smallint, Quarter tinyint, v int")
    assert write_periods(b, path, ["Year", "Quarter"]) == [(2019, 1)]
    assert write_periods(b, path, ["Year", "Quarter"]) == []
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("Year", "Quarter", "v").collect())
    assert got == [(2018, 1, 1), (2018, 2, 2), (2019, 1, 3)]
    write_periods(b, path, ["Year", "Quarter"], force=True)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("Year", "Quarter", "v").collect())
    assert got == [(2018, 1, 1), (2018, 2, 20), (2019, 1, 3)]


def test_unwritten_periods(spark):
    landed = spark.createDataFrame([(2018, 1), (2018, 4), (2019, 1)], "Year smallint, Quarter tinyint")
    written = landing.periods_frame(spark, [(2018, 1), (2018, 4), (2018, 4)])
    assert [tuple(r) for r in landing.unwritten_periods(landed, written).collect()] == [(2019, 1)]


def test_write_table_once(spark, tmp_path):
    path = str(tmp_path / "one")
    df = spark.range(3)
    assert write_table(df, path) is True
    assert write_table(df, path) is False
    assert write_table(spark.range(5), path, force=True) is True
    assert spark.read.parquet(path).count() == 5


def test_landing_reruns_write_nothing(spark, sf001, tmp_path):
    from skyfare.plans import outputs
    out = str(tmp_path / "out")
    first = outputs.land_all(spark, sf001, out)
    assert first.where("output = 'fare_markets'").count() >= 16
    assert outputs.land_all(spark, sf001, out).count() == 0
    landed = spark.read.parquet(f"{out}/fare_markets")
    assert landed.count() == spark.read.parquet(f"{sf001}/fare_markets.parquet").count()
    counts = {r["reason"]: r["n_rows"] for r in outputs.validate_and_split(spark, sf001, out).collect()}
    assert sum(counts.values()) == landed.count()
