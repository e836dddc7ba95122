"""Stored tables that follow their input: changed periods are rebuilt, others stay unwritten.

Each period's input has a fingerprint, kept beside the table. A run compares
fingerprints, writes the periods that differ, and empties those that left the
input. Fingerprints are written last, so a run that was cut short is repeated
where it stopped.

``refresh_fare_products`` does the same for archives that are fetched again
and again, where what counts is each address's current content.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfare.plans.panel import FARE_COLUMNS, PRODUCT_COLUMNS
from skyfare.plans.products import fare_products
from skyfare.operators.cleaning import clean_fares
from skyfare.plans.storage import path_exists
from skyfare.sources.archives import archive_problems, archive_table, typed_rows

PERIOD = ["year", "quarter"]


def fingerprints(rows: DataFrame, keys: Sequence[str]) -> dict[tuple, str]:
    """A text per period of ``rows`` that changes with any of its rows, but not with their order."""
    columns = [F.col(c) for c in rows.columns]
    # Hashes skip NULL, so where it stands is hashed too.
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    row = F.xxhash64(nulls, *columns)
    found = rows.groupBy(*keys).agg(F.concat_ws("-", F.count(F.lit(1)).cast("string"), F.hex(F.bit_xor(row)),
                                                F.sum(row.cast("decimal(38,0)")).cast("string")).alias("mark"))
    return {tuple(r[k] for k in keys): r["mark"] for r in found.collect()}  # one row per period


def in_periods(keys: Sequence[str], periods: Sequence[tuple]) -> Column:
    """Whether a row belongs to one of ``periods``."""
    matches = [reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(keys, p)]) for p in periods]
    return reduce(lambda a, b: a | b, matches, F.lit(False))


def replace_periods(table: DataFrame, path: str, keys: Sequence[str], empty: Sequence[tuple] = ()) -> None:
    """Write the periods in ``table`` over those stored, and leave the periods ``empty`` without rows."""
    table.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    nothing = table.sparkSession.createDataFrame([], table.drop(*keys).schema)
    for period in empty:
        folder = "/".join(f"{k}={v}" for k, v in zip(keys, period))
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def follow_periods(rows: DataFrame, build: Callable[[DataFrame], DataFrame], path: str,
                   keys: Sequence[str] = PERIOD) -> tuple[list[tuple], list[tuple]]:
    """Keep the table ``build(rows)`` at ``path`` in step with ``rows``; returns periods written and emptied.

    ``build`` must work period by period, and give every period of ``rows`` some
    rows.
    """
    spark, marks = rows.sparkSession, f"{path}.periods"
    now = fingerprints(rows, keys)
    before = {}
    if path_exists(spark, marks):
        before = {tuple(r[k] for k in keys): r["mark"] for r in spark.read.parquet(marks).collect()}
    changed = [p for p, mark in now.items() if before.get(p) != mark]
    gone = [p for p in before if p not in now]
    if changed or gone:
        replace_periods(build(rows.where(in_periods(keys, changed))), path, keys, gone)
        kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
        spark.createDataFrame([(*p, mark) for p, mark in now.items()], f"{kinds}, mark string").write.mode("overwrite").parquet(marks)
    return changed, gone


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table with the columns and types of ``like``; folder names carry no types."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in like.schema])


def store_whole(table: DataFrame, path: str, keys: Sequence[str] = ()) -> None:
    """Write ``table`` in place of all that is stored at ``path``."""
    table = table.hint("rebalance", *keys) if keys else table
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).parquet(path)


# ---- products that follow fetched archives --------------------------------------------------

MARKET_FILE = r"Market.*\.csv\Z"
# Columns of the fetched files that products need, and their types; year and quarter come with the fetch.
FETCHED_FIELDS = {
    "ORIGIN": "string", "DEST": "string", "ORIGIN_CITY_MARKET_ID": "int", "DEST_CITY_MARKET_ID": "int",
    "ORIGIN_COUNTRY": "string", "DEST_COUNTRY": "string", "OPERATING_CARRIER": "string", "TICKETING_CARRIER": "string",
    "PASSENGERS": "double", "MARKET_FARE": "double", "MARKET_DISTANCE": "double", "MARKET_MILES_FLOWN": "double",
    "NONSTOP_MILES": "double", "NUM_CHANGES": "tinyint", "ROUNDTRIP": "tinyint", "BULKFARES": "tinyint",
}
# A file without one of these columns can't be filtered by it: its rows count as passing.
PASSING = {"ORIGIN_COUNTRY": "US", "DEST_COUNTRY": "US", "ROUNDTRIP": 1, "BULKFARES": 0}


def judged_fetches(fetches: DataFrame, known: DataFrame | None) -> DataFrame:
    """New fetches with their fingerprint, ``problem`` if they can't be used, and whether they ``replaced`` their url's content.

    ``known`` has the fetches judged before. The content of a url is that of its
    last usable fetch; one with the same bytes replaces nothing.
    """
    about = ["fetch_id", "url", *PERIOD, "fetched_at"]
    new = fetches.select(*about, F.sha2("content", 256).alias("sha256"))
    new = new.join(archive_problems(fetches, "fetch_id", MARKET_FILE), "fetch_id")
    rows = new.withColumn("new", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.drop("replaced").withColumn("new", F.lit(False)))
    usable = F.col("problem").isNull()
    before = F.lag("sha256").over(Window.partitionBy("url", usable).orderBy("fetched_at", "fetch_id"))
    return (rows.withColumn("replaced", usable & ~before.eqNullSafe(F.col("sha256")))
            .where("new").select(*new.columns, "replaced"))


def fetched_fares(fetches: DataFrame, chosen: DataFrame) -> DataFrame:
    """Fare records of the ``chosen`` fetches, with the folder ``source`` that holds their url's content."""
    table = archive_table(fetches.join(F.broadcast(chosen.select("fetch_id")), "fetch_id", "left_semi"), list(FETCHED_FIELDS),
                          "fetch_id", MARKET_FILE, missing=("",))
    rows = typed_rows(table, FETCHED_FIELDS, "fetch_id", "absent")
    for column, value in PASSING.items():
        lacking = F.find_in_set(F.lit(column), "absent") > 0
        rows = rows.withColumn(column, F.when(lacking, F.lit(value)).otherwise(F.col(column)).cast(FETCHED_FIELDS[column]))
    rows = rows.drop("absent").withColumnsRenamed({c: c.lower() for c in FETCHED_FIELDS})
    # Every source has a row, if only an empty one, so that writing it replaces what it held before.
    about = chosen.select("fetch_id", *PERIOD, F.sha2("url", 256).alias("source"))
    return F.broadcast(about).join(rows, "fetch_id", "right").unionByName(about, allowMissingColumns=True).drop("fetch_id")


def refresh_fare_products(fetches: DataFrame, store: str) -> DataFrame:
    """Take new ``fetches`` into the products kept at ``store``, and return all products with their ``rebuilt_at``.

    Fetches apply in order of ``fetched_at``, then ``fetch_id``; later calls take
    later fetches, and known ones are passed over. Under ``store`` lie the
    judgement on each fetch (``fetches``), each url's current records
    (``fares``) and the products per quarter (``fare_products``), of which only
    quarters with new content are written.
    """
    spark = fetches.sparkSession
    judged, fares, products = f"{store}/fetches", f"{store}/fares", f"{store}/fare_products"
    known = spark.read.parquet(judged) if path_exists(spark, judged) else None
    if known is not None:
        fetches = fetches.join(known.select("fetch_id"), "fetch_id", "left_anti")
    found = judged_fetches(fetches, known)
    found.write.mode("overwrite").parquet(f"{store}/new_fetches")
    found = spark.read.parquet(f"{store}/new_fetches")

    replaced = found.where("replaced")
    latest = Window.partitionBy("url").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    current = replaced.withColumn("at", F.row_number().over(latest)).where("at = 1").drop("at")
    times = {tuple(r[k] for k in PERIOD): r["at"] for r in replaced.groupBy(*PERIOD).agg(F.max("fetched_at").alias("at")).collect()}
    if times:
        replace_periods(fetched_fares(fetches, current), fares, [*PERIOD, "source"])
        rows = spark.read.parquet(fares).where(in_periods(PERIOD, list(times))).select(*FARE_COLUMNS)
        filled = {tuple(r) for r in clean_fares(rows).select(*PERIOD).distinct().collect()}
        at = spark.createDataFrame([(*p, t) for p, t in times.items()], "year smallint, quarter tinyint, rebuilt_at timestamp")
        built = fare_products(rows).join(F.broadcast(at), PERIOD)
        replace_periods(built.select(*PRODUCT_COLUMNS, "rebuilt_at"), products, PERIOD, [p for p in times if p not in filled])
    found.write.mode("append").parquet(judged)
    if not path_exists(spark, products):  # no usable fetch so far
        return fare_products(fetched_fares(fetches, current).select(*FARE_COLUMNS)).withColumn("rebuilt_at", F.lit(None).cast("timestamp"))
    stored = spark.read.parquet(products)
    return stored.select(F.col("year").cast("smallint"), F.col("quarter").cast("tinyint"), *PRODUCT_COLUMNS[2:], "rebuilt_at")
