"""Fare products from mergeable counts.

A product's medians, percentiles and means follow from how often each fare and
each distance occurs in it, and with how many passengers. Such counts can be
taken per file, per period or per micro-batch and added up in any order, so
batch jobs, streams and stored periods share one definition, and the fare
records are read once.

A product has few different fares (the cleaning rule bounds them) and
distances, so even a product with a tenth of all tickets is a short list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare import constants as C
from skyfare.functions.columns import carrier_flags, market_id
from skyfare.plans.panel import PRODUCT_COLUMNS, keyed_fares

#: What is counted: columns of the keyed fare records.
MEASURES = ["fare", "miles", "nonstop", "distance"]
KEY = ["year", "quarter", "origin_mkt_id", "dest_mkt_id", "op_carrier"]


def product_counts(fares: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per product, measure and value: records ``n`` and ``passengers``, from raw fare records."""
    keys = [*KEY, *extra_keys, "n_connections"]
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("of")
    rows = keyed_fares(fares, extra_keys).select(*keys, "passengers", values).where("of.value is not null")
    return (rows.groupBy(*keys, F.col("of.measure").alias("measure"), F.col("of.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("passengers").alias("passengers")))


def products_from_counts(counts: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The product table out of ``product_counts``, or of several of them one after the other."""
    keys = [*KEY, *extra_keys, "n_connections"]
    of = lambda measure, column="value": F.when(F.col("measure") == measure, F.col(column))
    # One exchange serves the running sums and the products. Equal values share a running sum.
    product = Window.partitionBy(*keys, "measure")
    ranked = (counts.repartition(*keys)
              .withColumn("upto", F.sum("passengers").over(product.orderBy("value")))
              .withColumn("whole", F.sum("passengers").over(product)))
    middle = F.when(F.col("upto") * 2 >= F.col("whole"), of("fare"))
    products = ranked.groupBy(*keys).agg(
        F.sum(of("fare", "passengers")).alias("passengers"), F.min(middle).alias("wtd_median_fare"),
        F.try_divide(F.sum(of("fare") * F.col("passengers")), F.sum(of("fare", "passengers"))).alias("avg_fare"),
        F.percentile(of("fare"), F.lit(0.1), F.col("n")).alias("p10_fare"),
        *[F.percentile(of(m), F.lit(0.5), F.col("n")).alias(name)
          for m, name in (("miles", "mkt_miles"), ("nonstop", "nonstop_miles"), ("distance", "mkt_distance"))],
        F.sum(of("fare", "n")).alias("n_itineraries"))
    flags = carrier_flags("op_carrier", C.LCC_CARRIERS, C.LEGACY_CARRIERS, C.SINGLE_CARRIER_FLAGS)
    names = PRODUCT_COLUMNS[:6] + list(extra_keys) + PRODUCT_COLUMNS[6:-len(flags)]
    return products.withColumn("market_id", market_id("origin_mkt_id", "dest_mkt_id")).select(*names, *flags)


def fare_products(fares: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Products from raw fare records; ``extra_keys`` adds fare-record columns (such as the airports) to their key."""
    return products_from_counts(product_counts(fares, extra_keys), extra_keys)
