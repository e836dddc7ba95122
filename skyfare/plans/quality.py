"""Data quality jobs: quarantine, exact de-duplication, revision merge, cross-table checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.operators.cleaning import fare_rejection_reason

# The grain of a reported segment: one submission per carrier, month, airport pair,
# aircraft type and service class.
SEGMENT_GRAIN = ["year", "month", "unique_carrier", "origin", "dest", "aircraft_type", "class"]
# Order of precedence among submissions of one grain, most important first.
SEGMENT_ORDER = ["loaded_at", "source_file", "passengers"]


def validate_fare_markets(fares: DataFrame) -> DataFrame:
    """Every fare record with ``reason``: its first failing rule, NULL when kept."""
    return fares.withColumn("reason", fare_rejection_reason())


def rejection_counts(validated: DataFrame) -> DataFrame:
    """Rows per reason (``NULL`` counts the kept rows)."""
    return validated.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULLs equal NULLs and NaN equals NaN.

    The shuffle hashes every column, so copies meet in one task while a hot
    market's many distinct records still spread over all tasks.
    """
    return df.dropDuplicates()


def latest_per_grain(df: DataFrame, grain: Sequence[str] = SEGMENT_GRAIN,
                     order: Sequence[str] = SEGMENT_ORDER) -> DataFrame:
    """Keep the newest submission of each grain; NULL grain values compare equal.

    The winner is the maximum of a struct led by the ordering columns and
    followed by the remaining columns, so even rows tied on every ordering
    column resolve the same way each time. The aggregate combines map-side and
    does not depend on the order or batching in which rows arrive, so
    re-applying rows changes nothing.
    """
    grain = list(grain)
    rest = [c for c in df.columns if c not in grain and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*[F.col(c) for c in grain])
            .agg(F.max(packed).alias("_w"))
            .select(*grain, *[F.col(f"_w.{c}").alias(c) for c in order + rest])
            .select(*df.columns))


def itinerary_consistency(coupons: DataFrame, markets: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per itinerary: coupon, market and ticket counts and whether they agree.

    Each table is reduced to distinct rows and aggregated to one row per
    itinerary before the full outer joins, so the joins see one row per
    itinerary per side.
    """
    cp = (coupons.select("itin_id", "mkt_id", "seq_num").distinct()
          .groupBy("itin_id").agg(F.count(F.lit(1)).alias("n_coupons")))
    mk = (markets.select("itin_id", "mkt_id", "market_coupons").distinct()
          .groupBy("itin_id").agg(F.countDistinct("mkt_id").alias("n_markets"),
                                   F.sum("market_coupons").cast("bigint").alias("market_coupon_sum")))
    tk = (tickets.select("itin_id", "coupons").distinct()
          .groupBy("itin_id").agg(F.max("coupons").cast("int").alias("ticket_coupons"),
                                   F.lit(True).alias("_ticket")))
    out = cp.join(mk, "itin_id", "full").join(tk, "itin_id", "full")
    n_coupons = F.coalesce("n_coupons", F.lit(0)).cast("bigint")
    n_markets = F.coalesce("n_markets", F.lit(0)).cast("bigint")
    ok = (F.col("_ticket").isNotNull() & (n_markets >= 1)
          & (n_coupons == F.col("ticket_coupons")) & (n_coupons == F.col("market_coupon_sum")))
    return out.select("itin_id", n_coupons.alias("n_coupons"), n_markets.alias("n_markets"),
                      "ticket_coupons", "market_coupon_sum",
                      F.coalesce(ok, F.lit(False)).alias("ok"))
