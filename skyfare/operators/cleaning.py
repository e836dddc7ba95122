"""Row filters and quarantine rules for fare records and other fact tables.

The keep-filter is a conjunction of simple comparisons so that Catalyst can
push most of it into the Parquet scan; the quarantine rule names the first
failing check for every row and is used where rejected rows are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare import constants as C

# Columns a fare record must have for the product key.
FARE_KEY_COLUMNS = ("year", "quarter", "origin_city_market_id", "dest_city_market_id",
                    "operating_carrier", "num_changes")


def domestic(origin_country: str, dest_country: str, countries: Sequence[str]) -> Column:
    return F.col(origin_country).isin(list(countries)) & F.col(dest_country).isin(list(countries))


def fare_in_band(fare: str, lo: float, hi: float) -> Column:
    """Both ends inclusive; NULL and NaN fail (Spark orders NaN above every number)."""
    return (F.col(fare) >= lo) & (F.col(fare) <= hi) & ~F.isnan(fare)


def fare_keep_condition(countries: Sequence[str] = C.PANEL_DOMESTIC, fare_lo: float = C.FARE_LOW,
                        fare_hi: float = C.FARE_HIGH, min_passengers: float = 1.0,
                        bulk_fares: bool = False, round_trips_only: bool = True) -> Column:
    """The panel's cleaning rule for ticket-sample market records as one predicate."""
    cond = domestic("origin_country", "dest_country", countries)
    cond = cond & fare_in_band("market_fare", fare_lo, fare_hi)
    cond = cond & (F.col("passengers") >= min_passengers) & ~F.isnan("passengers")
    if not bulk_fares:
        cond = cond & (F.col("bulkfares") == 0)
    if round_trips_only:
        cond = cond & (F.col("roundtrip") == 1)
    for k in FARE_KEY_COLUMNS:
        cond = cond & F.col(k).isNotNull()
    return cond


def clean_fares(fares: DataFrame, **rule) -> DataFrame:
    """Keep the fare records that the product table aggregates; repeated rows stay."""
    return fares.where(fare_keep_condition(**rule))


def fare_rejection_reason(countries: Sequence[str] = C.PANEL_DOMESTIC, fare_lo: float = C.FARE_LOW,
                          fare_hi: float = C.FARE_HIGH, min_passengers: float = 1.0) -> Column:
    """The first failing rule of a fare record, NULL when it passes every rule."""
    missing_key = F.lit(False)
    for k in FARE_KEY_COLUMNS:
        missing_key = missing_key | F.col(k).isNull()
    dom = domestic("origin_country", "dest_country", countries)
    band = fare_in_band("market_fare", fare_lo, fare_hi)
    pax = (F.col("passengers") >= min_passengers) & ~F.isnan("passengers")
    return (F.when(~F.coalesce(dom, F.lit(False)), F.lit("non_domestic"))
            .when(~F.coalesce(band, F.lit(False)), F.lit("fare_band"))
            .when(~F.coalesce(pax, F.lit(False)), F.lit("passengers"))
            .when(~F.coalesce(F.col("bulkfares") == 0, F.lit(False)), F.lit("bulk_fare"))
            .when(~F.coalesce(F.col("roundtrip") == 1, F.lit(False)), F.lit("not_round_trip"))
            .when(missing_key, F.lit("missing_key")))


def validate_fares(fares: DataFrame) -> DataFrame:
    """Every fare record with ``reason``: the first failing rule, NULL for kept rows."""
    return fares.withColumn("reason", fare_rejection_reason())


def service_classes(df: DataFrame, classes: Sequence[str], column: str = "class") -> DataFrame:
    """Keep rows whose service class is one of ``classes`` (exact); NULL is dropped."""
    return df.where(F.col(column).isin(list(classes)))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def exact_distinct(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULLs and NaNs compare equal."""
    return df.dropDuplicates()
