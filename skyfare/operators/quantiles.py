"""Exact weighted lower median per group.

The lower weighted median of a group is the smallest value ``v`` whose
cumulative weight (all rows with value <= v) reaches half the group's weight.
It is always an observed value: values 100, 200, 300 with weights 1, 1, 2
give 200 (an interpolating percentile would give 250).

The rows are first summed per (group, value), an aggregation that combines
map-side, so many records at one price cost one row. A running sum then
orders each group's distinct values. A window partition therefore holds one
row per distinct value of its group, not one per record: for fares, which
the cleaning rule bounds to [20, 5000] dollars, that is at most about half a
million rows at cent resolution however many tickets the group sells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_lower_median(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                          out: str = "wtd_median") -> DataFrame:
    """One row per group of ``keys`` with the lower weighted median of ``value`` as ``out``.

    Rows with a NULL or NaN value or a NULL weight are ignored. A group whose
    weights sum to 0 gets its smallest value. The result is hash-partitioned
    by ``keys``, so a join on ``keys`` with another aggregation by ``keys``
    needs no further shuffle.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull() & F.col(weight).isNotNull() & ~F.isnan(value))
    per_value = rows.groupBy(*keys, value).agg(F.sum(F.col(weight).cast("double")).alias("_w"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_value
            .withColumn("_cum", F.sum("_w").over(running))
            .withColumn("_tot", F.sum("_w").over(by_group))
            .where(F.col("_cum") * 2 >= F.col("_tot"))
            .groupBy(*keys)
            .agg(F.min(value).alias(out)))


def weighted_distribution(df: DataFrame, keys: Sequence[str], value: str, weight: str,
                          probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Lower weighted quantiles and the weighted Gini coefficient per group, in one window pass.

    Quantile ``p`` is the smallest value whose cumulative weight reaches
    ``p`` of the group's weight (``p = 0.5`` is ``weighted_lower_median``).
    The Gini coefficient is the weighted mean absolute difference between two
    draws divided by twice the weighted mean; over values sorted ascending it
    equals ``sum_i w_i (x_i W_<i - S_<i)`` divided by ``W^2 mean``, where
    ``W_<i`` and ``S_<i`` are the weight and weighted sum of smaller values.
    Columns: ``q<100p>`` per probability (``q25``, ``q50``, ...), ``gini``.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull() & F.col(weight).isNotNull() & ~F.isnan(value))
    per_value = rows.groupBy(*keys, value).agg(F.sum(F.col(weight).cast("double")).alias("_w"))
    by_group = Window.partitionBy(*keys)
    upto = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    ranked = (per_value
              .withColumn("_cum", F.sum("_w").over(upto))
              .withColumn("_cum_s", F.sum(F.col("_w") * v).over(upto))
              .withColumn("_tot", F.sum("_w").over(by_group)))
    before_w = F.col("_cum") - F.col("_w")
    before_s = F.col("_cum_s") - F.col("_w") * v
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_tot"), v)).alias(f"q{round(p * 100):d}")
            for p in probs]
    aggs += [F.sum(F.col("_w") * (v * before_w - before_s)).alias("_pair"),
             F.sum(F.col("_w") * v).alias("_s"), F.first("_tot").alias("_tot")]
    out = ranked.groupBy(*keys).agg(*aggs)
    gini = F.try_divide(F.col("_pair"), F.col("_tot") * F.col("_s"))
    return out.select(*keys, *[f"q{round(p * 100):d}" for p in probs], gini.alias("gini"))
