"""Fares after a merger, in every market that both carriers serve.

Travellers choose by logit: a product's share follows from its fare and a
constant, and each carrier sets its fares to earn most. All products of one
owner then carry the same markup, 1 / (-a * (1 - S)), where S is the owner's
share of the market and a the fare coefficient. With x = 1 / (1 - S), an owner
whose products at cost weigh A against the outside good solves

    log(1 - 1/x) + x = log(A) - log(D),

where D is the sum of all weights in the market. All shares and the outside
good's 1/D add up to one for exactly one D. So an equilibrium is one number per
market, found for many markets at once in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare import constants as C

MARKET = ["market_id", "year", "quarter"]


def with_choice_shares(products: DataFrame, sizes: DataFrame) -> DataFrame:
    """``products`` with ``share``, their part of the market's potential travellers, and the outside good's ``outside``.

    Markets without a size, or whose passengers exceed it, have no such shares
    and are left out.
    """
    size = sizes.select("market_id", "year", "market_size").where("market_size > 0")
    shares = products.join(size, ["market_id", "year"]).withColumn("share", F.col("passengers") / F.col("market_size"))
    outside = 1 - F.sum("share").over(Window.partitionBy(*MARKET))
    return shares.withColumn("outside", outside).where("outside > 0").drop("market_size")


def inverse_margin(weight: np.ndarray) -> np.ndarray:
    """x > 1 with log(1 - 1/x) + x = ``weight``, elementwise."""
    # In u = log(x - 1) the left side rises everywhere, and Newton's steps from the right side of it converge.
    u = np.where(weight > 2, np.log(np.maximum(weight - 1, 1e-300)), weight - 1)
    for _ in range(100):
        above = np.exp(u)
        step = (u - np.log1p(above) + 1 + above - weight) / (above + 1 / (1 + above))
        u = u - np.clip(step, -2, 2)
        if np.abs(step).max(initial=0) < 1e-15 * max(1.0, np.abs(u).max(initial=0)):
            break
    return 1 + np.exp(u)


def equilibrium(weights: np.ndarray, market: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(x per owner, log D per market)`` for the logs of the owners' ``weights`` at cost.

    ``market`` numbers each owner's market from 0, in order.
    """
    n = int(market.max()) + 1 if len(market) else 0
    low = np.zeros(n)
    high = np.logaddexp.reduceat(weights, np.searchsorted(market, np.arange(n))) if n else low
    high = np.logaddexp(0, high)  # without any markup
    total = (low + high) / 2
    for _ in range(200):
        x = inverse_margin(weights - total[market])
        inside = x - 1
        excess = np.expm1(-total) + np.bincount(market, inside / x, n)
        slope = -np.exp(-total) - np.bincount(market, inside / (x * (1 + x * inside)), n)
        low, high = np.where(excess > 0, total, low), np.where(excess > 0, high, total)
        step = total - excess / slope
        new = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        done = np.abs(new - total).max(initial=0) <= 1e-15 * max(1.0, np.abs(new).max(initial=0))
        total = new
        if done:
            break
    return inverse_margin(weights - total[market]), total


def merger_price_simulation(products: DataFrame, sizes: DataFrame, fare_coefficient: float = -0.01,
                            merging: Sequence[str] = C.MERGING_CARRIERS) -> DataFrame:
    """Each product's fare and share before and after the ``merging`` carriers set their fares together.

    One row per product, rivals' included, of each market and quarter that all
    merging carriers serve. Costs follow from the fares observed; they may be
    negative where those are low.
    """
    a = fare_coefficient
    shares = with_choice_shares(products, sizes)
    carriers = shares.groupBy(*MARKET, "op_carrier", "outside").agg(F.sum("share").alias("S"))
    # log of a carrier's weight at cost, against the outside good
    weight = F.log(F.col("S") / F.col("outside")) + 1 / (1 - F.col("S"))
    owners = carriers.groupBy(*MARKET).agg(F.collect_list(F.struct("op_carrier", "S", weight.alias("weight"))).alias("carriers"))
    for c in merging:
        owners = owners.where(F.exists("carriers", lambda o: o["op_carrier"] == c))

    def solve(batches):
        for b in batches:
            lists = b.column(3)
            rows = lists.flatten()
            market = lists.value_parent_indices().to_numpy()
            names, weights = rows.field("op_carrier").to_pylist(), rows.field("weight").to_numpy()
            joined = np.array([n in merging for n in names], dtype=bool)
            # The merged owner stands where the first merging carrier of its market does.
            owner = np.arange(len(names))
            _, first, again = np.unique(market[joined], return_index=True, return_inverse=True)
            owner[joined] = np.flatnonzero(joined)[first][again]
            kept, place = np.unique(owner, return_inverse=True)
            merged = np.full(len(kept), -np.inf)
            np.logaddexp.at(merged, place, weights)
            x, total = equilibrium(merged, market[kept])
            yield pa.RecordBatch.from_arrays(
                [*(b.column(k).take(pa.array(market)) for k in range(3)), rows.field("op_carrier"), rows.field("S"),
                 pa.array(x[place]), pa.array(total[market])], names=[*MARKET, "op_carrier", "S", "x", "total"])

    solved = owners.mapInArrow(solve, "market_id string, year smallint, quarter tinyint, op_carrier string, S double, x double, total double")
    fare = F.col("wtd_median_fare")
    cost = fare + 1 / (a * (1 - F.col("S")))
    after = cost - F.col("x") / a
    share_after = F.col("share") / F.col("outside") * F.exp(a * (after - fare) - F.col("total"))
    return shares.join(solved, [*MARKET, "op_carrier"]).select(
        "year", "quarter", "market_id", "op_carrier", "n_connections", fare.alias("fare"), "share", cost.alias("cost"),
        after.alias("fare_post"), share_after.alias("share_post"))


def merger_welfare(simulated: DataFrame, sizes: DataFrame, fare_coefficient: float = -0.01,
                   merging: Sequence[str] = C.MERGING_CARRIERS) -> DataFrame:
    """What the simulated merger costs travellers, and what it earns the merged and the other carriers.

    One row per market and quarter of ``merger_price_simulation``, in dollars.
    With logit choice, a traveller's expected benefit is the log of all weights
    over the fare coefficient, and those add up to one over the outside good's
    share. ``fare_change`` weighs each product's change by its share before.
    """
    gain = lambda own: F.sum(F.when(F.col("op_carrier").isin(list(merging)) == own, F.col("share_post") * (F.col("fare_post") - F.col("cost"))
                                    - F.col("share") * (F.col("fare") - F.col("cost"))).otherwise(0.0))
    markets = simulated.groupBy(*MARKET).agg(
        (1 - F.sum("share")).alias("before"), (1 - F.sum("share_post")).alias("after"), gain(True).alias("merged"), gain(False).alias("others"),
        (F.sum(F.col("share") * (F.col("fare_post") - F.col("fare"))) / F.sum("share")).alias("fare_change"))
    size = F.col("market_size")
    return markets.join(sizes.select("market_id", "year", "market_size"), ["market_id", "year"]).select(
        "year", "quarter", "market_id", "fare_change", (size * F.log(F.col("after") / F.col("before")) / -fare_coefficient).alias("consumer_loss"),
        (size * F.col("merged")).alias("merged_profit_change"), (size * F.col("others")).alias("rival_profit_change"))
